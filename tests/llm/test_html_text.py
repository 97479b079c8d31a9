"""Test HTML-to-text rendering against hand-written output. All pages, including malformed ones, are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.llm.html_text import render
from gridpanel.llm.queries import page_texts
from tests.llm.corpus import read_table_rows

LAYOUT_CASES = {
    "<h1>Title</h1><p>One \n <b>bo</b>ld<p>Two<br>lines": "Title\n\nOne bold\n\nTwo\nlines",
    "<p>Spaced<div>a</div><div>b</div>": "Spaced\n\na\nb",
    "<h1>One<h2>Two</h1>rest</p>end": "One\n\nTwo\n\nrest\n\nend",
    "<b><p>mis</b>nested</p>after": "misnested\n\nafter",
    "a &lt; b &amp c < d&nbsp;&nbsp;&#233;&#x41; <a title='>'>link</a>": "a < b & c < d  éA link",
    "<pre>\n  a  b\n\n c</pre>d": "  a  b\n\n c\n\nd",
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>": "* a\n  * b\n  * c\n    d\n* e",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=3>d</ol>": "9. a\n10. b\n    c\n3. d",
    "<ol reversed><li>a<li>b</ol><dl><dt>term<dd>meaning<dt>next</dl>": "2. a\n1. b\n\nterm\n    meaning\nnext",
    "<table><tr><th>Name<th>N<tr><td>Al<td>10<tr><td>漢字漢<td>7</table>": "Name    N\nAl      10\n漢字漢  7",
    "<table><td rowspan=2>aa<td>b<td>c<tr><td colspan=2>wide one</table>": "aa  b  c\n    wide one",
    "<table><td>a<br>bbb<td>c<tr><td><td>d</table>": "a    c\nbbb\n     d",
    "<table><caption>Cap</caption><tfoot><td>z</tfoot><thead><tr>stray<td>a</table>": "Cap\nstray\na\nz",
    "<table><td>out<td><table><td>a<td>b<tr><td>cc<td>d</table></table>": "out  a   b\n     cc  d",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>x</title><meta charset=utf-8><style>p{margin:0}</style>shown",
    "<script>document.write('</p><p>x')</script><!-- x -->shown<!-- x",
    "<div hidden><p>x</div><template><div>x</template><noscript>x</noscript>shown",
    "<p style='color: red; DISPLAY : none !important'>x<p>shown",
    "<div style='visibility:hidden'>x<span style='visibility:visible'>shown</span></div>",
    "<style>/* c */ .ad, #promo {display:none} @media print {b {display:none}}</style><i class='a ad'>x</i><b>shown",
    "<details><summary>shown</summary>x</details><dialog>x</dialog><input type=hidden value=x>",
    "<svg><title/><defs><text>x</text></defs></svg>shown<a href='cut off",
]
TAGS = "p div ul ol li dd table tr td th tbody caption b a h1 pre br select option svg button".split()


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_renders_blocks_lists_and_tables(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_drops_hidden_content(html):
    assert render(html)[1] == "shown"


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + ["x"] * 15
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(fragments):
    assert render("".join(fragments))[1].count("x") == fragments.count("x")


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x",
        "<ul><li>x",
        "<table><td>x",
        "<tr><td colspan=999 rowspan=999>x",
    ],
)
def test_deep_nesting_and_large_spans_preserve_all_text(unit):
    assert render("<table>" + unit * 3_000 + "&#" + "9" * 5_000)[1].count("x") == 3_000


def test_page_texts_renders_every_row(spark, odd_corpus):
    pages = read_table_rows(odd_corpus, "pages", "page_id", "url", "html")
    actual = page_texts(spark, odd_corpus).collect()
    assert Counter(actual) == Counter(
        (page_id, url, *render(html or "")) for page_id, url, html in pages
    )
    assert (1_000, None, None, "") in actual
    assert all(
        page.title and "track(" not in page.text
        for page in actual
        if page.page_id in range(50)
    )
