"""Parse possibly malformed HTML into an element tree, inferring omitted optional tags."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements nested beyond this depth become siblings, as in browsers. Their text is kept.
MAX_DEPTH = 150

# Element categories of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = CELL_TAGS | _TABLE_SCOPE | {"button", "caption", "object"}

# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_ITEM_SCOPE = _SCOPE | (BLOCK_TAGS - {"address", "div", "p"})
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "button": ({"button"}, _SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE | {"ruby"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python refuses to parse integers with thousands of digits. A valid code point has at most seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


class Document:
    """A parsed page, with its ``body`` element, its ``title`` and the text of its ``style_sheets``."""

    def __init__(self, html: str):
        self.body = Element("body")
        self.title = None
        self.style_sheets = []
        self._open = [self.body]
        html = (
            re.sub(r"\r\n?", "\n", html)
            .replace("\0", "")
            .removeprefix("\N{BYTE ORDER MARK}")
        )
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag:
                self._start(tag, _parse_attributes(markup["attributes"]))
                if markup["attributes"].endswith("/") and self._find(
                    {"svg", "math"}, ()
                ):
                    self._end(tag)
                elif tag in _RAW_TEXT_TAGS:
                    position = self._read_raw_text(tag, html, position)
        self._add_text(html[position:])

    def _read_raw_text(self, tag: str, html: str, start: int) -> int:
        end = (
            re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
            .search(html, start)
            .start()
        )
        text, element = html[start:end], self._open[-1]
        element.children.append(
            _decode_entities(text) if tag in ("textarea", "title") else text
        )
        if tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.style_sheets.append(text)
        elif tag == "title" and self.title is None and not self._find({"svg"}, ()):
            self.title = " ".join(element.children[0].split())
        return end

    def _add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._open[-1].children.append(_decode_entities(text))

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            if tag == "body":
                self.body.attributes = attributes | self.body.attributes
            return
        if tag in _TABLE_PART_TAGS:
            if not self._find({"table"}, _TABLE_SCOPE):
                return
            self._enter_table(tag)
        elif tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._close({"table"}, _TABLE_SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        self._push(Element(tag, attributes))

    def _enter_table(self, tag: str) -> None:
        """Close the open cell or row, and insert any implied row and row group that ``tag`` requires."""
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else _TABLE_STRUCTURE_TAGS - {"tr"} if tag == "tr" else {"table"}
        )
        del self._open[self._find(parent_tags, ()) + 1 :]
        if self._open[-1].tag == "table" and (tag in CELL_TAGS or tag == "tr"):
            self._push(Element("tbody"))
        if self._open[-1].tag != "tr" and tag in CELL_TAGS:
            self._push(Element("tr"))

    def _push(self, element: Element) -> None:
        if (
            len(self._open) >= MAX_DEPTH
            and element.tag not in _VOID_TAGS
            and element.tag not in _TABLE_PART_TAGS
        ):
            del self._open[MAX_DEPTH - 1 :]
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPE)):
            self._open[-1].children.append(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif (
            tag in BLOCK_TAGS
            or tag in _SCOPE
            or tag in ("audio", "canvas", "select", "svg", "video")
        ):
            scope = (
                ()
                if tag == "template"
                else CELL_TAGS | _TABLE_SCOPE | (LIST_TAGS if tag == "li" else set())
            )
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
        elif depth := self._find({tag}, _SCOPE):
            # Closing a misnested inline element leaves the block elements inside it open.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _close(self, tags: set[str], scope: set[str]) -> None:
        if depth := self._find(tags, scope):
            del self._open[depth:]

    def _find(self, tags: set[str], scope: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none within ``scope``."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope:
                break
        return 0


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    """Return attribute values by name, keeping the first occurrence of a duplicate attribute."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(text))
    }
