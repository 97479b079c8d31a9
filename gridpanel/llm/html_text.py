"""Extract the visible text of web pages, preserving the layout a text browser would produce."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame

from gridpanel.llm.batches import map_text_batches
from gridpanel.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Document,
    Element,
)

# Wider cells and rows overflow their columns, so that one long cell does not pad every row.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1_000

# The parts of the HTML standard's default style sheet that affect text.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_INDENTS = {"blockquote": "    ", "dd": "    ", "li": "* "}
_INHERITED_PROPERTIES = ("visibility", "white-space")
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "list-item", "table", "table-row"}
)

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_RESULT_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``title`` and the visible ``text`` of each row's ``html``, without a shuffle.

    Block elements start a new line, and blank lines surround paragraphs, headings, lists and tables. List items get a
    bullet or number, and table cells are aligned in columns. Scripts, closed dialogs and details, and content hidden
    by a ``hidden`` attribute, an inline style or a tag, class or id rule are omitted. Everything else is kept,
    including boilerplate such as menus.

    Null or empty HTML yields empty text and a null title. Long, truncated and malformed pages are rendered in full.
    Duplicate rows and rows with null ids or URLs are preserved, empty input yields no rows, and extra columns are
    ignored.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array([render(page) for page in html_batch.to_pylist()], _RESULT_TYPE)

    rendered = map_text_batches(
        "html", lambda: render_batch, "struct<title: string, text: string>"
    )
    return pages_df.select("page_id", "url", rendered.alias("page")).select(
        "page_id", "url", "page.*"
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    document = Document(html)
    lines = _Layout(document.style_sheets).lines([document.body], {})
    return document.title, "\n".join(line.rstrip(" ") for line in lines)


class _LineBuffer:
    """Accumulates output lines. Spaces and line breaks are deferred until text follows so they can be collapsed."""

    def __init__(self):
        self._parts = []
        self._breaks = 0
        self._space = False

    def write(self, text: str, white_space: str) -> None:
        if white_space.startswith(("pre", "break-spaces")):
            for line_index, line in enumerate(text.split("\n")):
                self._breaks += bool(line_index)
                self._put(" ".join(line.split()) if white_space == "pre-line" else line)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._space |= text.startswith(" ")
            self._put(text.strip(" "))
            self._space |= text.endswith(" ")

    def separate(self, line_breaks: int) -> None:
        self._breaks = max(self._breaks, line_breaks)

    def lines(self) -> list[str]:
        return "".join(self._parts).split("\n") if self._parts else []

    def _put(self, text: str) -> None:
        if text:
            separator = (
                ("\n" * self._breaks or " " * self._space) if self._parts else ""
            )
            self._parts.append(
                separator + text.replace("\xa0", " ").replace("\xad", "")
            )
            self._breaks, self._space = 0, False


class _Layout:
    """Renders elements using a page's CSS rules. ``inherited`` holds the state passed from parent to child."""

    def __init__(self, style_sheets: list[str]):
        self._rules = _parse_top_level_rules("\n".join(style_sheets))

    def lines(self, nodes: list, inherited: dict) -> list[str]:
        buffer = _LineBuffer()
        self._emit(nodes, buffer, inherited)
        return buffer.lines()

    def _style(self, element: Element, inherited: dict) -> tuple[str, dict]:
        """Return the element's ``display`` value (empty for the default) and the state its children inherit."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return "none", inherited
        style = {"white-space": "pre"} if tag in _PREFORMATTED_TAGS else {}
        suffixes = [f".{name}" for name in attributes.get("class", "").split()] + [
            f"#{attributes.get('id', '')}"
        ]
        for selector in (
            tag,
            *(prefix + suffix for suffix in suffixes for prefix in ("", tag)),
        ):
            style |= self._rules.get(selector, {})
        style |= _parse_declarations(attributes.get("style", ""))
        overrides = {
            name: style[name]
            for name in _INHERITED_PROPERTIES
            if style.get(name, "inherit") != "inherit"
        }
        return (
            "none" if style.get("opacity") in ("0", "0.0") else style.get("display", "")
        ), inherited | overrides

    def _emit(self, nodes: list, buffer: _LineBuffer, inherited: dict) -> None:
        for node in nodes:
            if isinstance(node, str):
                if inherited.get("visibility") not in ("hidden", "collapse"):
                    buffer.write(node, inherited.get("white-space", "normal"))
                continue
            display, child_state = self._style(node, inherited)
            if display == "none":
                continue
            line_breaks = _count_line_breaks(node.tag, display, "markers" in inherited)
            buffer.separate(line_breaks)
            if node.tag == "br":
                buffer.write("\n", "pre")
            elif node.tag == "table":
                buffer.write("\n".join(self._table(node, child_state)), "pre")
            elif node.tag in _INDENTS and line_breaks:
                buffer.write("\n".join(self._indented(node, child_state)), "pre")
            else:
                markers = (
                    {"markers": _ListMarkers(node)} if node.tag in LIST_TAGS else {}
                )
                self._emit(_get_visible_children(node), buffer, child_state | markers)
            buffer.separate(line_breaks)

    def _indented(self, element: Element, inherited: dict) -> list[str]:
        in_list = element.tag == "li" and "markers" in inherited
        marker = (
            inherited["markers"].take(element) if in_list else _INDENTS[element.tag]
        )
        lines = self.lines(element.children, inherited)
        return [
            (" " * len(marker) if line_index else marker) + line
            for line_index, line in enumerate(lines)
        ]

    def _table(self, table: Element, inherited: dict) -> list[str]:
        """Render the caption and any content outside the cells, followed by the rows."""
        leading_lines, rows = [], []

        def extract_parts(
            parent: Element, state: dict, tags: set[str]
        ) -> list[tuple[Element, dict]]:
            mask = [
                isinstance(node, Element) and node.tag in tags
                for node in parent.children
            ]
            leading_lines.extend(
                self.lines(
                    [
                        node
                        for node, is_part in zip(parent.children, mask)
                        if not is_part
                    ],
                    state,
                )
            )
            styled = [
                (node, *self._style(node, state))
                for node, is_part in zip(parent.children, mask)
                if is_part
            ]
            return [
                (node, child_state)
                for node, display, child_state in styled
                if display != "none"
            ]

        row_groups = extract_parts(table, inherited, ROW_GROUP_TAGS)
        for group in sorted(
            row_groups,
            key=lambda group: ("thead", "tbody", "tfoot").index(group[0].tag),
        ):
            # Cells whose span covers the current row, as start column -> (end column, end row), both exclusive.
            active_spans = {}
            for row_index, row in enumerate(extract_parts(*group, {"tr"})):
                active_spans = {
                    start: ends
                    for start, ends in active_spans.items()
                    if ends[1] > row_index
                }
                column, cells = 0, []
                for cell, state in extract_parts(*row, CELL_TAGS):
                    while column in active_spans:
                        column = active_spans[column][0]
                    colspan, rowspan = (
                        min(max(_parse_int_attribute(cell, name, 1), 1), 1_000)
                        for name in ("colspan", "rowspan")
                    )
                    cells.append(
                        (column, column + colspan, self.lines(cell.children, state))
                    )
                    active_spans[column] = column + colspan, row_index + rowspan
                rows.append(cells)
        return leading_lines + _align_table_rows(rows)


class _ListMarkers:
    """Generates the bullets or numbers for a list."""

    def __init__(self, element: Element):
        self._numbered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        item_count = sum(
            isinstance(node, Element) and node.tag == "li" for node in element.children
        )
        self._next = _parse_int_attribute(
            element, "start", item_count if self._step < 0 else 1
        )

    def take(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. " if self._numbered else _INDENTS["li"]


def _count_line_breaks(tag: str, display: str, in_list: bool) -> int:
    if display.startswith("inline"):
        return 0
    if tag in _BLANK_LINE_TAGS and not (in_list and tag in LIST_TAGS):
        return 2
    return int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _get_visible_children(element: Element) -> list:
    attributes = element.attributes
    if element.tag == "details" and "open" not in attributes:
        return [
            node
            for node in element.children
            if isinstance(node, Element) and node.tag == "summary"
        ][:1]
    if element.tag == "input" and attributes.get("type", "text").lower() in (
        "button",
        "reset",
        "submit",
        "text",
    ):
        return [f" {attributes.get('value', '')} "]
    if (
        element.tag in _PREFORMATTED_TAGS
        and element.children
        and isinstance(element.children[0], str)
    ):
        return [element.children[0].removeprefix("\n"), *element.children[1:]]
    return element.children


def _align_table_rows(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """Format table rows as aligned lines of text. Each cell is (start column, exclusive end column, lines)."""
    spans_by_end = {0: []}
    for start, end, lines in (cell for row in rows for cell in row):
        spans_by_end.setdefault(start, [])
        width = max(map(_display_width, lines), default=0)
        spans_by_end.setdefault(end, []).append(
            (start, width and min(width, MAX_COLUMN_WIDTH) + 2)
        )
    column_offsets, offset = {}, 0
    for column in sorted(spans_by_end):
        offset = max(
            [
                offset,
                *(
                    column_offsets[start] + width
                    for start, width in spans_by_end[column]
                ),
            ]
        )
        column_offsets[column] = min(offset, MAX_TABLE_WIDTH)
    aligned_lines = []
    for row in rows:
        line_widths = [0] * max((len(lines) for *_, lines in row), default=0)
        line_parts = [[] for _ in line_widths]
        for start, _, lines in row:
            for line_index, text in enumerate(lines):
                if text:
                    padding = max(
                        column_offsets[start] - line_widths[line_index],
                        2 * bool(line_parts[line_index]),
                    )
                    line_parts[line_index].append(" " * padding + text)
                    line_widths[line_index] += padding + _display_width(text)
        aligned_lines += map("".join, line_parts)
    return aligned_lines


def _display_width(text: str) -> int:
    """Return the width of the text in terminal columns."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _parse_declarations(text: str) -> dict[str, str]:
    declarations = (part.partition(":") for part in text.lower().split(";") if part)
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _parse_top_level_rules(css: str) -> dict[str, dict[str, str]]:
    """Map selectors to declarations. Rules nested in at-rules such as ``@media`` are skipped as device-dependent."""
    rules, selectors, depth = {}, "", 0
    tokens = re.split(r"([{}])", re.sub(r"/\*.*?(?:\*/|\Z)", "", css, flags=re.DOTALL))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            selectors = "" if depth else text.rpartition(";")[2]
            depth = depth + 1
        elif depth:
            depth = depth - 1
            declarations = _parse_declarations(text)
            for selector in selectors.split(","):
                rules.setdefault(selector.strip(), {}).update(declarations)
    return rules
