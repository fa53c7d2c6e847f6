"""Extract visible text from web pages with a text-browser layout: block spacing, list markers and aligned tables."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from closecall.llm.corpus import sanitize_text
from closecall.llm.frames import apply_kernel
from closecall.llm.html_styles import apply_style_sheets, parse_declarations
from closecall.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    build_tree,
)

# Tags grouped by how a browser's default style sheet renders them.
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"optgroup", "option", "textarea"}
VERTICAL_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
INDENTED_TAGS = frozenset(("blockquote", "dd"))
PREFORMATTED_TAGS = frozenset(("pre", "textarea", "xmp"))

COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
BULLET, INDENT, GUTTER = "* ", "  ", 2

# Cap table padding so it can't dominate the output. Wider cells shift their neighbours to the right.
MAX_COLUMN_WIDTH = 80
MAX_PADDED_WIDTH = 400
MAX_COLUMN_SPAN = 64


class Style(NamedTuple):
    """Style properties inherited from the parent element."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class Cell(NamedTuple):
    """A rendered table cell, between the column edges ``left`` and ``right``."""

    left: int
    right: int
    lines: list[str]
    alignment: str


class Canvas:
    """A line buffer for rendered text. Spaces, margins and list markers are deferred until text follows them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.lead = ""
        self._parts: list[str] = []
        self._space = self._margin = False

    def put(self, text: str) -> None:
        """Append text verbatim to the current line."""
        if not self._parts:
            if self._margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self._parts, self.lead = [self.lead], " " * len(self.lead)
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._space = self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        """Append a text node, collapsing whitespace unless it is preformatted."""
        if preformatted:
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self.break_line()
                if line:
                    self.put(line)
            return
        text = COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self._space = text.endswith(" ")

    def break_line(self) -> None:
        """End the current line even if it is empty, unless nothing has been written yet."""
        if self._parts or self.lines:
            self.lines.append("".join(self._parts).rstrip(" "))
            self._parts = []

    def end_block(self, has_margin: bool = False) -> None:
        """Start subsequent text on a new line, preceded by a blank line if ``has_margin`` is set."""
        if self._parts:
            self.break_line()
        self._margin |= has_margin


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "FW")
        for c in text
    )


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?\d{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _is_displayed(element: Element) -> bool:
    tag, attributes, _ = element
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    return (
        tag not in NON_RENDERED_TAGS
        and parse_declarations(element).get("display", "none" if is_hidden else "")
        != "none"
    )


def _compute_style(element: Element, style: Style) -> Style:
    declarations = parse_declarations(element)
    visibility = declarations.get("visibility")
    white_space = declarations.get("white-space")
    return Style(
        visibility == "visible"
        or (style.visible and visibility not in ("collapse", "hidden")),
        (
            white_space.startswith("pre")
            if white_space
            else style.preformatted or element.tag in PREFORMATTED_TAGS
        ),
        style.in_list or element.tag in LIST_TAGS,
    )


def _iter_table_parts(
    parent: Element, target_tags: set[str], canvas: Canvas, style: Style
) -> Iterator[tuple[Element, Style]]:
    """Yield the displayed rows or cells under ``parent``. Other content, such as a caption, is rendered above the table."""
    for child in parent.children:
        if isinstance(child, str) or (
            child.tag not in target_tags
            and child.tag not in ROW_GROUP_TAGS
            and child.tag != "form"
        ):
            _render_node(child, canvas, style)
        elif _is_displayed(child) and child.tag in target_tags:
            yield child, style
        elif _is_displayed(child):
            yield from _iter_table_parts(
                child, target_tags, canvas, _compute_style(child, style)
            )


def _layout_table_rows(
    table: Element, canvas: Canvas, style: Style
) -> Iterator[list[Cell]]:
    """Yield each row's positioned cells, skipping columns occupied by a ``rowspan`` from an earlier row."""
    next_free_row: dict[int, int] = {}
    for row_index, (row, parent_style) in enumerate(
        _iter_table_parts(table, {"tr"}, canvas, style)
    ):
        cells, left = [], 0
        for cell, row_style in _iter_table_parts(
            row, CELL_TAGS, canvas, _compute_style(row, parent_style)
        ):
            while next_free_row.get(left, 0) > row_index:
                left += 1
            right = left + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            next_free_row |= dict.fromkeys(
                range(left, min(right, MAX_PADDED_WIDTH)),
                row_index + _get_int_attribute(cell, "rowspan", 1),
            )
            alignment = parse_declarations(cell).get(
                "text-align", cell.attributes.get("align", "").lower()
            )
            cells.append(Cell(left, right, _render_lines(cell, row_style), alignment))
            left = right
        yield [cell for cell in cells if cell.lines]


def _render_table(table: Element, canvas: Canvas, style: Style) -> None:
    rows = list(_layout_table_rows(table, canvas, style))
    cells_by_right_edge: dict[int, list[Cell]] = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_right_edge.setdefault(cell.left, [])
        cells_by_right_edge.setdefault(cell.right, []).append(cell)
    edge_offsets, offset = {}, 0
    for edge in sorted(cells_by_right_edge):
        for cell in cells_by_right_edge[edge]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, edge_offsets[cell.left] + width + GUTTER)
        edge_offsets[edge] = min(offset, MAX_PADDED_WIDTH)

    for row in rows:
        for cell_texts in zip_longest(*(cell.lines for cell in row)):
            parts, line_width = [], 0
            for cell, text in zip(row, cell_texts):
                if text:
                    padding = max(
                        edge_offsets[cell.right]
                        - edge_offsets[cell.left]
                        - GUTTER
                        - _display_width(text),
                        0,
                    )
                    start = edge_offsets[cell.left] + {
                        "center": padding // 2,
                        "right": padding,
                    }.get(cell.alignment, 0)
                    parts.append(
                        " " * max(start - line_width, GUTTER if parts else 0) + text
                    )
                    line_width += _display_width(parts[-1])
            canvas.end_block()
            canvas.put("".join(parts))


def _render_children(element: Element, canvas: Canvas, style: Style) -> None:
    tag, attributes, children = element
    if tag == "details" and "open" not in attributes:
        children = [
            child
            for child in children
            if not isinstance(child, str) and child.tag == "summary"
        ][:1]
    next_item_number = _get_int_attribute(element, "start", 1) if tag == "ol" else None
    for child in children:
        if (
            next_item_number is not None
            and not isinstance(child, str)
            and child.tag == "li"
            and _is_displayed(child)
        ):
            next_item_number = _get_int_attribute(child, "value", next_item_number) + 1
            _render_node(child, canvas, style, f"{next_item_number - 1}. ")
        else:
            _render_node(child, canvas, style)


def _render_node(
    node: Element | str, canvas: Canvas, style: Style, marker: str = BULLET
) -> None:
    if isinstance(node, str):
        canvas.write(node if style.visible else " ", style.preformatted)
    elif not _is_displayed(node):
        return
    elif node.tag == "br":
        canvas.break_line()
    else:
        display = parse_declarations(node).get("display")
        is_block = (
            not display.startswith(("contents", "inline"))
            if display
            else node.tag in LINE_BREAKING_TAGS
        )
        has_margin = node.tag in VERTICAL_MARGIN_TAGS and not (
            node.tag in LIST_TAGS and style.in_list
        )
        parent_indent = len(canvas.lead)
        if is_block:
            canvas.end_block(has_margin)
            canvas.lead += (
                marker
                if node.tag == "li"
                else INDENT if node.tag in INDENTED_TAGS else ""
            )
        (_render_table if node.tag == "table" else _render_children)(
            node, canvas, _compute_style(node, style)
        )
        if is_block:
            canvas.end_block(has_margin)
            canvas.lead = canvas.lead[:parent_indent]


def _render_lines(element: Element, style: Style) -> list[str]:
    canvas = Canvas()
    _render_node(element, canvas, style)
    canvas.end_block()
    while canvas.lines and not canvas.lines[-1]:
        canvas.lines.pop()
    return canvas.lines


def render(page: str) -> str:
    """Return all visible text of an HTML page, based on its tags, attributes and embedded styles."""
    return "\n".join(_render_lines(apply_style_sheets(build_tree(page)), Style()))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's full visible text, replacing any existing column of that name.

    Boilerplate is not removed, linked style sheets are not fetched and scripts are not run. Malformed markup is
    repaired much as in a browser, and a null or empty page produces an empty string. Rows are rendered
    independently without a shuffle, so duplicates are preserved and other columns don't affect the result.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array([render(page) for page in batch.to_pylist()], pa.string())

    return pages.withColumn(
        "text",
        apply_kernel(
            pages.sparkSession, render_batch, sanitize_text(html_col), pa.string()
        ),
    )
