"""A lenient, linear-time HTML tree builder that infers omitted optional tags."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Matches a comment, tag or declaration. If it is never closed, the match extends to the end of the input.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+)>?
         |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")

# Tags grouped by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("tbody", "tfoot", "thead"))
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li main nav p pre search section summary table xmp".split()
    )
)
# Except for table parts, a tag inside one of these elements cannot close an element outside it.
SCOPE_BOUNDARY_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to the open tags it implicitly closes and the boundary tags that stop the search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_BOUNDARY_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_BOUNDARY_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_BOUNDARY_TAGS | {"select"}),
    "optgroup": ({"optgroup", "option"}, SCOPE_BOUNDARY_TAGS | {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_BOUNDARY_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_BOUNDARY_TAGS | {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, SCOPE_BOUNDARY_TAGS | (BLOCK_TAGS - HEADING_TAGS))
    ),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table", "template"})
    ),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, {"table", "template"})),
}
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

# As in browsers, elements nested deeper than this become siblings; their text is preserved.
MAX_DEPTH = 128


class Element(NamedTuple):
    """An HTML element node. Its children are elements and text strings."""

    tag: str
    attributes: dict[str, str]
    children: list


def _unescape(text: str) -> str:
    return (
        html.unescape(OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _tokenize(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``("text", text, "")``, ``("start", tag, attributes)`` and ``("end", tag, "")`` tokens in document order."""
    position = 0
    while match := MARKUP.search(page, position):
        if match.start() > position:
            yield "text", _unescape(page[position : match.start()]), ""
        position, (closing_slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing_slash:
            yield "end", tag, ""
        elif tag:
            yield "start", tag, attributes
            if tag not in VOID_TAGS and (
                attributes == "/" or attributes.endswith((" /", '"/', "'/"))
            ):
                yield "end", tag, ""
            elif tag in RAW_TEXT_TAGS:
                start = position
                position = RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
                yield "text", (
                    _unescape(page[start:position])
                    if tag == "textarea"
                    else page[start:position]
                ), ""
    yield "text", _unescape(page[position:]), ""


def _close_implied_tags(
    stack: list[Element], tags_to_close: set[str], boundary_tags: set[str]
) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags_to_close:
            del stack[depth:]
        elif stack[depth].tag in boundary_tags:
            return


def _handle_start_tag(stack: list[Element], tag: str, attributes: str = "") -> None:
    if tag in BLOCK_TAGS:
        _close_implied_tags(stack, {"p"}, SCOPE_BOUNDARY_TAGS)
    if tag in IMPLIED_END_TAGS:
        _close_implied_tags(stack, *IMPLIED_END_TAGS[tag])
    if tag in CELL_TAGS and (
        stack[-1].tag == "table" or stack[-1].tag in ROW_GROUP_TAGS
    ):
        _handle_start_tag(stack, "tr")
    del stack[MAX_DEPTH:]
    attribute_matches = reversed(ATTRIBUTE.findall(attributes))
    element = Element(
        tag, {name.lower(): "".join(values) for name, *values in attribute_matches}, []
    )
    stack[-1].children.append(element)
    if tag not in VOID_TAGS:
        stack.append(element)


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    boundary_tags = (
        {"table", "template"}
        if tag == "table" or tag in TABLE_PART_TAGS
        else SCOPE_BOUNDARY_TAGS
    )
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            # A misnested inline end tag doesn't close block elements that were opened inside its element.
            is_inline = (
                tag not in BLOCK_TAGS
                and tag not in SCOPE_BOUNDARY_TAGS
                and tag not in TABLE_PART_TAGS
            )
            stack[depth:] = [
                descendant
                for descendant in stack[depth + 1 :]
                if is_inline and descendant.tag in BLOCK_TAGS
            ]
            return
        if stack[depth].tag in boundary_tags and tag != "template":
            break
    if tag in ("br", "p"):
        stack[-1].children.append(Element(tag, {}, []))


def build_tree(page: str) -> Element:
    """Parse an HTML page and return its body. Head content is kept as children of the body but is not rendered."""
    stack = [Element("body", {}, [])]
    for token_type, value, attributes in _tokenize(
        page.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    ):
        if token_type == "text":
            stack[-1].children.append(value)
        elif token_type == "end":
            _handle_end_tag(stack, value)
        elif value not in ("body", "head", "html"):
            _handle_start_tag(stack, value, attributes)
    return stack[0]
