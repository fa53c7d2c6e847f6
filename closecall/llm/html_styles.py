"""Inline the layout rules from a page's embedded style sheets into its elements' ``style`` attributes.

Tag, class and ID selectors are supported, with descendant and child combinators. Other selectors,
such as ``:hover``, are skipped. Media queries are evaluated for a desktop screen.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from closecall.llm.html_tree import Element

SCREEN_WIDTH = 1280

# CSS properties that control visibility and spacing.
DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|text-align|visibility|white-space)\s*:([^;!]*)(!)?",
    re.IGNORECASE,
)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
SELECTOR = re.compile(r"[-\w\s.#*>]+")
COMPOUND, NAME = re.compile(r"(>\s*+)?([^\s>]+)"), re.compile(r"[.#]?[^.#]+|[.#]")
WIDTH_LIMIT = re.compile(r"\(\s*(min|max)-width\s*:\s*(\d{1,9})(?:\.\d+)?px\s*\)")


@dataclass(eq=False)
class Selectors:
    """A selector trie, so an element is only tested against rules that name it and whose ancestors matched."""

    following: dict[str, dict[tuple[bool, frozenset[str]], "Selectors"]] = field(
        default_factory=dict
    )
    declared: dict[tuple[str, bool], tuple] = field(default_factory=dict)


def _matches_screen_media(media: str) -> bool:
    def matches_condition(condition: str) -> bool:
        if limit := WIDTH_LIMIT.fullmatch(condition):
            return (
                int(limit[2]) <= SCREEN_WIDTH
                if limit[1] == "min"
                else int(limit[2]) >= SCREEN_WIDTH
            )
        return condition in ("", "all", "only screen", "screen")

    return any(
        all(matches_condition(part.strip()) for part in query.split("and"))
        for query in media.lower().split(",")
    )


def _iter_screen_rules(parent: Element) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each rule that applies to screen media, in document order."""
    for child in parent.children:
        if isinstance(child, str) or child.tag == "template":
            continue
        if child.tag != "style":
            yield from _iter_screen_rules(child)
            continue
        css = COMMENT.sub(
            " ", "".join(part for part in child.children if isinstance(part, str))
        )
        parts = re.split(r"([{}])", css)
        block_stack = [("@", _matches_screen_media(child.attributes.get("media", "")))]
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                (parent_prelude, parent_applies), prelude = (
                    block_stack[-1],
                    text.rpartition(";")[2].strip(),
                )
                matches_media = not prelude.startswith("@") or _matches_screen_media(
                    prelude.lower().removeprefix("@media")
                )
                block_stack.append(
                    (
                        prelude,
                        parent_applies
                        and parent_prelude.startswith("@")
                        and matches_media,
                    )
                )
            elif len(block_stack) > 1 and (closed_block := block_stack.pop())[1]:
                yield closed_block[0], text


def _apply_cascade(
    parent: Element, ancestor_matches: set[Selectors], parent_matches: set[Selectors]
) -> None:
    for child in (child for child in parent.children if not isinstance(child, str)):
        tag, attributes, _ = child
        names = {
            "*",
            tag,
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        names.update(f"#{name}" for name in attributes.get("id", "").split())
        matches = {
            next_node
            for prefix_node in ancestor_matches
            for name in names
            for (
                is_child_combinator,
                required_names,
            ), next_node in prefix_node.following.get(name, {}).items()
            if required_names <= names
            and (not is_child_combinator or prefix_node in parent_matches)
        }
        if sorted_declarations := sorted(
            entry for node in matches for entry in node.declared.values()
        ):
            attributes["style"] = ";".join(
                [
                    *(entry[-1] for entry in sorted_declarations),
                    attributes.get("style", ""),
                ]
            )
        _apply_cascade(child, ancestor_matches | matches, matches)


def apply_style_sheets(body: Element) -> Element:
    """Prepend matching declarations to each element's inline style, by ascending specificity then source order."""
    root = Selectors()
    for rule_index, (selectors, block) in enumerate(_iter_screen_rules(body)):
        declarations = {
            (name.lower(), important): value
            for name, value, important in DECLARATION.findall(block)
        }
        for selector in filter(
            SELECTOR.fullmatch, selectors.split(",") if declarations else ()
        ):
            node, tag_count = root, 0
            for child_combinator, compound in COMPOUND.findall(selector):
                names = frozenset(
                    name if name[0] in ".#" else name.lower()
                    for name in NAME.findall(compound)
                )
                node = node.following.setdefault(min(names), {}).setdefault(
                    (bool(child_combinator), names), Selectors()
                )
                tag_count += compound[0].isalpha()
            precedence = (
                selector.count("#"),
                selector.count("."),
                tag_count,
                rule_index,
            )
            for (name, important), value in declarations.items():
                node.declared[name, bool(important)] = (
                    *precedence,
                    f"{name}:{value}{important}",
                )
    if root.following:
        _apply_cascade(Element("", {}, [Element("html", {}, [body])]), {root}, set())
        # Ignore styles on the body: pages only hide it until a script has run.
        body.attributes.clear()
    return body


def parse_declarations(element: Element) -> dict[str, str]:
    """Parse an element's layout properties. ``!important`` takes precedence; otherwise the last declaration wins."""
    if "style" not in element.attributes:
        return {}
    declarations = DECLARATION.findall(element.attributes["style"].lower())
    return {
        name: value.strip()
        for name, value, _ in sorted(
            declarations, key=lambda declaration: declaration[2]
        )
    }
