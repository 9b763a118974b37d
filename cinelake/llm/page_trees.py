"""Parse HTML pages into trees of block elements and align pairs of trees."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

TEXT = "#text"

# Tree structure without text: (tag, attribute tokens, children), with adjacent duplicates merged.
Layout = tuple[str, str, tuple["Layout", ...]]

# HTML tag categories: non-content, block-level and void (no end tag).
_NON_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|button"
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Text directly inside these tags is split on <br>, its only paragraph separator.
_LINE_SPLIT_TAGS = frozenset("article body center div main section td".split())
# Open elements, in addition to <p>, that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 100
# Longer sibling sequences are treated as lists, where items with the same layout share an index.
_LIST_LENGTH = 64

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"<(?:({_NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric suffixes count as tokens only if they are too short to be page ids, as in "col2".
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|(?<=[A-Za-z])\d\d?(?!\d)")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node:
    """A block element, or a run of `text` with `linked` characters inside links.

    `places` maps each of the `children` to the index of the corresponding child of `layout`.
    """

    __slots__ = ("tag", "names", "children", "text", "linked", "layout", "places")

    def __init__(
        self, tag: str, names: str = "", text: str = "", linked: int = 0
    ) -> None:
        self.tag = tag
        self.names = names
        self.text = text
        self.linked = linked
        self.children: list[Node] = []
        self.layout: Layout = (tag, names, ())
        self.places: list[int] = []

    def close(self) -> None:
        """Compute the layout after all children have been added."""
        layouts = [child.layout for child in self.children]
        self.places = list(
            accumulate((a != b for a, b in pairwise(layouts)), initial=0)
        )
        if self.places[-1] > _LIST_LENGTH:
            indices = {}
            self.places = [
                indices.setdefault(layout, len(indices)) for layout in layouts
            ]
        self.layout = (
            self.tag,
            self.names,
            tuple(dict(zip(self.places, layouts)).values()),
        )

    def texts(self) -> Iterator[Node]:
        """Yield the text runs in this subtree in document order."""
        if self.text:
            yield self
        for child in self.children:
            yield from child.texts()


def parse(page: str, block_names: frozenset[str] = frozenset()) -> Node:
    """Parse a page's visible text into a tree of block elements, tolerating malformed HTML.

    Inline elements are flattened into text unless a class, id or role token is in `block_names`.
    Elements without text are dropped, and hidden elements get the token `hidden`.
    """
    stack, fragments, link_chars, in_link = [Node("body")], [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            stack[-1].children.append(Node(TEXT, "", text, min(link_chars, len(text))))
        fragments.clear()
        link_chars = 0

    def close_element() -> Node:
        node = stack.pop()
        node.close()
        if stack and node.children:
            stack[-1].children.append(node)
        return node

    parts = [*_MARKUP.split(page.removeprefix("\ufeff")), None, None, None, None]
    for text, end_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append(html.unescape(text))
            link_chars += in_link * len(fragments[-1])
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if tag == "a":
            in_link = not end_slash
        if tag == "br" and stack[-1].tag in _LINE_SPLIT_TAGS:
            flush_text()
        elif tag == "br":
            fragments.append(" ")
        elif end_slash:
            if stack[-1].tag == tag or (
                tag in _BLOCK_TAGS and any(n.tag == tag for n in stack)
            ):
                flush_text()
                while close_element().tag != tag:
                    pass
        else:
            names = _extract_attribute_tokens(attributes) if attributes else ""
            if tag in _BLOCK_TAGS or (
                tag not in _VOID_TAGS and not block_names.isdisjoint(names.split())
            ):
                flush_text()
                while tag in _BLOCK_TAGS and stack[-1].tag in (
                    "p",
                    *_IMPLIED_END_TAGS.get(tag, ()),
                ):
                    close_element()
                if len(stack) > _MAX_DEPTH:
                    close_element()
                if tag not in _VOID_TAGS:
                    stack.append(Node(tag, names))
    flush_text()
    while len(stack) > 1:
        close_element()
    return close_element()


def enumerate_text_runs(root: Node) -> list[tuple[int, Node]]:
    """Return (layout leaf index, text run) pairs in document order."""
    indexed_runs = []

    def visit(node: Node, leaf_offset: int) -> int:
        if node.text:
            indexed_runs.append((leaf_offset, node))
            return leaf_offset + 1
        offsets = {0: leaf_offset}
        for index, child in zip(node.places, node.children):
            offsets[index + 1] = visit(child, offsets[index])
        return max(offsets.values())

    visit(root, 0)
    return indexed_runs


def slot_paths(layout: Layout, reference: Layout) -> list[str]:
    """Return the slot of each leaf in `layout`: the path of its aligned node in `reference`.

    Below the last aligned node, the path uses the layout's own tags and attribute tokens. It ends
    with the tokens of the leaf's parent element, so article text never shares a slot with a notice.
    """

    def walk(node: Layout, matching: dict, path: str) -> Iterator[str]:
        for index, child in enumerate(node[2]):
            segment, child_matching = matching.get(
                index, (f"{child[0]} {child[1]}", {})
            )
            if child[0] == TEXT:
                yield f"{path}/{segment} {node[1]}"
            yield from walk(child, child_matching, f"{path}/{segment}")

    return list(walk(layout, simple_tree_matching(layout, reference)[1], ""))


def simple_tree_matching(a: Layout, b: Layout) -> tuple[int, dict]:
    """Find the maximum-weight matching that preserves depth and sibling order (Yang, 1991).

    Nodes match on tag and count double if their tokens match too. Returns (weight, matching), where
    matching maps a child index in `a` to the matched child index in `b` and their subtree matching.
    """
    if a[0] != b[0]:
        return 0, {}
    child_matches = [[simple_tree_matching(x, y) for y in b[2]] for x in a[2]]
    dp = [[0] * (len(b[2]) + 1)]
    for candidates in child_matches:
        row = [0]
        for j, (weight, _) in enumerate(candidates):
            row.append(max(row[j], dp[-1][j + 1], dp[-1][j] + weight))
        dp.append(row)
    matching, i, j = {}, len(a[2]), len(b[2])
    while i and j:
        if dp[i][j] == dp[i - 1][j]:
            i -= 1
        elif dp[i][j] == dp[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matching[i] = (j, child_matches[i][j][1])
    return 1 + (a[1] == b[1]) + dp[-1][-1], matching


def _extract_attribute_tokens(attributes: str) -> str:
    """Return an element's class, id and role tokens, plus `hidden` if it is hidden."""
    tokens = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            tokens.update(token.lower() for token in _NAME_WORD.findall(value))
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            tokens.add("hidden")
    return " ".join(sorted(tokens))
