"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import numpy as np

from gridtally.llm.core.ragged import lengths_to_offsets

TEXT, PAGE = "#text", "#page"

# Tags grouped by their rendering and parsing rules in the HTML standard.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body tbody thead tfoot colgroup".split())
_CONTROL_AND_MEDIA_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr", "caption"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*>?",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate numeric references, since Python rejects integer strings with thousands of digits.
# Eight digits already exceed the maximum code point.
_NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Nodes:
    """The nodes of a batch of pages in document order. The subtree of ``i`` is ``i:stops[i]``."""

    tags: list[str] = field(default_factory=list)
    # An element's class, id and role, or a text block's text.
    words: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    stops: list[int] = field(default_factory=list)

    def add(self, tag: str, parent: int, words: str = "", link_chars: int = 0) -> int:
        self.tags.append(tag)
        self.words.append(words)
        self.link_chars.append(link_chars)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.parents.append(parent)
        self.stops.append(len(self.tags))
        return len(self.tags) - 1


def parse_pages(pages: list[str]) -> Nodes:
    """Parse each page into a tree, omitting anything a browser would not render as text."""
    nodes = Nodes()
    for html in pages:
        _PageParser(nodes).read(html)
    return _prune_nodes(nodes)


def _prune_nodes(nodes: Nodes) -> Nodes:
    """Drop elements without text, and any ``div`` with no class, id or role wrapping one element."""
    tags = np.array(nodes.tags, object)
    parents = np.array(nodes.parents)
    stops = np.array(nodes.stops)
    text_offsets = lengths_to_offsets(tags == TEXT)
    has_text = text_offsets[stops] > text_offsets[:-1]
    is_root = parents < 0
    child_mask = has_text & ~is_root
    # Text blocks have weight 2, so a total of 1 means the only child is an element.
    child_weights = np.bincount(
        parents[child_mask], 1 + (tags == TEXT)[child_mask], len(tags)
    )
    is_redundant_div = (
        (child_weights == 1) & (tags == "div") & (np.array(nodes.words, object) == "")
    )
    keep_mask = is_root | has_text & ~is_redundant_div
    nearest_kept = np.where(keep_mask, np.arange(len(tags)), parents)
    while not keep_mask[nearest_kept].all():
        nearest_kept = nearest_kept[nearest_kept]
    new_indices = lengths_to_offsets(keep_mask)
    pruned = Nodes()
    new_parents = np.where(is_root, -1, new_indices[nearest_kept[parents]]).tolist()
    for node in np.flatnonzero(keep_mask).tolist():
        pruned.add(
            nodes.tags[node],
            new_parents[node],
            nodes.words[node],
            nodes.link_chars[node],
        )
    pruned.stops = new_indices[stops[keep_mask]].tolist()
    return pruned


class _OpenElement(NamedTuple):
    tag: str
    # Stack index and node index of the nearest block element.
    block: int
    node: int
    hidden: bool
    in_link: bool


class _PageParser:
    def __init__(self, nodes: Nodes) -> None:
        self._nodes = nodes
        self._stack = [_OpenElement(PAGE, 0, nodes.add(PAGE, -1), False, False)]
        self._places = defaultdict(list, {PAGE: [0]})
        self._text: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        pos = int(html.startswith("\ufeff"))
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            slash, name, attributes = match.groups("")
            tag = name.lower()
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            elif slash:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
                )
            elif tag and tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
                self._open(tag, attributes)
        self._add_text(html[pos:])
        self._close_from(0)

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_AND_MEDIA_TAGS and attributes.endswith("/"):
            return
        is_block = tag in _BLOCK_TAGS or "-" in tag and self._block_tag() != "p"
        while is_block and self._block_tag() in _IMPLICITLY_CLOSED_TAGS.get(
            tag, ("p",)
        ):
            self._close_from(self._stack[-1].block)
        identifiers, invisible = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        _, block, node, hidden, in_link = self._stack[-1]
        hidden = hidden or invisible or tag in _CONTROL_AND_MEDIA_TAGS
        if is_block:
            block = len(self._stack)
            if not hidden:
                self._end_block()
                node = self._nodes.add(tag, node, identifiers)
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, block, node, hidden, in_link or tag == "a")
        )

    def _close(self, tag: str) -> None:
        """Handle an end tag. Inline formatting tags do not close blocks opened inside them."""
        if stack_indices := self._places[tag]:
            closes_blocks = (
                tag in _BLOCK_TAGS
                or tag == "a"
                or self._stack[stack_indices[-1]].hidden
            )
            if closes_blocks or stack_indices[-1] >= self._stack[-1].block:
                self._close_from(stack_indices[-1])
        elif tag == "p":
            self._end_block()

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            top = self._stack[-1]
            if top.block == len(self._stack) - 1 and not top.hidden:
                self._end_block()
                self._nodes.stops[top.node] = len(self._nodes.tags)
            self._places[self._stack.pop().tag].pop()

    def _block_tag(self) -> str:
        return self._stack[self._stack[-1].block].tag

    def _add_text(self, raw: str) -> None:
        if not self._stack[-1].hidden:
            self._text.append(
                unescape(
                    _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
                )
            )
            self._link_chars += self._stack[-1].in_link * len(self._text[-1])

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self._nodes.add(
                    TEXT, self._stack[-1].node, text, min(self._link_chars, len(text))
                )
            self._text, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-separated class, id and role, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    invisible = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        " ".join(values[name] for name in ("class", "id", "role") if name in values),
        invisible,
    )
