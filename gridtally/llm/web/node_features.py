"""Per-node features for the content extraction model: tag, attribute names, text and DOM position."""

import re

import numpy as np

from gridtally.llm.core.ragged import lengths_to_offsets
from gridtally.llm.web.dom import TEXT, Nodes

# HTML tags grouped by structural role.
_TAG_GROUPS = {
    "text": TEXT,
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "table",
    "cell": "caption td th tr",
    "quote": "blockquote pre",
    "figure": "figcaption figure",
    "section": "section",
    "article": "article",
    "main": "main",
}
# Keywords commonly found in tags, classes, ids and roles, grouped by the page region they suggest.
_CUE_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "header": "banner branding header masthead topbar",
    "byline": "author byline date dateline meta",
    "menu": "breadcrumb menu nav navbar navigation pager pagination skip toc toolbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad adsbygoogle advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment commentlist discussion disqus replies reply respond response",
    "links": "more popular recommended related share sharing social tags teaser trending",
}
_FIRST_BOILERPLATE_CUE = list(_CUE_KEYWORDS).index("menu")
# Boilerplate phrases typical of notices, adverts and comment sections.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|comments?|cookies?|copyright|log in|newsletter"
    r"|privacy|read more|related|reply|share|sign up|sponsored|subscribe)\b"
)
_MAX_BOILERPLATE_CHARS = 250
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def node_features(nodes: Nodes) -> np.ndarray:
    """Build one row of boolean features per node. Each row depends only on the node's own page."""
    tree = _TreeAggregator(nodes)
    group_by_tag = {
        tag: name for name, tags in _TAG_GROUPS.items() for tag in tags.split()
    }
    groups = np.array([group_by_tag.get(tag, "") for tag in nodes.tags])
    in_group = {name: groups == name for name in _TAG_GROUPS}
    cues, signatures = _cues_and_signatures(nodes)
    has_cue = dict(zip(_CUE_KEYWORDS, cues.T))

    own_chars = np.array(list(map(len, nodes.words))) * in_group["text"]
    own_non_link_chars = own_chars - np.array(nodes.link_chars)
    chars, non_link_chars, block_counts = map(
        tree.below, (own_chars, own_non_link_chars, in_group["text"])
    )
    page_text_ratio = non_link_chars / np.maximum(non_link_chars[tree.roots], 1)

    # Ignore boilerplate cues such as "with-sidebar" on wrappers that contain the article.
    has_title = tree.holds(in_group["title"])
    is_wrapper = tree.holds(
        in_group["main"] | in_group["article"] & has_title
    ) | has_title & (non_link_chars > 400)
    is_wrapper |= (chars == chars[tree.roots]) & (block_counts > 2)
    has_boilerplate_cue = cues[:, _FIRST_BOILERPLATE_CUE:].any(axis=1) & ~is_wrapper
    in_boilerplate = tree.within(has_boilerplate_cue)
    in_header = tree.within(has_cue["header"] & ~is_wrapper)
    is_content_tag = (in_group["article"] | in_group["main"]) & ~in_boilerplate

    is_boilerplate_text = np.array(
        [
            is_text and _is_boilerplate(text)
            for is_text, text in zip(in_group["text"], nodes.words)
        ]
    )
    is_repeated = tree.has_twin(signatures) & (block_counts > 1) & ~in_group["cell"]
    starts_with_boilerplate = (
        tree.first_below(in_group["text"], is_boilerplate_text)
        & ~has_title
        & (page_text_ratio < 0.95)
    )
    is_densest = tree.best_of_page(
        _count_paragraph_chars(tree, own_non_link_chars * ~in_boilerplate, block_counts)
    )
    is_page_title = tree.best_of_page(
        in_group["title"]
        * ~in_boilerplate
        * (2 - in_header + tree.within(is_content_tag))
    )
    landmarks = [
        is_densest,
        is_page_title,
        tree.enclosing(is_page_title, block_counts > 3),
        is_content_tag,
        in_group["article"] & ~in_boilerplate,
    ]

    features = np.column_stack(
        [
            np.ones(len(chars), bool),
            *in_group.values(),
            *(in_group["text"] & in_group[name][tree.parents] for name in _TAG_GROUPS),
            cues & ~is_wrapper[:, None],
            *(
                is_wrapper,
                has_boilerplate_cue,
                in_boilerplate,
                in_header,
                has_title,
                is_repeated,
                starts_with_boilerplate,
            ),
            *map(
                tree.within,
                (
                    has_cue["byline"] & ~is_wrapper,
                    has_cue["content"],
                    is_repeated,
                    starts_with_boilerplate,
                ),
            ),
            *(
                relation
                for landmark in landmarks
                for relation in tree.relations(landmark)
            ),
            _threshold_flags(non_link_chars, 0, 15, 40, 100, 250, 1000),
            _threshold_flags(page_text_ratio, 0.02, 0.1, 0.3, 0.6, 0.9),
            _threshold_flags(
                1 - non_link_chars / np.maximum(chars, 1), 0, 0.2, 0.5, 0.9
            ),
            _threshold_flags(chars / np.maximum(block_counts, 1), 20, 50, 120),
            _threshold_flags(block_counts, 0, 1, 3, 8),
            _threshold_flags(
                tree.below(is_boilerplate_text) / np.maximum(block_counts, 1),
                0,
                0.2,
                0.6,
            ),
        ]
    )
    # Add interaction terms, since a feature means different things for containers and text blocks.
    return np.hstack(
        [
            features,
            features & (block_counts > 1)[:, None],
            features & in_group["text"][:, None],
        ]
    )


class _TreeAggregator:
    """Aggregates values over subtrees and ancestors using prefix scans in document order."""

    def __init__(self, nodes: Nodes) -> None:
        self.stops = np.array(nodes.stops)
        self.numbers = np.arange(len(nodes.stops))
        is_root = np.array(nodes.parents) < 0
        self.parents = np.where(is_root, self.numbers, nodes.parents)
        self.roots = np.maximum.accumulate(self.numbers * is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.stops] - prefix_sums[:-1]

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.below(mask) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(self.stops * mask) > self.numbers

    def relations(self, mask: np.ndarray) -> list[np.ndarray]:
        """Return whether each node is, contains, is inside, precedes or follows a node in ``mask``."""
        contains = self.holds(mask)
        within = self.within(mask)
        prefix_sums = lengths_to_offsets(mask)
        disjoint = contains[self.roots] & ~contains & ~within
        follows = prefix_sums[:-1] > prefix_sums[self.roots]
        return [mask, contains, within, disjoint & ~follows, disjoint & follows]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node of each page, provided its score is positive."""
        best_indices = np.lexsort((-scores, self.roots))[self.roots]
        return (best_indices == self.numbers) & (scores > 0)

    def enclosing(self, mask: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Flag each page's innermost eligible node that contains the node in ``mask``."""
        return self.best_of_page((self.holds(mask) & eligible) * (self.numbers + 1))

    def first_below(self, is_candidate: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return whether the first candidate node in each subtree is in ``mask``."""
        candidates = np.append(np.flatnonzero(is_candidate), len(is_candidate))
        first_indices = candidates[np.searchsorted(candidates, self.numbers)]
        return (first_indices < self.stops) & np.append(mask, False)[first_indices]

    def has_twin(self, signatures: np.ndarray) -> np.ndarray:
        """Return whether each node has a sibling with the same signature."""
        keys = self.parents * len(signatures) + signatures
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse] > 1


def _cues_and_signatures(nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's cue flags and a signature id shared by nodes with the same tag and names."""
    signature_ids: dict[str, int] = {}
    node_names = (
        "" if tag == TEXT else f"{tag} {names}"
        for tag, names in zip(nodes.tags, nodes.words)
    )
    signatures = np.array(
        [signature_ids.setdefault(name, len(signature_ids)) for name in node_names]
    )
    vocabularies = [
        {word + suffix for word in keywords.split() for suffix in ("", "s")}
        for keywords in _CUE_KEYWORDS.values()
    ]
    token_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in signature_ids
    )
    cues = np.array(
        [
            [not tokens.isdisjoint(vocab) for vocab in vocabularies]
            for tokens in token_sets
        ]
    )
    return cues[signatures], signatures


def _count_paragraph_chars(
    tree: _TreeAggregator, own_chars: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Count the characters in each node's direct text and child paragraphs."""
    containers = np.where(
        block_counts[tree.parents] == 1, tree.parents[tree.parents], tree.parents
    )
    return np.bincount(containers, own_chars, len(own_chars))


def _is_boilerplate(text: str) -> bool:
    return (
        len(text) <= _MAX_BOILERPLATE_CHARS
        and _BOILERPLATE_PATTERN.search(text.lower()) is not None
    )


def _threshold_flags(values: np.ndarray, *thresholds: float) -> np.ndarray:
    return values[:, None] > np.array(thresholds)
