"""Extract the main text of web pages using a graphical model over each page's element tree."""

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from gridtally.llm.core.ragged import lengths_to_offsets
from gridtally.llm.core.tasks import MEGABYTE, with_arrow_columns, sanitise_text
from gridtally.llm.web.dom import TEXT, Nodes, parse_pages
from gridtally.llm.web.node_features import node_features
from gridtally.llm.web.tree_model import (
    BOILERPLATE,
    CONTENT,
    WRAPPER,
    Trees,
    content_marginals,
    fit_weights,
)

BLOCK_SEPARATOR = "\n\n"


def fit_content_model(
    labelled_pages: DataFrame,
    sample_pages: int = 1000,
    sample_bytes: int = 16 * MEGABYTE,
) -> np.ndarray:
    """Fit the model weights on a sample of labelled ``(html, main_text)`` rows.

    ``main_text`` is the expected output of ``extract_main_text``. The sample contains whole pages
    and is capped by ``sample_pages`` and ``sample_bytes``. Rows with a null in either column are
    ignored. Raises ``ValueError`` if no usable rows remain.
    """
    row_bytes = octet_length("html") + octet_length("main_text")
    sort_key = xxhash64("html", "main_text")
    candidates = (
        labelled_pages.select("html", "main_text")
        .filter(row_bytes <= sample_bytes)
        .orderBy(sort_key)
        .limit(sample_pages)
    )
    cumulative_bytes = F.sum(row_bytes).over(
        Window.orderBy(sort_key).rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = candidates.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= sample_bytes
    )
    rows = sample.select(sanitise_text("html"), sanitise_text("main_text")).collect()
    if not rows:
        raise ValueError("There is no labelled page to learn from.")
    pages, main_texts = zip(*rows)
    nodes = parse_pages(pages)
    return fit_weights(
        _build_trees(nodes), node_features(nodes), _label_nodes(nodes, main_texts)
    )


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Extract the likely content blocks of ``html``, adding or replacing ``text`` and ``n_chars``.

    A block is the text between two block-level tags, with character references decoded and
    whitespace, including ``<br>``, collapsed to single spaces. Blocks are joined in document order,
    separated by a blank line. Pages are parsed in full, with no size or depth limit, and
    independently, so no shuffle is needed. A null or empty page produces an empty string, and empty
    input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        nodes = parse_pages(html_batch.to_pylist())
        is_content = (
            content_marginals(_build_trees(nodes), node_features(nodes), weights)
            > threshold
        )
        texts = [
            BLOCK_SEPARATOR.join(
                nodes.words[block] for block in blocks if is_content[block]
            )
            for _, blocks in _blocks_by_page(nodes)
        ]
        return [texts, list(map(len, texts))]

    return with_arrow_columns(
        pages, extract_batch, "text string, n_chars long", sanitise_text("html")
    )


def _build_trees(nodes: Nodes) -> Trees:
    return Trees(np.array(nodes.parents), np.array(nodes.depths))


def _blocks_by_page(nodes: Nodes) -> list[tuple[int, list[int]]]:
    """Return the root index and text block indices of each page."""
    roots = [node for node, depth in enumerate(nodes.depths) if depth == 0]
    return [
        (
            root,
            [
                node
                for node in range(root, nodes.stops[root])
                if nodes.tags[node] == TEXT
            ],
        )
        for root in roots
    ]


def _label_nodes(nodes: Nodes, main_texts: list[str]) -> np.ndarray:
    """Derive node labels by aligning each page's text blocks with its main text.

    Matching blocks and their ancestors up to the lowest common ancestor are content. Higher
    ancestors and the page root are wrappers, and all other nodes are boilerplate.
    """
    labels = np.full(len(nodes.tags), BOILERPLATE)
    stops = np.array(nodes.stops)
    for (root, blocks), main_text in zip(_blocks_by_page(nodes), main_texts):
        expected_blocks = [
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        ]
        matcher = SequenceMatcher(
            None, [nodes.words[block] for block in blocks], expected_blocks, False
        )
        page = slice(root, stops[root])
        is_main = np.zeros(page.stop - root, bool)
        for start, _, count in matcher.get_matching_blocks():
            is_main[[block - root for block in blocks[start : start + count]]] = True
        prefix_counts = lengths_to_offsets(is_main)
        subtree_matches = prefix_counts[stops[page] - root] - prefix_counts[:-1]
        labels[page][subtree_matches > 0] = CONTENT
        if is_main.any():
            common_ancestors = np.flatnonzero(
                (subtree_matches == subtree_matches[0]) & ~is_main
            )
            labels[page][common_ancestors[:-1]] = WRAPPER
        labels[root] = WRAPPER
    return labels
