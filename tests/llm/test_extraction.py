import random
from itertools import product

import numpy as np
import pytest

from gridtally.llm.web.dom import TEXT, parse_pages
from gridtally.llm.web.extraction import extract_main_text, fit_content_model
from gridtally.llm.web.node_features import node_features
from gridtally.llm.web.tree_model import NUM_STATES, WRAPPER, Trees
from tests.llm.support import (
    make_df,
    collect_sorted,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

LABELLED_PAGE_SCHEMA = "html string, main_text string"
PAGE_SCHEMA = "page_id long, html string"


def labelled_page(seed):
    """Return a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)
    title, *paragraphs = (
        prose(rng, rng.randint(2, 40)) for _ in range(rng.randint(2, 7))
    )
    body = "".join(
        f"<p>{text}" + "<div class=ad>Buy</div>" * (rng.random() < 0.3)
        for text in paragraphs
    )
    comments = "".join(
        f"<article><p>{prose(rng, 60)}</article>" for _ in range(rng.randrange(5))
    )
    html = (
        f"<nav><a href=/>{prose(rng, 2)}</a></nav>"
        f"<main><article><h1>{title}</h1>{body}</article>"
        f"<div id=comments>{comments}</div></main>"
        f"<aside><p>{prose(rng, 50)}</aside><footer>Us</footer>"
    )
    return html, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def weights(spark):
    pages = [*map(labelled_page, range(60)), (None, "a"), ("<p>a", None), ("", "")]
    return fit_content_model(
        with_conflicting_columns(make_df(spark, pages, LABELLED_PAGE_SCHEMA), "so_far")
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c<br>d\n e<p>f", ["a bc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41; &copy x&nbsp;y", ["<p> &amp; éA © x y"]),
        (
            '<title>t</title><script>a="</p>"</SCRIPT >x<style>p{}</style><!-- <p>c --> y',
            ["x y"],
        ),
        ('<div title="a>b">1 < 2</div>z<hr>w', ["1 < 2", "z", "w"]),
        (
            '<p hidden>a<p style="display: none">b</p>'
            '<div class="hidden-xs">c<button>d</button></div>',
            ["c"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ("<b>a<p>b</b>c</p></div></span>d<svg/>e", ["a", "bc", "de"]),
        ("\ufeff<!DOCTYPE html><![if x]>a<a href='", ["a"]),
        ("a<script>b", ["a"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long numbers"
        ),
    ],
)
def test_parses_text_blocks(html, blocks):
    nodes = parse_pages([html])
    assert [text for tag, text in zip(nodes.tags, nodes.words) if tag == TEXT] == blocks


def test_sum_product_matches_enumeration():
    parents = np.array([-1, 0, 0, 2, 2, 3, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    log_potentials = np.random.default_rng(0).normal(
        size=(len(parents), NUM_STATES, NUM_STATES)
    )
    non_roots = np.flatnonzero(depths)
    expected = np.zeros_like(log_potentials)
    for assignment in product(range(NUM_STATES), repeat=len(non_roots)):
        states = np.full(len(parents), WRAPPER)
        states[non_roots] = assignment
        indices = non_roots, states[parents[non_roots]], states[non_roots]
        expected[indices] += np.exp(log_potentials[indices].sum())
    marginals, log_partition = Trees(parents, depths).sum_product(
        log_potentials.transpose(1, 2, 0)
    )
    marginals = marginals.transpose(2, 0, 1)
    assert log_partition == pytest.approx(np.log(expected[1].sum()))
    assert marginals[non_roots] == pytest.approx(
        expected[non_roots] / expected[1].sum()
    )


def test_features_are_independent_of_batching():
    pages = [labelled_page(1)[0], "", "<h1>a</h1>", labelled_page(2)[0]]
    unbatched = np.vstack([node_features(parse_pages([page])) for page in pages])
    assert (node_features(parse_pages(pages)) == unbatched).all()


def test_held_out_pages(spark, weights):
    htmls, texts = zip(*map(labelled_page, range(100, 160)))
    result = extract_main_text(make_df(spark, enumerate(htmls), PAGE_SCHEMA), weights)
    assert collect_sorted(result, "text", "n_chars") == [
        (text, len(text)) for text in texts
    ]
    assert "Exchange" not in get_executed_plan(result)


def test_edge_case_long_nested_and_duplicate_pages(spark, weights):
    html, text = labelled_page(7)
    paragraphs = [f"😀 {prose(random.Random(seed), 20)}" for seed in range(5000)]
    long_html = html.replace(
        "</article>", "".join(f"<p>{p}" for p in paragraphs) + "</article>", 1
    )
    htmls = [None, "", "<script>a</script>", "<div>" * 5000, html, html, long_html]
    pages = with_conflicting_columns(
        make_df(spark, [(None, page) for page in htmls], PAGE_SCHEMA), "text", "n_chars"
    )
    expected = ["", "", "", "", text, text, "\n\n".join([text, *paragraphs])]
    actual = extract_main_text(pages, weights).collect()
    assert [(row.text, row.n_chars) for row in actual] == [
        (body, len(body)) for body in expected
    ]


def test_empty_tables(spark, weights):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA), weights).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(make_df(spark, [], LABELLED_PAGE_SCHEMA))
