import random
from collections import Counter

import pytest

from gridtally.llm.dedup.lines import remove_repeated_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    prose,
    with_conflicting_columns,
)


def reference_deduplicate_lines(texts, min_lines=3, min_words=50):
    """Deduplicate by brute force, comparing each run of lines with all runs that start earlier."""
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        duplicates = set()
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[i].strip() for i in non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    duplicates.update(range(start, stop))
                seen.add(run)
        removed = {
            n
            for i in duplicates
            for n in range(non_blank[i], non_blank[i + (i + 1 in duplicates)] + 1)
        }
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 9), (1, 50)])
def test_matches_brute_force_deduplication(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    pool = [
        "",
        "  ",
        "x",
        " x\r",
        *(prose(rng, size) for size in (2, 3, 5, 20, 31, 60)),
    ]
    texts = [
        "\n".join(rng.choices(pool, k=rng.randrange(14))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    result = remove_repeated_runs(make_documents(spark, texts), min_lines, min_words)
    assert collect_sorted(result, "text") == list(
        reference_deduplicate_lines(texts, min_lines, min_words)
    )


def test_reports_removed_runs_and_preserves_other_columns(spark):
    texts = ["a\nb\nc", "b", "new\na\n\nb\nc\nend", "z\n" * 20_000 + "last"]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "doc", "digest", "start", "N_REMOVED_LINES"
    )
    result = remove_repeated_runs(docs)
    assert collect_sorted(result, "text", "removed_runs", "n_removed_lines", "doc") == [
        ("a\nb\nc", [], 0, "clutter"),
        ("b", [], 0, "clutter"),
        ("new\nend", [(1, 5)], 4, "clutter"),
        ("z\nlast", [(1, 20_000)], 19_999, "clutter"),
    ]


def test_null_and_duplicate_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        *[(2, "d\ne\nf")] * 2,
        (3, "g\nh\ni"),
        (3, "g\nh\ni "),
    ]
    result = remove_repeated_runs(make_df(spark, rows)).selectExpr(
        "doc_id", "trim(text)"
    )
    expected = [
        (1, ""),
        (None, "a\nb\nc"),
        *[(2, "d\ne\nf")] * 2,
        (3, "g\nh\ni"),
        (3, ""),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_empty_table(spark):
    assert remove_repeated_runs(make_documents(spark, [])).collect() == []
