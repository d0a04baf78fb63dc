"""Tests for filter conditions and selecting records to publish."""

from datetime import date, datetime

import pytest

from gridtally.operators import selection
from gridtally.operators.selection import Condition, filter_records
from tests.samples import make_jobs, summaries
from tests.support import values


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        ([], [1, 2, 3]),
        ([("processors", "=", 2)], [2]),
        ([("processors", ">", 1), ("processors", "<=", 2)], [2]),
        ([("processors", "in", [1, 3])], [1, 3]),
        ([("processors", "not in", [1, 3])], [2]),
        ([("processors", "in", [])], []),
        ([("vo", "=", "VO1"), ("end_time", ">=", date(2024, 3, 10))], [1, 2, 3]),
        ([("site", "=", "a")], []),
    ],
)
def test_keeps_records_matching_all_conditions(spark, conditions, expected):
    jobs_df = make_jobs(spark, *({"processors": count} for count in (1, 2, 3)))
    assert values(filter_records(jobs_df, conditions), "processors") == expected


def test_unknown_comparison_operator_raises(spark):
    with pytest.raises(ValueError, match="Unknown relation"):
        filter_records(make_jobs(spark), [Condition("site", "like", "A%")])


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({}, ["A", "b"]),
        ({"local_jobs": True, "exclude_vos": ["a"]}, ["b", "c"]),
        ({"include_vos": ["a", "c"], "exclude_vos": ["a"]}, ["A"]),
    ],
)
def test_filters_publishable_jobs_by_vo_and_infrastructure_type(
    spark, choice, expected
):
    jobs_df = make_jobs(
        spark, {"vo": "A"}, {"vo": "b"}, {"vo": "c", "infrastructure_type": "local"}
    )
    assert values(selection.select_publishable(jobs_df, **choice), "vo") == expected


def test_gap_excludes_start_boundary_and_includes_end_boundary(spark):
    jobs_df = make_jobs(spark, {"end_time": "2024-01-01"}, {"end_time": "2024-02-01"})
    gap_df = selection.select_gap(jobs_df, date(2024, 1, 1), date(2024, 1, 31))
    assert values(gap_df, "end_time") == [datetime(2024, 2, 1)]


def test_recent_summaries_start_with_the_previous_month(spark):
    earliest_end_times = (None, "2023-11-30 23:59:59", "2023-12-01")
    summaries_df = summaries(
        spark, *({"earliest_end_time": ts} for ts in earliest_end_times)
    )
    recent_df = selection.select_recent_summaries(summaries_df, datetime(2024, 1, 1, 1))
    assert values(recent_df, "earliest_end_time") == [datetime(2023, 12, 1)]
