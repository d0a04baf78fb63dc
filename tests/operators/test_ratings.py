"""Tests for resolving directory ratings and updating the benchmark history."""

from datetime import datetime
from decimal import Decimal

from gridtally.operators.ratings import (
    resolve_observed_ratings,
    resolve_benchmarks,
    update_benchmark_history,
)
from tests.samples import feeds, ratings
from tests.support import values

PERIOD_COLUMNS = ("start_time", "stop_time", "service_level")


def make_gateway_feed(name, *levels):
    capabilities = "".join(
        f"\nGlueCECapability: CPUScalingReferenceSI00={level}" for level in levels
    )
    return "ce", f"GlueCEUniqueID: {name}{capabilities}"


def test_gateways_without_valid_benchmark_fall_back_to_cluster_value(spark):
    members = "".join(f"\nGlueForeignKey: GlueCEUniqueID={name}" for name in "abc")
    subcluster = "GlueChunkKey: GlueClusterUniqueID=farm\nGlueHostBenchmarkSI00: "
    feeds_df = feeds(
        spark,
        make_gateway_feed("a", 1, 53.53, "fast"),
        make_gateway_feed("b", "fast"),
        ("cluster", f"GlueClusterName: farm{members}"),
        *(("subcluster", subcluster + level) for level in ("n/a", "2000", "3000")),
    )
    inherited = [(name, 2000, "subcluster") for name in "bc"]
    expected = [("a", Decimal("53.53"), "capability"), *inherited]
    assert values(resolve_benchmarks(feeds_df), "ce", "si2k", "source") == expected


def test_rating_precedence_is_local_then_directory_then_manual(spark):
    manual = (("manual_spec", f"{name},si2k,1") for name in "abc")
    malformed = ("local_spec", "c,si2k,fast"), ("local_spec", "c,si2k,3,4")
    local = "local_spec", "a,Si2k,3"
    feeds_df = feeds(
        spark,
        local,
        make_gateway_feed("a", 2),
        make_gateway_feed("b", 2),
        *manual,
        *malformed,
    )
    assert values(resolve_observed_ratings(feeds_df), "ce", "service_level") == [
        ("a", 3),
        ("b", 2),
        ("c", 1),
    ]


def test_history_update_detects_cumulative_drift_and_is_idempotent(spark):
    levels = enumerate(("10.000", "10.001", "10.002", "10.003"), start=1)
    observed_df = resolve_observed_ratings(
        feeds(
            spark,
            *(("manual_spec", f"ce1,hepspec,{level}", day) for day, level in levels),
        )
    )
    history_df = update_benchmark_history(ratings(spark), observed_df)
    changed_at = datetime(2024, 1, 3)
    expected = [
        (datetime(1970, 1, 1), changed_at, 10),
        (changed_at, None, Decimal("10.002")),
    ]
    assert values(history_df, *PERIOD_COLUMNS) == expected
    assert (
        values(update_benchmark_history(history_df, observed_df), *PERIOD_COLUMNS)
        == expected
    )


def test_rating_change_closes_all_open_periods(spark):
    history_df = ratings(spark, {"service_level": 12}, {"start_time": "2023-01-01"})
    observed_df = resolve_observed_ratings(
        feeds(spark, ("manual_spec", "ce1,HEPSPEC,12"))
    )
    current_df = update_benchmark_history(history_df, observed_df).filter(
        "stop_time IS NULL"
    )
    assert values(current_df, *PERIOD_COLUMNS) == [(datetime(2024, 1, 1), None, 12)]
