"""Tests for monthly CPU summaries, summary reports and audits."""

from decimal import Decimal

from gridtally.operators import audits, reports
from gridtally.operators.conform import conform_jobs, conform_summaries
from gridtally.operators.summaries import (
    combine_summaries,
    normalise_summaries,
    rollup_normalised_summaries,
    summarise_jobs_normalised,
)
from tests import samples
from tests.support import values

SI2K = {"service_level_type": "Si2k"}


def summarise_sample_jobs(spark, *rows):
    return summarise_jobs_normalised(conform_jobs(samples.make_jobs(spark, *rows)))


def make_received_summaries(spark, *rows):
    return conform_summaries(samples.summaries(spark, *rows))


def test_normalised_duration_is_rounded_once_per_summary(spark):
    summary_df = summarise_sample_jobs(
        spark, *[{**SI2K, "service_level": 1125, "wall_duration": 1}] * 3
    )
    assert values(summary_df, "normalised_wall_duration") == [14]


def test_rating_type_is_case_insensitive_and_normalisation_skips_negative_durations(
    spark,
):
    summary_df = summarise_sample_jobs(
        spark,
        {"service_level_type": "Hepspec", "wall_duration": 100},
        {"wall_duration": -30},
    )
    assert values(summary_df, "wall_duration", "normalised_wall_duration") == [
        (70, 1000)
    ]


def test_received_summaries_override_job_totals_and_normalised_summaries_are_added(
    spark,
):
    combined_df = combine_summaries(
        summarise_sample_jobs(spark, {}, {}, {}),
        make_received_summaries(spark, {"number_of_jobs": 5}),
        make_received_summaries(spark, {"number_of_jobs": 7}),
    )
    assert values(combined_df, "source", "number_of_jobs") == [
        ("normalised", 7),
        ("summary", 5),
    ]
    assert values(rollup_normalised_summaries(combined_df), "number_of_jobs") == [12]


def test_reports_convert_durations_to_hours(spark):
    usage = {
        **SI2K,
        "service_level": 1000,
        "wall_duration": 234000,
        "cpu_duration": 246600,
    }
    normalised_df = normalise_summaries(
        make_received_summaries(spark, usage, {"wall_duration": 9, "number_of_jobs": 0})
    )
    hour_columns = ("normalised_wall_hours", "normalised_cpu_hours")
    assert values(
        reports.report_site_vo_cpu(normalised_df), "cpu_hours", *hour_columns
    ) == [(69, 65, 69)]
    assert values(reports.report_user_usage(normalised_df), *hour_columns) == [
        (Decimal("260.03"), 274)
    ]


def test_equivalent_si2k_and_hepspec_ratings_are_grouped(spark):
    summaries_df = make_received_summaries(
        spark, {}, {**SI2K, "service_level": 2500}, {"service_level_type": ""}
    )
    assert values(
        reports.report_si2k_history(summaries_df), "si2k", "number_of_jobs"
    ) == [(2500, 2)]
    assert values(
        reports.report_hepspec_history(summaries_df), "hepspec", "number_of_jobs"
    ) == [(10, 2)]


def test_reconciles_sync_counts_with_received_counts(spark):
    sync_df = make_received_summaries(
        spark, *({"usage_month": m, "number_of_jobs": m} for m in (1, 2, 3))
    )
    received_df = make_received_summaries(
        spark, *({"usage_month": m, "number_of_jobs": 2} for m in (1, 2, 4))
    )
    states = values(
        audits.reconcile_sync_counts(sync_df, received_df), "missing_jobs", "state"
    )
    assert states == [(-2, "no_sync"), (-1, "surplus"), (0, "ok"), (3, "missing")]


def test_only_sites_with_jobs_and_summaries_conflict(spark):
    jobs_df = samples.make_jobs(
        spark, {}, {}, {"end_time": "2024-04-01"}, {"site": "B"}
    )
    summaries_df = samples.summaries(spark, {}, {"usage_month": 1}, {"site": "C"})
    assert values(audits.find_conflicting_sites(jobs_df, summaries_df)) == [("A", 2, 1)]
