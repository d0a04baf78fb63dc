"""Reports on the combined CPU summaries, plus a usage report that includes cloud and storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import divide_half_up, round_to_long
from gridtally.functions.ratings import (
    SI2K_PER_HEPSPEC,
    rating_in_hepspec,
    rating_in_si2k,
)
from gridtally.model.columns import LONG, union_by_name
from gridtally.model.tables import RAW_DURATIONS, SITE_MONTH, USER_KEY
from gridtally.operators.summaries import end_time_span, sum_columns

SITE_VO_MONTH = ("site", "vo", "usage_year", "usage_month")

_HOUR_SECONDS = 3600
# CPU reports express normalised time in hours on a 1000 Si2k processor.
_NORMALISED_HOUR_DIVISOR = _HOUR_SECONDS * 1000 // SI2K_PER_HEPSPEC


def report_site_vo_cpu(summaries: DataFrame) -> DataFrame:
    """Report job counts and whole raw and normalised hours per site, VO and month."""
    return _cpu_hours(summaries, SITE_VO_MONTH)


def report_user_cpu(summaries: DataFrame) -> DataFrame:
    """Report job counts and whole raw and normalised hours per site, month, user, group and role."""
    return _cpu_hours(summaries, USER_KEY)


def report_user_usage(summaries: DataFrame) -> DataFrame:
    """Report monthly totals per user, in raw seconds and in HEPSPEC hours to two decimal places."""
    hours = (
        F.round(
            F.sum(f"normalised_{metric}_duration").cast("decimal(19,0)")
            / _HOUR_SECONDS,
            2,
        )
        .cast("decimal(20,2)")
        .alias(f"normalised_{metric}_hours")
        for metric in ("wall", "cpu")
    )
    return summaries.groupBy(*USER_KEY).agg(
        *end_time_span(),
        *sum_columns(RAW_DURATIONS),
        *hours,
        *sum_columns(["number_of_jobs"]),
    )


def report_si2k_history(summaries: DataFrame) -> DataFrame:
    """Return the ratings reported per site and month, rounded to whole Si2k."""
    return _rating_history(summaries, round_to_long(rating_in_si2k()).alias("si2k"))


def report_hepspec_history(summaries: DataFrame) -> DataFrame:
    """Return the ratings reported per site and month, in HEPSPEC."""
    return _rating_history(summaries, rating_in_hepspec().alias("hepspec"))


def combine_usage(cpu: DataFrame, cloud: DataFrame, storage: DataFrame) -> DataFrame:
    """Combine CPU, cloud and storage usage per site, VO and month. Missing measures are 0."""
    sources = (
        cpu.selectExpr(
            *SITE_VO_MONTH,
            "number_of_jobs AS batch_jobs",
            "cpu_duration AS batch_cpu_seconds",
        ),
        cloud.filter("usage_month != 0").selectExpr(
            *SITE_VO_MONTH,
            "number_of_vms AS cloud_vms",
            "cpu_duration AS cloud_cpu_seconds",
        ),
        storage.selectExpr(
            *SITE_MONTH, "group_name AS vo", "mean_bytes AS storage_mean_bytes"
        ),
    )
    combined = union_by_name(sources)
    measures = combined.drop(*SITE_VO_MONTH).columns
    return (
        combined.groupBy(*SITE_VO_MONTH).agg(*sum_columns(measures)).fillna(0, measures)
    )


def _cpu_hours(summaries: DataFrame, group_key: Sequence[str]) -> DataFrame:
    hours = (
        divide_half_up(F.sum(f"{prefix}{metric}_duration"), divisor)
        .cast(LONG)
        .alias(f"{prefix}{metric}_hours")
        for prefix, divisor in (
            ("", _HOUR_SECONDS),
            ("normalised_", _NORMALISED_HOUR_DIVISOR),
        )
        for metric in ("cpu", "wall")
    )
    non_empty = summaries.filter("number_of_jobs > 0")
    return non_empty.groupBy(*group_key).agg(
        *sum_columns(["number_of_jobs"]), *hours, *_date_span()
    )


def _rating_history(summaries: DataFrame, rating: Column) -> DataFrame:
    rated = summaries.filter("service_level_type != ''")
    return rated.groupBy(*SITE_MONTH, rating).agg(
        *sum_columns(["number_of_jobs"]), *_date_span()
    )


def _date_span() -> list[Column]:
    return [
        F.min("earliest_end_time").cast("date").alias("first_date"),
        F.max("latest_end_time").cast("date").alias("last_date"),
    ]
