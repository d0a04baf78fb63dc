"""Aggregate jobs into monthly summaries and merge them with summaries received from sites."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    greatest,
    lit,
    month,
    year,
    zeroifnull,
)

from gridtally.functions.ratings import normalise_duration
from gridtally.model import tables
from gridtally.model.columns import SERVICE_LEVEL_TYPE, union_by_name
from gridtally.model.tables import NORMALISED_DURATIONS, RAW_DURATIONS, SUMMARY_KEY
from gridtally.operators.dedup import first_per_key


def summarise_jobs(jobs: DataFrame) -> DataFrame:
    """Aggregate jobs by month of ``end_time``, user, gateway, job size and rating."""
    return summarise_jobs_normalised(jobs).drop(*NORMALISED_DURATIONS)


def summarise_jobs_normalised(jobs: DataFrame) -> DataFrame:
    """Like ``summarise_jobs``, but add positive durations scaled by rating, rounded once per row."""
    totals = (
        with_usage_month(jobs)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.min("end_time").alias("earliest_end_time"),
            F.max("end_time").alias("latest_end_time"),
            *(F.sum(zeroifnull(name)).alias(name) for name in RAW_DURATIONS),
            *(
                F.sum(greatest(raw, lit(0))).alias(normalised)
                for raw, normalised in zip(RAW_DURATIONS, NORMALISED_DURATIONS)
            ),
            count("*").alias("number_of_jobs"),
        )
    )
    return totals.withColumns(
        {name: normalise_duration(name) for name in NORMALISED_DURATIONS}
    )


def normalise_summaries(summaries: DataFrame) -> DataFrame:
    """Scale the durations of raw summaries by their rating."""
    column_pairs = zip(RAW_DURATIONS, NORMALISED_DURATIONS)
    return summaries.withColumns(
        {normalised: normalise_duration(raw) for raw, normalised in column_pairs}
    )


def combine_summaries(
    job_summaries: DataFrame, received_raw: DataFrame, received_normalised: DataFrame
) -> DataFrame:
    """Merge three sources into one normalised table, preferring later sources on duplicate keys.

    Summaries received already normalised have no rating, so they do not replace rated rows.
    """
    rating_defaults = {
        "service_level_type": lit(""),
        "service_level": lit(0).cast(SERVICE_LEVEL_TYPE),
    }
    sources = {
        "jobs": job_summaries,
        "summary": normalise_summaries(received_raw),
        "normalised": received_normalised.withColumns(rating_defaults),
    }
    columns = list(tables.CPU_SUMMARIES.fields)
    ranked = union_by_name(
        df.withColumn("source", lit(name)).select(*columns, lit(rank).alias("rank"))
        for rank, (name, df) in enumerate(sources.items())
    )
    return first_per_key(ranked, SUMMARY_KEY, desc("rank")).drop("rank")


def rollup_normalised_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate summaries whose keys differ only by rating."""
    measures = sum_columns((*RAW_DURATIONS, *NORMALISED_DURATIONS, "number_of_jobs"))
    return summaries.groupBy(*tables.ROLLUP_KEY).agg(*end_time_span(), *measures)


def project_raw_summaries(summaries: DataFrame) -> DataFrame:
    """Project combined summaries to the raw summary schema that sites send."""
    return summaries.select(*tables.SITE_SUMMARIES.fields)


def build_sync_counts(summaries: DataFrame) -> DataFrame:
    """Return the number of jobs per site, gateway and month."""
    return summaries.groupBy(*tables.SYNC_KEY).agg(*sum_columns(["number_of_jobs"]))


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare job counts and normalised CPU per site, month and VO across two summary versions."""
    measures = {"jobs": "number_of_jobs", "normalised_cpu": "normalised_cpu_duration"}
    combined = before.withColumn("side", lit("before")).unionByName(
        after.withColumn("side", lit("after"))
    )
    return combined.groupBy(*tables.SITE_MONTH, "vo").agg(
        *(
            expr(f"sum(IF(side = '{side}', {column}, 0)) AS {name}_{side}")
            for name, column in measures.items()
            for side in ("before", "after")
        )
    )


def late_jobs(jobs: DataFrame, expired_summaries: DataFrame) -> DataFrame:
    """Return stored jobs in expired summary groups. Totals exclude them as possible duplicates."""
    return with_usage_month(jobs).join(
        expired_summaries, list(SUMMARY_KEY), "left_semi"
    )


def with_usage_month(jobs: DataFrame) -> DataFrame:
    """Add the accounting year and month, derived from ``end_time``."""
    return jobs.withColumns(
        {"usage_year": year("end_time"), "usage_month": month("end_time")}
    )


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def end_time_span() -> list[Column]:
    """Return aggregates for the earliest and latest end time in a group of summaries."""
    earliest, latest = tables.END_TIMES
    return [F.min(earliest).alias(earliest), F.max(latest).alias(latest)]
