"""Completeness and double-counting checks for each site's data in the central store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    substring_index,
    zeroifnull,
)

from gridtally.functions.text import first_matching_label
from gridtally.functions.times import format_timestamp
from gridtally.model.tables import JOB_KEY, SITE_MONTH, SYNC_KEY
from gridtally.operators.summaries import sum_columns, with_usage_month


def report_site_sync(sync_counts: DataFrame) -> DataFrame:
    """Return the site-reported job count and latest update time per site and month."""
    last_update_time = F.max("update_time")
    return sync_counts.groupBy(*SITE_MONTH).agg(
        concat_ws("-", *SITE_MONTH).alias("record_identity"),
        *sum_columns(["number_of_jobs"]),
        last_update_time.cast("date").alias("measurement_date"),
        substring_index(format_timestamp(last_update_time), " ", -1).alias(
            "measurement_clock"
        ),
    )


def reconcile_sync_counts(sync_counts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Reconcile site-reported job counts with the counts in the combined summaries."""
    site_counts = sync_counts.selectExpr(*SYNC_KEY, "number_of_jobs AS site_jobs")
    central_counts = summaries.selectExpr(*SYNC_KEY, "number_of_jobs AS central_jobs")
    missing_jobs = col("missing_jobs")
    state = first_matching_label(
        {
            "no_sync": isnull("site_jobs"),
            "missing": missing_jobs > 0,
            "surplus": missing_jobs < 0,
        }
    )
    return (
        site_counts.unionByName(central_counts, allowMissingColumns=True)
        .groupBy(*SYNC_KEY)
        .agg(*sum_columns(["site_jobs", "central_jobs"]))
        .withColumn(
            "missing_jobs", zeroifnull("site_jobs") - zeroifnull("central_jobs")
        )
        .withColumn("state", state.otherwise("ok"))
    )


def find_conflicting_sites(jobs: DataFrame, raw_summaries: DataFrame) -> DataFrame:
    """Find sites that publish both jobs and raw summaries, and so may be double-counted.

    Both inputs are aggregated to one row per site and month before they are compared.
    """
    job_months = with_usage_month(jobs.select(*JOB_KEY).distinct()).selectExpr(
        *SITE_MONTH, "1 AS jobs", "false AS summarised"
    )
    summary_months = raw_summaries.selectExpr(
        *SITE_MONTH, "0 AS jobs", "true AS summarised"
    )
    monthly_totals = (
        job_months.union(summary_months)
        .groupBy(*SITE_MONTH)
        .agg(F.sum("jobs").alias("jobs"), bool_or("summarised").alias("summarised"))
    )
    site_totals = monthly_totals.groupBy("site").agg(
        F.sum("jobs").alias("stored_jobs"),
        count_if(expr("summarised AND jobs > 0")).alias("shared_months"),
        bool_or("summarised").alias("summarised"),
    )
    return site_totals.filter("summarised AND stored_jobs > 0").drop("summarised")
