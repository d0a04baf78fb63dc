"""Queries that summarise and report CPU, cloud and storage usage at the central server."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.model import tables
from gridtally.operators import audits, cloud, occupancy, reports, storage, summaries
from gridtally.plans import maintenance, summarise
from gridtally.plans.deliveries import merged_records, offered_records
from gridtally.queries.common import (
    cloud_summaries,
    cpu_summaries,
    new_warehouse,
    split_at_first_run,
)
from gridtally.queries.stores import VM_LOCATION_COLUMNS, VM_STATE_COLUMNS
from gridtally.sources.tables import read_input


def summarise_jobs_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the merged jobs by month, normalising durations to a common CPU rating."""
    return summaries.summarise_jobs_normalised(
        merged_records(spark, data_dir, tables.JOBS)
    )


def normalise_received_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the durations in raw site summaries to a common CPU rating."""
    normalised = summaries.normalise_summaries(
        merged_records(spark, data_dir, tables.SUMMARIES)
    )
    return normalised.select(*tables.SUMMARY_KEY, *tables.ALL_TOTALS)


def summarise_central_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the monthly table combining job summaries and site-reported summaries."""
    load_records = partial(merged_records, spark, data_dir)
    return summarise.store_cpu_summaries(new_warehouse(spark), load_records)


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late jobs and corrections, returning old and new totals for affected site-months."""
    warehouse = new_warehouse(spark)
    initial_jobs, late_jobs = split_at_first_run(
        read_input(spark, data_dir, "job_records")
    )
    summarise.apply_job_records(warehouse, initial_jobs)
    return summarise.refresh_changed_months(warehouse, late_jobs)


def rollup_normalised_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the combined summaries across CPU ratings for downstream portals."""
    return summaries.rollup_normalised_summaries(cpu_summaries(spark, data_dir))


def report_site_vo_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: job counts and raw and normalised hours per site, VO and month."""
    return reports.report_site_vo_cpu(cpu_summaries(spark, data_dir))


def report_user_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job counts and raw and normalised hours per site, month, user, group and role."""
    return reports.report_user_cpu(cpu_summaries(spark, data_dir))


def report_user_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's monthly totals in raw seconds and normalised hours."""
    return reports.report_user_usage(cpu_summaries(spark, data_dir))


def report_core_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily total and peak core usage per site, for comparison with its capacity."""
    return occupancy.core_occupancy(merged_records(spark, data_dir, tables.JOBS))


def report_si2k_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's monthly CPU ratings in Si2k."""
    return reports.report_si2k_history(cpu_summaries(spark, data_dir))


def report_hepspec_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's monthly CPU ratings in HEPSPEC."""
    return reports.report_hepspec_history(cpu_summaries(spark, data_dir))


def report_site_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-reported monthly job counts with their last update time."""
    return audits.report_site_sync(merged_records(spark, data_dir, tables.SYNC_COUNTS))


def reconcile_sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site-reported and central job counts to find months that need republishing."""
    sync_counts = merged_records(spark, data_dir, tables.SYNC_COUNTS)
    return audits.reconcile_sync_counts(sync_counts, cpu_summaries(spark, data_dir))


def find_conflicting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that publish both jobs and summaries, whose usage may be double-counted."""
    load_records = partial(offered_records, spark, data_dir)
    return audits.find_conflicting_sites(
        load_records(tables.JOBS), load_records(tables.SUMMARIES)
    )


def cloud_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each VM's monthly usage from its cumulative counters."""
    usage = cloud.cloud_monthly_usage(
        merged_records(spark, data_dir, tables.CLOUD_RECORDS)
    )
    return usage.select(*tables.CLOUD_USAGE.fields)


def summarise_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return monthly cloud usage per site, user, VO, image and VM size."""
    load_records = partial(merged_records, spark, data_dir)
    return summarise.store_cloud_summaries(new_warehouse(spark), load_records)


def anonymise_cloud_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cloud records with a number in place of each user's certificate name."""
    records = merged_records(spark, data_dir, tables.CLOUD_RECORDS)
    dimensions = new_warehouse(spark)[tables.DIMENSIONS]
    anonymised = maintenance.anonymise_cloud_records(dimensions, records)
    return anonymised.select(
        "arrival_seq",
        "vm_uuid",
        "user_id",
        *VM_LOCATION_COLUMNS,
        "fqan",
        "vo",
        *VM_STATE_COLUMNS
    )


def storage_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average storage usage per site, VO, storage medium and month."""
    return storage.storage_monthly_usage(
        merged_records(spark, data_dir, tables.STORAGE_RECORDS)
    )


def combined_usage_by_vo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine batch, cloud and storage usage into one row per site, VO and month."""
    return reports.combine_usage(
        cpu_summaries(spark, data_dir),
        cloud_summaries(spark, data_dir),
        storage_monthly_usage(spark, data_dir),
    )
