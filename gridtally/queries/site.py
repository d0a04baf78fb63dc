"""Queries on a site's events, submissions and CPU ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridtally.functions.identity import parse_vo_fields
from gridtally.model import inputs, tables
from gridtally.model.columns import union_by_name
from gridtally.model.tables import (
    EVENT_KEY,
    EVENTS,
    RATING_HISTORY,
    SITE_JOBS,
    SUBMISSIONS,
)
from gridtally.operators import matching, ratings, reports, summaries
from gridtally.plans import site_accounting
from gridtally.plans.deliveries import merged_records
from gridtally.plans.unload import Destination
from gridtally.queries.common import AS_OF, FIRST_RUN, new_warehouse, split_at_first_run
from gridtally.sources.tables import read_input
from gridtally.store.scratch import materialise, new_folder
from gridtally.store.warehouse import Warehouse

_JOB_COLUMNS = (
    *EVENT_KEY,
    "site",
    "submit_host",
    "fqan",
    "global_user_name",
    *inputs.VO_FIELDS,
    "infrastructure_type",
    "service_level_type",
    "service_level",
    "start_time",
    *tables.RAW_DURATIONS,
    "processors",
    "node_count",
)


def split_vo_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct FQAN into its VO, group and role, and count its occurrences."""
    fqan_columns = {
        "submissions": "fqan",
        "vm_records": "fqan",
        "legacy_jobs": "user_fqan",
    }
    fqans = union_by_name(
        read_input(spark, data_dir, table).selectExpr(f"{column} AS fqan")
        for table, column in fqan_columns.items()
    )
    counts = fqans.dropna().groupBy("fqan").agg(count("*").alias("uses"))
    return counts.withColumns(parse_vo_fields("fqan")).select(
        "fqan", *inputs.VO_FIELDS, "uses"
    )


def resolve_directory_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each gateway's Si2k rating per directory poll, falling back to its cluster's."""
    return ratings.resolve_benchmarks(read_input(spark, data_dir, "site_feeds"))


def update_benchmark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all settings and directory polls to the stored rating history and return it."""
    warehouse = _site_warehouse(spark, data_dir)
    site_accounting.update_ratings(warehouse, read_input(spark, data_dir, "site_feeds"))
    return warehouse[RATING_HISTORY].read().select(*inputs.SPEC_HISTORY)


def join_grid_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to the submission and CPU rating valid at their end time."""
    return matching.join_grid_jobs(*_load_matching_inputs(spark, data_dir)).select(
        *_JOB_COLUMNS
    )


def join_local_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build local jobs by joining events to their batch system's CPU rating."""
    events, _, periods = _load_matching_inputs(spark, data_dir)
    return matching.join_local_jobs(events, periods).select(*_JOB_COLUMNS)


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as a grid job (2), a local job (1) or unmatched (0)."""
    classified = matching.classify_events(*_load_matching_inputs(spark, data_dir))
    return classified.select(*EVENT_KEY, "site", "wall_duration", "status")


def report_pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched events and the gateways that need a CPU rating for them to match."""
    events, submissions, periods = _load_matching_inputs(spark, data_dir)
    classified = matching.classify_events(events, submissions, periods)
    return matching.explain_pending_events(classified, submissions)


def summarise_site_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grid and local jobs into monthly summaries using the existing rating history."""
    classified = matching.classify_events(*_load_matching_inputs(spark, data_dir))
    return summaries.summarise_jobs(
        classified.filter(col("status") != matching.PENDING)
    )


def report_grid_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and normalised grid CPU hours per site, VO and month from site data."""
    jobs = matching.join_grid_jobs(*_load_matching_inputs(spark, data_dir))
    return reports.report_site_vo_cpu(summaries.summarise_jobs_normalised(jobs))


def run_site_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the site client end to end and return the stored monthly summaries it publishes from."""
    warehouse = _site_warehouse(spark, data_dir)
    destination = Destination(new_folder(spark, "outgoing"), local_jobs=True)
    site_accounting.run_site_accounting(
        warehouse,
        AS_OF,
        events=read_input(spark, data_dir, "batch_events"),
        submissions=read_input(spark, data_dir, "submissions"),
        feeds=read_input(spark, data_dir, "site_feeds"),
        local_jobs=True,
        publishing=site_accounting.PublishConfig(destination),
    )
    return warehouse[tables.SITE_SUMMARIES].read()


def refresh_site_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's status after an initial and an incremental run, with its job details."""
    warehouse = _site_warehouse(spark, data_dir)
    event_batches = split_at_first_run(read_input(spark, data_dir, "batch_events"))
    submission_batches = split_at_first_run(read_input(spark, data_dir, "submissions"))

    def run_batch(batch_index: int) -> DataFrame:
        site_accounting.run_site_accounting(
            warehouse,
            (FIRST_RUN, AS_OF)[batch_index],
            events=event_batches[batch_index],
            submissions=submission_batches[batch_index],
            local_jobs=True,
        )
        return warehouse[EVENTS].read().select(*EVENT_KEY, "status")

    first_statuses = materialise(run_batch(0)).withColumnRenamed(
        "status", "first_status"
    )
    second_statuses = run_batch(1)
    jobs = warehouse[SITE_JOBS].read().withColumnRenamed("local_job_id", "job_name")
    return (
        second_statuses.join(first_statuses, list(EVENT_KEY), "left")
        .join(jobs, list(EVENT_KEY), "left")
        .select(
            *EVENT_KEY, "first_status", "status", "submit_host", "vo", "service_level"
        )
    )


def _load_matching_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        merged_records(spark, data_dir, EVENTS),
        merged_records(spark, data_dir, SUBMISSIONS),
        matching.build_rating_periods(read_input(spark, data_dir, "spec_history")),
    )


def _site_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    warehouse[RATING_HISTORY].rebuild(read_input(spark, data_dir, "spec_history"))
    return warehouse
