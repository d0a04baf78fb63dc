"""Conform incoming records for storage by normalising values and filling null key columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    month,
    posexplode_outer,
    try_add,
    upper,
    when,
    year,
    zeroifnull,
)

from gridtally.functions.identity import validity_window, parse_vo_fields
from gridtally.functions.text import MISSING
from gridtally.functions.times import add_seconds
from gridtally.model import inputs, tables
from gridtally.model.columns import STRING, TIMESTAMP

IDENTITY_COLUMNS = ("global_user_name", *inputs.VO_FIELDS)


def conform(records: DataFrame, spec: tables.TableSpec) -> DataFrame:
    """Conform records to the target table. Events and storage records pass through unchanged."""
    transforms = {
        tables.SUBMISSIONS: conform_submissions,
        tables.JOBS: conform_jobs,
        tables.SUMMARIES: conform_summaries,
        tables.NORMALISED_SUMMARIES: conform_summaries,
        tables.SYNC_COUNTS: conform_summaries,
        tables.CLOUD_RECORDS: conform_cloud,
        tables.RECEIVED_CLOUD_SUMMARIES: conform_cloud_summaries,
        tables.STORAGE_ATTRIBUTES: conform_storage_attributes,
    }
    return transforms[spec](records) if spec in transforms else records


def conform_jobs(jobs: DataFrame) -> DataFrame:
    """Normalise the case of both type columns and fill null strings, core and node counts."""
    return _fill_nulls(_normalise_type_case(jobs), zeros=("processors", "node_count"))


def conform_summaries(summaries: DataFrame) -> DataFrame:
    """Conform raw summaries, normalised summaries or sync counts, as in ``conform_jobs``."""
    duration_cols = (*tables.RAW_DURATIONS, *tables.NORMALISED_DURATIONS)
    return _fill_nulls(
        _normalise_type_case(summaries),
        ("service_level", "node_count", "processors", *duration_cols),
    )


def conform_submissions(submissions: DataFrame) -> DataFrame:
    """Add the VO fields and the validity window in which a submission can match an event."""
    enriched = submissions.withColumns(
        {**parse_vo_fields("fqan"), **validity_window("submitted_at")}
    )
    return enriched.fillna(MISSING, IDENTITY_COLUMNS)


def conform_cloud(reports: DataFrame) -> DataFrame:
    """Add the VO fields, measurement time and accounting month to each VM report.

    The measurement time of a completed VM is its end time. For other VMs it is the record
    creation time, falling back to the time derived from the duration counters.
    """
    normalised = reports.withColumns(
        {"status": lower("status"), **parse_vo_fields("fqan")}
    )
    measured_at = when(col("status") == "completed", col("end_time")).otherwise(
        coalesce("record_create_time", measurement_time_from_counters())
    )
    return _fill_nulls(
        with_measurement_time(normalised, measured_at), ("cpu_count", "benchmark_value")
    )


def conform_cloud_summaries(summaries: DataFrame) -> DataFrame:
    """Lowercase the status and fill nulls in string and numeric columns."""
    fields = tables.CLOUD_SUMMARIES.fields
    numeric_cols = [
        name for name, dtype in fields.items() if dtype not in (STRING, TIMESTAMP)
    ]
    return _fill_nulls(summaries.withColumn("status", lower("status")), numeric_cols)


def explode_storage_attributes(records: DataFrame) -> DataFrame:
    """Explode ``group_attributes`` into one row per entry, with a 1-based ``attribute_no``."""
    # With an inner explode, Spark would add a filter that evaluates each array a second time.
    entries = records.select(
        "*", posexplode_outer("group_attributes").alias("position", "entry")
    )
    return entries.filter("entry IS NOT NULL").selectExpr(
        *records.drop("group_attributes").columns,
        "position + 1 AS attribute_no",
        "entry.*"
    )


def conform_storage_attributes(records: DataFrame) -> DataFrame:
    """Convert storage records into rows for the storage attributes table."""
    return explode_storage_attributes(records).fillna(MISSING, ["attribute_type"])


def measurement_time_from_counters() -> Column:
    """Return the VM's start time plus its suspend and wall durations."""
    elapsed_seconds = try_add(
        zeroifnull("suspend_duration"), zeroifnull("wall_duration")
    )
    return add_seconds(col("start_time"), elapsed_seconds)


def with_measurement_time(reports: DataFrame, measured_at: Column) -> DataFrame:
    """Set the measurement time and its derived columns. Undated reports get year and month 0."""
    return reports.withColumn("measurement_time", measured_at).withColumns(
        {
            "record_create_time": coalesce("record_create_time", "measurement_time"),
            "usage_year": zeroifnull(year("measurement_time")),
            "usage_month": zeroifnull(month("measurement_time")),
        }
    )


def _normalise_type_case(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "service_level_type": upper("service_level_type"),
            "infrastructure_type": lower("infrastructure_type"),
        }
    )


def _fill_nulls(records: DataFrame, zeros: Sequence[str]) -> DataFrame:
    return records.fillna(MISSING).fillna(0, list(zeros))
