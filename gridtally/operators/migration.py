"""Migrate records from legacy systems and older table schemas to the current schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from gridtally.functions.identity import parse_vo_fields
from gridtally.functions.ratings import SI2K
from gridtally.functions.text import MISSING, first_matching_label
from gridtally.functions.times import (
    EPOCH,
    from_epoch,
    timestamp_literal,
    parse_utc_to_epoch,
)
from gridtally.model import inputs
from gridtally.model.columns import Columns, conform_to_schema
from gridtally.operators.conform import (
    conform_jobs,
    measurement_time_from_counters,
    with_measurement_time,
)

# The legacy system did not record machine names. This placeholder marks a job as imported.
IMPORTED_MACHINE = "MachineName"

# Constant column values set on every imported job.
_IMPORT_CONSTANTS = {
    "machine_name": IMPORTED_MACHINE,
    "infrastructure_description": "migration_script",
    "infrastructure_type": "grid",
    "service_level_type": SI2K,
    "publisher_dn": "Import",
}

_LEGACY_COLUMN_MAPPING = {
    "executing_site": "site",
    "executing_ce": "submit_host",
    "user_dn": "global_user_name",
    "user_fqan": "fqan",
    "elapsed_time_seconds": "wall_duration",
    "base_cpu_time_seconds": "cpu_duration",
    "spec_int_2000": "service_level",
}


def _without_columns(columns: Columns, *names: str) -> Columns:
    return {name: data_type for name, data_type in columns.items() if name not in names}


OLD_VM_RECORDS = _without_columns(
    inputs.VM_RECORDS,
    "cloud_compute_service",
    "public_ip_count",
    "benchmark_type",
    "benchmark_value",
    "record_create_time",
)
OLD_STORAGE_RECORDS = _without_columns(inputs.STORAGE_RECORDS, "sub_group", "role_name")


def import_legacy_jobs(legacy_jobs: DataFrame, start_date: date) -> DataFrame:
    """Convert legacy rows dated ``start_date`` or later. Invalid rows get a ``reject_reason``."""
    jobs = (
        legacy_jobs.filter(
            col("event_date") >= timestamp_literal(start_date).cast("date")
        )
        .withColumnsRenamed(_LEGACY_COLUMN_MAPPING)
        .withColumns(
            {
                "started": parse_utc_to_epoch("start_time_utc"),
                "ended": parse_utc_to_epoch("stop_time_utc"),
            }
        )
        .withColumns(
            {
                "start_time": from_epoch(col("started")),
                "end_time": from_epoch(col("ended")),
                **parse_vo_fields("fqan"),
                **{name: lit(value) for name, value in _IMPORT_CONSTANTS.items()},
            }
        )
    )
    required_columns = (
        "site",
        "local_job_id",
        "service_level",
        "start_time",
        "end_time",
    )
    reason = first_matching_label(
        {f"no valid {name}": isnull(name) for name in required_columns}
    )
    conformed = conform_to_schema(
        jobs, {"row_id": inputs.LEGACY_JOBS["row_id"], **inputs.JOB_RECORDS}
    )
    validated = conformed.withColumn("verdict", struct(reason.alias("reject_reason")))
    return conform_jobs(validated).select(*conformed.columns, "verdict.reject_reason")


def flag_imported_duplicates(imported: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: true if a native job at any site has the same local ID and end time."""
    join_keys = ["local_job_id", "end_time"]
    native_keys = (
        jobs.filter(col("machine_name") != IMPORTED_MACHINE)
        .select(join_keys)
        .distinct()
    )
    flagged = imported.join(
        native_keys.withColumn("is_duplicate", lit(True)), join_keys, "left"
    )
    return flagged.fillna(False, ["is_duplicate"])


def upgrade_cloud_records(old: DataFrame) -> DataFrame:
    """Backfill old cloud records, deriving measurement time from counters regardless of status."""
    upgraded = (
        _with_update_time(conform_to_schema(old, inputs.VM_RECORDS))
        .fillna({"cloud_compute_service": MISSING, "benchmark_type": ""})
        .fillna(0, ["benchmark_value", "cpu_count"])
    )
    return with_measurement_time(upgraded, measurement_time_from_counters())


def upgrade_storage_records(old: DataFrame) -> DataFrame:
    """Backfill the subgroup and role columns missing from old storage records."""
    upgraded = _with_update_time(conform_to_schema(old, inputs.STORAGE_RECORDS))
    return upgraded.fillna(MISSING, ["sub_group", "role_name"])


def _with_update_time(records: DataFrame) -> DataFrame:
    """Default ``update_time`` to the epoch, so rows that predate the column sort as oldest."""
    return records.withColumn(
        "update_time", coalesce("update_time", timestamp_literal(EPOCH))
    )
