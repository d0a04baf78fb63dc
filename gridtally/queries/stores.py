"""Queries that load, maintain and read back stored tables."""

from datetime import datetime
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridtally.model import inputs, tables
from gridtally.model.columns import union_by_name
from gridtally.model.tables import JOB_KEY, JOBS, RAW_DURATIONS, TableSpec
from gridtally.operators import dimensions
from gridtally.operators.conform import IDENTITY_COLUMNS
from gridtally.operators.selection import Condition, filter_records
from gridtally.plans import maintenance, name_case
from gridtally.plans.deliveries import SUMMARY_KINDS, load_delivery, offered_records
from gridtally.queries.common import (
    AS_OF,
    PORTAL_VOS,
    new_warehouse,
    split_at_first_run,
)
from gridtally.session import run_concurrently
from gridtally.sinks.database import Database, merge_into_database, read_from_database
from gridtally.sources.tables import input_path, read_input
from gridtally.store.scratch import new_folder
from gridtally.store.table import Table

# Spark config key for the JDBC URL of the target job database.
DATABASE_URL_SETTING = "spark.gridtally.database.url"

# VM columns, excluding the key and owner identity columns.
VM_LOCATION_COLUMNS = (
    "site",
    "cloud_compute_service",
    "machine_name",
    "local_user_id",
    "local_group_id",
)
VM_STATE_COLUMNS = (
    "status",
    "start_time",
    "end_time",
    "suspend_duration",
    *tables.VM_COUNTERS,
    "cpu_count",
    "network_type",
    "public_ip_count",
    *tables.VM_SIZES,
    "benchmark_type",
    "benchmark_value",
    "storage_record_id",
    "image_id",
    "cloud_type",
)


def insert_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the event table, keeping the first row received for each key."""
    return (
        _load_table(spark, data_dir, tables.EVENTS)
        .read()
        .select(
            *tables.EVENT_KEY,
            "arrival_seq",
            "site",
            "local_user_id",
            "local_user_group",
            "queue",
            "infrastructure",
            *RAW_DURATIONS,
            "start_time",
            "memory_real",
            "memory_virtual",
            "processors",
            "node_count",
        )
    )


def insert_new_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the submission table, with VO fields and matching windows."""
    stored = _load_table(spark, data_dir, tables.SUBMISSIONS).read()
    value_columns = (
        "arrival_seq",
        "global_job_id",
        "fqan",
        *IDENTITY_COLUMNS,
        *inputs.MATCH_WINDOW_FIELDS,
    )
    return stored.select(*tables.SUBMISSION_KEY, *value_columns)


def upsert_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return job records. Resends and corrections of any age replace earlier rows."""
    stored = _load_table(spark, data_dir, JOBS).read()
    return stored.select(*JOB_KEY, *stored.drop(*JOB_KEY, "record_no").columns)


def unify_name_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the job table, matching names and job ids case-insensitively."""
    warehouse = new_warehouse(spark)
    merge_ignoring_case = partial(name_case.merge_jobs_ignoring_case, warehouse)
    load_delivery(warehouse[JOBS], data_dir, batches=2, store=merge_ignoring_case)
    name_columns = (
        column for column in name_case.NAME_COLUMNS if column not in JOB_KEY
    )
    return (
        warehouse[JOBS]
        .read()
        .select(*JOB_KEY, "arrival_seq", *name_columns, *RAW_DURATIONS)
    )


def upsert_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return raw and normalised summaries and sync counts, each on its own key."""
    warehouse = new_warehouse(spark)
    load_tasks = (
        partial(load_delivery, warehouse[spec], data_dir, 2) for spec in SUMMARY_KINDS
    )
    run_concurrently(spark, load_tasks)
    stored = union_by_name(
        warehouse[spec].read().withColumn("record_kind", lit(kind))
        for spec, kind in SUMMARY_KINDS.items()
    )
    return stored.select(*inputs.SUMMARY_RECORDS)


def upsert_vm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return cloud records, keeping the last received per VM and accounting month."""
    stored = _load_table(spark, data_dir, tables.CLOUD_RECORDS).read()
    metadata_columns = ("arrival_seq", "measurement_time", "record_create_time")
    return stored.select(
        *tables.VM_KEY,
        *metadata_columns,
        *VM_LOCATION_COLUMNS,
        "fqan",
        *IDENTITY_COLUMNS,
        *VM_STATE_COLUMNS,
        "publisher_dn",
    )


def upsert_storage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return storage records, keeping the last received per record id."""
    stored = _load_table(spark, data_dir, tables.STORAGE_RECORDS).read()
    return stored.select(*inputs.STORAGE_FIELDS, *inputs.ARRIVAL_FIELDS)


def upsert_storage_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return group attributes, keeping the last received per storage record and type."""
    stored = _load_table(spark, data_dir, tables.STORAGE_ATTRIBUTES).read()
    return stored.select(
        "record_id", "attribute_type", "attribute_value", "arrival_seq"
    )


def expire_old_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a retention period of six full months plus the current one; return remaining jobs."""
    warehouse = new_warehouse(spark)
    load_delivery(warehouse[JOBS], data_dir)
    maintenance.expire_jobs(warehouse, months_to_keep=6, as_of=AS_OF)
    return warehouse[JOBS].read().select(*JOB_KEY, "arrival_seq")


def read_filtered_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a year of portal VO grid jobs, excluding short queues and jobs on over 8 processors."""
    conditions = [
        Condition("infrastructure_type", "=", "grid"),
        Condition("vo", "in", PORTAL_VOS),
        Condition("queue", "not in", ("express", "short")),
        Condition("end_time", ">=", datetime(2023, 4, 1)),
        Condition("end_time", "<", datetime(2024, 4, 1)),
        Condition("wall_duration", ">", 0),
        Condition("processors", "<=", 8),
    ]
    jobs = filter_records(
        _load_table(spark, data_dir, JOBS, batches=1).read(), conditions
    )
    return jobs.select(*JOB_KEY, "vo", "queue", *RAW_DURATIONS, "processors")


def migrate_legacy_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy jobs with a retention period of twelve full months; return the job table."""
    warehouse = new_warehouse(spark)
    load_delivery(warehouse[JOBS], data_dir)
    legacy_path = input_path(data_dir, "legacy_jobs")
    maintenance.migrate_legacy_jobs(
        legacy_path, warehouse, months_to_keep=12, as_of=AS_OF
    )
    return (
        warehouse[JOBS]
        .read()
        .select(
            *JOB_KEY,
            "start_time",
            "submit_host",
            "machine_name",
            *IDENTITY_COLUMNS,
            *RAW_DURATIONS,
            "processors",
            "infrastructure_type",
            "service_level_type",
            "service_level",
            "publisher_dn",
        )
    )


def encode_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to site, user, host, VO and storage names over two batches."""
    sources = {
        "job_records": dimensions.JOB_DIMENSIONS,
        "vm_records": dimensions.CLOUD_DIMENSIONS,
        "storage_records": dimensions.STORAGE_DIMENSIONS,
    }
    source_batches = [
        split_at_first_run(read_input(spark, data_dir, name)) for name in sources
    ]
    dim_table = new_warehouse(spark)[tables.DIMENSIONS]
    batch_counts = []
    for batch_no, batch in enumerate(zip(*source_batches), start=1):
        name_counts = union_by_name(
            map(dimensions.count_names, batch, sources.values())
        )
        batch_counts.append(
            maintenance.register_names(dim_table, name_counts, batch_no)
        )
    key = list(tables.DIMENSIONS.key)
    return dim_table.read().join(
        union_by_name(batch_counts).groupBy(key).agg(F.sum("uses").alias("uses")), key
    )


def merge_jobs_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches of jobs into a relational database and return its job table."""
    database = Database(
        spark.conf.get(DATABASE_URL_SETTING, None) or _create_embedded_database(spark)
    )
    for batch in split_at_first_run(offered_records(spark, data_dir, JOBS)):
        merge_into_database(batch, JOBS, database)
    return read_from_database(spark, JOBS, database).drop("record_no")


def _load_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, batches: int = 2
) -> Table:
    table = new_warehouse(spark)[spec]
    load_delivery(table, data_dir, batches)
    return table


def _create_embedded_database(spark: SparkSession) -> str:
    """Return a JDBC URL for a new Derby database in the shared folder (in-process access only)."""
    location = urlparse(new_folder(spark, "database"))
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if not is_local_mode or location.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that executors can reach."
        )
    return f"jdbc:derby:{location.path};create=true"
