"""Schemas, keys and partitioning of the stored tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from gridtally.model import inputs
from gridtally.model.columns import (
    INT,
    SERVICE_LEVEL_TYPE,
    LONG,
    STRING,
    TIMESTAMP,
    Columns,
)


@dataclass(frozen=True)
class MonthlyPartitioning:
    """Year and month partition columns, optionally derived from the timestamp column ``of``."""

    year: str
    month: str
    of: str | None = None

    @property
    def columns(self) -> tuple[str, str]:
        return self.year, self.month


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema, deduplication rules and partitioning of a stored table.

    Rows are deduplicated on ``key``, keeping the latest by ``arrival``, or the earliest if
    ``first_wins``. Sequence numbers are source-specific, so arrival order is compared only between
    rows with the same value of the SQL expression ``origin``. ``split_by`` is the key column that
    splits a monthly partition, or an unpartitioned table, into parts that are rewritten separately.
    """

    name: str
    fields: Columns
    key: tuple[str, ...]
    monthly: MonthlyPartitioning | None = None
    arrival: tuple[str, ...] = ()
    first_wins: bool = False
    split_by: str | None = None

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return self.monthly.columns if self.monthly else ()

    @property
    def columns(self) -> Columns:
        return {**self.fields, **dict.fromkeys(self.partition_columns, INT)}

    @property
    def origin(self) -> str:
        matching_exprs = (
            sql
            for order, sql in _ORIGIN_EXPRESSIONS.items()
            if self.arrival[: len(order)] == order
        )
        return next(matching_exprs, "'any'")


BY_END_TIME = MonthlyPartitioning("end_year", "end_month", of="end_time")
BY_USAGE_MONTH = MonthlyPartitioning("usage_year", "usage_month")

EVENT_KEY = ("machine_name", "job_name", "end_time")
SUBMISSION_KEY = ("site", "ce", "lrms_id", "submitted_at")
JOB_KEY = ("site", "local_job_id", "end_time")
SITE_MONTH = ("site", "usage_year", "usage_month")
USER_KEY = (*SITE_MONTH, "global_user_name", "vo", "vo_group", "vo_role")
ROLLUP_KEY = (
    *USER_KEY,
    "submit_host",
    "infrastructure_type",
    "node_count",
    "processors",
)
SUMMARY_KEY = (*ROLLUP_KEY, "service_level_type", "service_level")
SYNC_KEY = ("site", "submit_host", "usage_year", "usage_month")
VM_KEY = ("vm_uuid", "usage_year", "usage_month")

END_TIMES = ("earliest_end_time", "latest_end_time")
RAW_DURATIONS = ("wall_duration", "cpu_duration")
NORMALISED_DURATIONS = ("normalised_wall_duration", "normalised_cpu_duration")
RAW_TOTALS = (*END_TIMES, *RAW_DURATIONS, "number_of_jobs")
ALL_TOTALS = (*END_TIMES, *RAW_DURATIONS, *NORMALISED_DURATIONS, "number_of_jobs")

# These counters are cumulative since the virtual machine started.
VM_COUNTERS = ("wall_duration", "cpu_duration", "network_inbound", "network_outbound")
VM_SIZES = ("memory", "disk")

_CLOUD_GROUP_FIELDS = {
    "site": STRING,
    "cloud_compute_service": STRING,
    "usage_year": INT,
    "usage_month": INT,
    "global_user_name": STRING,
    **inputs.VO_FIELDS,
    "status": STRING,
    "cloud_type": STRING,
    "image_id": STRING,
    "cpu_count": INT,
    "benchmark_type": STRING,
    "benchmark_value": SERVICE_LEVEL_TYPE,
}
CLOUD_SUMMARY_KEY = tuple(_CLOUD_GROUP_FIELDS)
_VM_MEASURES = dict.fromkeys((*VM_COUNTERS, *VM_SIZES), LONG)
_CLOUD_SUMMARY = {
    **_CLOUD_GROUP_FIELDS,
    "earliest_start_time": TIMESTAMP,
    "latest_start_time": TIMESTAMP,
    **_VM_MEASURES,
    "number_of_vms": LONG,
}

# Rows from log folders are ingested file by file, and their arrival_seq is the line number.
_LOG_SOURCE_FIELDS = {"log_format": STRING, "source_path": STRING, "source_id": LONG}
_LOG_ORDER = ("source_path", "source_id", "arrival_seq")

# Rows from messages are ingested message by message, and their arrival_seq is the message id.
_MESSAGE_SOURCE_FIELDS = {**inputs.ARRIVAL_FIELDS, "record_no": INT}
_SIGNED_MESSAGE_FIELDS = {**_MESSAGE_SOURCE_FIELDS, "publisher_dn": STRING}
_MESSAGE_ORDER = ("arrival_seq", "record_no")

# The first id assigned to messages read from files. Queue message ids must be lower.
FIRST_FILE_ID = 2**62

_ORIGIN_EXPRESSIONS = {
    _LOG_ORDER: "IF(source_path IS NOT NULL, 'files', IF(log_format IS NULL, 'typed', 'lines'))",
    _MESSAGE_ORDER: (
        f"IF(record_no IS NULL, 'typed', IF(arrival_seq < {FIRST_FILE_ID}, 'queue', 'files'))"
    ),
}


def _summary_columns(*names: str) -> Columns:
    return {name: inputs.SUMMARY_RECORDS[name] for name in names}


def _without_infrastructure(key: Iterable[str]) -> tuple[str, ...]:
    """Drop ``infrastructure_type`` from a key, so received grid and local summaries overwrite each other."""
    return tuple(name for name in key if name != "infrastructure_type")


# Site tables.

EVENTS = TableSpec(
    "events",
    {**inputs.BATCH_EVENTS, **_LOG_SOURCE_FIELDS, "status": INT},
    EVENT_KEY,
    BY_END_TIME,
    _LOG_ORDER,
    first_wins=True,
    split_by="end_time",
)
SUBMISSIONS = TableSpec(
    "submissions",
    {
        **inputs.SUBMISSIONS,
        **inputs.VO_FIELDS,
        **inputs.MATCH_WINDOW_FIELDS,
        **_LOG_SOURCE_FIELDS,
    },
    SUBMISSION_KEY,
    MonthlyPartitioning("submit_year", "submit_month", of="submitted_at"),
    _LOG_ORDER,
    first_wins=True,
)
RATING_HISTORY = TableSpec(
    "rating_history",
    {**inputs.SPEC_HISTORY, "checked_at": TIMESTAMP},
    ("site", "ce", "service_level_type", "start_time"),
)
SITE_JOBS = TableSpec(
    "site_jobs",
    {**inputs.JOB_RECORDS, "submission_seq": LONG},
    ("machine_name", "local_job_id", "end_time"),
    BY_END_TIME,
    split_by="end_time",
)
SITE_SUMMARIES = TableSpec(
    "site_summaries",
    _summary_columns(*SUMMARY_KEY, *RAW_TOTALS),
    SUMMARY_KEY,
    BY_USAGE_MONTH,
)
SITE_SYNC_COUNTS = TableSpec(
    "site_sync_counts",
    _summary_columns(*SYNC_KEY, "number_of_jobs"),
    SYNC_KEY,
    BY_USAGE_MONTH,
)
FILE_LEDGER = TableSpec(
    "file_ledger",
    {
        "machine_name": STRING,
        "content_hash": STRING,
        "folder": STRING,
        "file_path": STRING,
        "file_size": LONG,
        "modified_ns": LONG,
        "stop_line": LONG,
        "parsed_lines": LONG,
        "update_time": TIMESTAMP,
    },
    ("machine_name", "content_hash"),
    arrival=("file_path",),
    split_by="content_hash",
)
FILE_HASHES = TableSpec(
    "file_hashes",
    {
        "folder": STRING,
        "file_path": STRING,
        "file_size": LONG,
        "modified_ns": LONG,
        "content_hash": STRING,
    },
    ("folder", "file_path"),
    split_by="file_path",
)
PARSE_FAILURES = TableSpec(
    "parse_failures",
    {
        "site": STRING,
        "machine_name": STRING,
        "file_path": STRING,
        "log_format": STRING,
        "reading": STRING,
        "reason": STRING,
        "failed_lines": LONG,
        "update_time": TIMESTAMP,
    },
    ("site", "machine_name", "file_path", "log_format", "reading", "reason"),
    split_by="reading",
)

# Central server tables loaded from messages.

JOBS = TableSpec(
    "jobs",
    {**inputs.JOB_RECORDS, **_SIGNED_MESSAGE_FIELDS},
    JOB_KEY,
    BY_END_TIME,
    _MESSAGE_ORDER,
    split_by="end_time",
)
SUMMARIES = TableSpec(
    "summaries",
    {**_summary_columns(*SUMMARY_KEY, *ALL_TOTALS), **_SIGNED_MESSAGE_FIELDS},
    _without_infrastructure(SUMMARY_KEY),
    BY_USAGE_MONTH,
    _MESSAGE_ORDER,
)
NORMALISED_SUMMARIES = TableSpec(
    "normalised_summaries",
    SUMMARIES.fields,
    _without_infrastructure(ROLLUP_KEY),
    BY_USAGE_MONTH,
    _MESSAGE_ORDER,
)
SYNC_COUNTS = TableSpec(
    "sync_counts", SUMMARIES.fields, SYNC_KEY, BY_USAGE_MONTH, _MESSAGE_ORDER
)
CLOUD_RECORDS = TableSpec(
    "cloud_records",
    {
        **inputs.VM_RECORDS,
        **inputs.VO_FIELDS,
        "measurement_time": TIMESTAMP,
        **_SIGNED_MESSAGE_FIELDS,
    },
    VM_KEY,
    BY_USAGE_MONTH,
    _MESSAGE_ORDER,
)
RECEIVED_CLOUD_SUMMARIES = TableSpec(
    "received_cloud_summaries",
    {**_CLOUD_SUMMARY, **_SIGNED_MESSAGE_FIELDS},
    CLOUD_SUMMARY_KEY,
    BY_USAGE_MONTH,
    _MESSAGE_ORDER,
)
STORAGE_RECORDS = TableSpec(
    "storage_records",
    {**inputs.STORAGE_FIELDS, **_MESSAGE_SOURCE_FIELDS},
    ("record_id",),
    arrival=_MESSAGE_ORDER,
    split_by="record_id",
)
STORAGE_ATTRIBUTES = TableSpec(
    "storage_attributes",
    {
        "record_id": STRING,
        "attribute_type": STRING,
        "attribute_value": STRING,
        **_MESSAGE_SOURCE_FIELDS,
        "attribute_no": INT,
    },
    ("record_id", "attribute_type"),
    arrival=(*_MESSAGE_ORDER, "attribute_no"),
    split_by="record_id",
)
ACCEPTED_MESSAGES = TableSpec(
    "accepted_messages",
    {**inputs.QUEUE_MESSAGES, "kind": STRING, "records_loaded": LONG},
    ("message_id", "received_at"),
    MonthlyPartitioning("received_year", "received_month", of="received_at"),
)
REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    {**inputs.QUEUE_MESSAGES, "kind": STRING, "error": STRING},
    ACCEPTED_MESSAGES.key,
    ACCEPTED_MESSAGES.monthly,
)
MESSAGE_FILES = TableSpec(
    "message_files",
    {
        "folder": STRING,
        "file_path": STRING,
        "message_id": LONG,
        "received_at": TIMESTAMP,
        "run_no": INT,
    },
    ("folder", "file_path"),
)
SPELLINGS = TableSpec(
    "spellings",
    {
        "name_column": STRING,
        "folded": STRING,
        "spelling": STRING,
        "arrival_seq": LONG,
        "record_no": INT,
    },
    ("name_column", "folded"),
    arrival=_MESSAGE_ORDER,
    first_wins=True,
)

# Derived tables computed by the central server.

JOB_SUMMARIES = TableSpec(
    "job_summaries",
    _summary_columns(*SUMMARY_KEY, *ALL_TOTALS),
    SUMMARY_KEY,
    BY_USAGE_MONTH,
)
EXPIRED_SUMMARIES = TableSpec(
    "expired_summaries", JOB_SUMMARIES.fields, SUMMARY_KEY, BY_USAGE_MONTH
)
CPU_SUMMARIES = TableSpec(
    "cpu_summaries",
    {
        **_summary_columns(*SUMMARY_KEY),
        "source": STRING,
        **_summary_columns(*ALL_TOTALS),
    },
    SUMMARY_KEY,
    BY_USAGE_MONTH,
)
CLOUD_USAGE = TableSpec(
    "cloud_usage",
    {
        "vm_uuid": STRING,
        "usage_year": INT,
        "usage_month": INT,
        "site": STRING,
        **_VM_MEASURES,
    },
    VM_KEY,
    BY_USAGE_MONTH,
)
CLOUD_SUMMARIES = TableSpec(
    "cloud_summaries", _CLOUD_SUMMARY, CLOUD_SUMMARY_KEY, BY_USAGE_MONTH
)

# Stable surrogate keys for dimension values.

DIMENSIONS = TableSpec(
    "dimensions",
    {"dimension": STRING, "name": STRING, "name_id": LONG, "first_batch": INT},
    ("dimension", "name"),
)
