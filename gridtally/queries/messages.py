"""Queries on the central server's queue of incoming messages."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.text import MISSING
from gridtally.functions.times import timestamp_literal
from gridtally.model import tables, wire
from gridtally.model.tables import JOB_KEY
from gridtally.operators import cloud, publishers, quality, reports, storage, validation
from gridtally.operators.conform import IDENTITY_COLUMNS, explode_storage_attributes
from gridtally.operators.dedup import deduplicate_records
from gridtally.plans import load_messages
from gridtally.plans.publishers import write_trusted_publishers
from gridtally.plans.summarise import RecordLoader, cpu_summaries
from gridtally.queries.common import AS_OF, new_warehouse
from gridtally.session import run_concurrently
from gridtally.sources import routing
from gridtally.sources.feeds import extract_distinguished_names
from gridtally.sources.fields import verdict_report
from gridtally.sources.messages import ingest_records
from gridtally.sources.tables import input_path, read_input
from gridtally.store.scratch import materialise, new_folder

# Time of the last loader run. The status report treats messages from this time on as pending.
LAST_LOAD = datetime(2024, 6, 1)

VALIDATED_JOB_COLUMNS = (
    *JOB_KEY,
    "start_time",
    *IDENTITY_COLUMNS,
    *tables.RAW_DURATIONS,
    "service_level_type",
    "service_level",
)

_RECORD_KEY = ("message_id", "record_no")


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message by its header line or XML namespace."""
    return routing.classify_messages(_read_queue(spark, data_dir))


def decode_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text records and validate each against the schema for its message kind."""
    records = _ingest_queue_records(spark, data_dir, *wire.TEXT_KINDS)
    value_columns = ("site", *tables.RAW_DURATIONS, "filled_fields")
    return verdict_report(records, (*_RECORD_KEY, "kind"), value_columns)


def decode_job_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse XML job records into typed rows."""
    excluded_columns = (*JOB_KEY, "memory_real", "memory_virtual")
    value_columns = [
        column for column in wire.JOB_XML.columns if column not in excluded_columns
    ]
    return verdict_report(
        _ingest_queue_records(spark, data_dir, wire.JOB_XML),
        _RECORD_KEY,
        (*JOB_KEY, *value_columns),
    )


def decode_storage_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse XML storage records into typed rows."""
    records = _ingest_queue_records(spark, data_dir, wire.STORAGE_XML)
    return verdict_report(records, _RECORD_KEY, wire.STORAGE_XML.columns)


def decode_storage_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the free-form group attributes of valid XML storage records into one row each."""
    records = _ingest_queue_records(spark, data_dir, wire.STORAGE_XML)
    validated = verdict_report(records, _RECORD_KEY, ("record_id", "group_attributes"))
    return explode_storage_attributes(validated).select(
        *_RECORD_KEY, "attribute_no", "record_id", "attribute_type", "attribute_value"
    )


def decode_summary_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse aggregated XML records into normalised summaries."""
    records = _ingest_queue_records(spark, data_dir, wire.SUMMARY_XML)
    return verdict_report(
        records, _RECORD_KEY, (*tables.ROLLUP_KEY, *tables.ALL_TOTALS)
    )


def validate_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CPU rating and times of each text or XML job record."""
    jobs = validation.validate_jobs(
        _ingest_queue_records(spark, data_dir, wire.JOB, wire.JOB_XML), AS_OF
    )
    return verdict_report(
        jobs.fillna(MISSING, IDENTITY_COLUMNS), _RECORD_KEY, VALIDATED_JOB_COLUMNS
    )


def validate_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the month, end times and durations of each raw or normalised summary."""
    records = _ingest_queue_records(spark, data_dir, wire.SUMMARY, wire.NORMALISED)
    value_columns = (*tables.SITE_MONTH, *tables.ALL_TOTALS)
    return verdict_report(
        validation.validate_summaries(records, AS_OF),
        (*_RECORD_KEY, "kind"),
        value_columns,
    )


def load_message_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queue into a warehouse and return each message's outcome and record counts."""
    warehouse = new_warehouse(spark)
    outcomes = load_messages.load_queue(
        warehouse, input_path(data_dir, "queue_messages"), AS_OF
    )
    return load_messages.with_records_kept(outcomes, warehouse).drop("received_at")


def report_message_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending, accepted and rejected messages per sender."""
    queue = _read_queue(spark, data_dir)
    is_pending = col("received_at") >= timestamp_literal(LAST_LOAD)
    validated = load_messages.judge_queue(
        routing.deduplicate_messages(queue.filter(~is_pending)), AS_OF
    )
    outcomes = validation.message_outcomes(validated)
    return quality.report_message_status(outcomes, queue.filter(is_pending))


def messages_to_cpu_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU hours per site, VO and month directly from the raw queue."""
    return _report_on_queue(
        _read_queue(spark, data_dir),
        lambda loader: reports.report_site_vo_cpu(cpu_summaries(loader)),
    )


def messages_to_cloud_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VM usage per site, VO and month directly from the raw queue."""

    def build_report(loader: RecordLoader) -> DataFrame:
        return cloud.report_site_vo_cloud(
            cloud.cloud_monthly_usage(loader(tables.CLOUD_RECORDS))
        )

    return _report_on_queue(_read_queue(spark, data_dir), build_report)


def messages_to_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average storage usage per site, VO and month directly from the raw queue."""
    return _report_on_queue(
        _read_queue(spark, data_dir),
        lambda loader: storage.storage_monthly_usage(loader(tables.STORAGE_RECORDS)),
    )


def build_trusted_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The certificate names that may publish. The list is also written as text."""
    feeds = read_input(spark, data_dir, "site_feeds")
    return write_trusted_publishers(feeds, new_folder(spark, "publishers"))


def screen_message_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sender in the queue is a trusted publisher."""
    distinguished_names = extract_distinguished_names(
        read_input(spark, data_dir, "site_feeds")
    )
    trusted_publishers = publishers.build_trusted_publishers(distinguished_names)
    return publishers.screen_signers(_read_queue(spark, data_dir), trusted_publishers)


def _read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "queue_messages")


def _ingest_queue_records(
    spark: SparkSession, data_dir: str, *kinds: wire.MessageKind
) -> DataFrame:
    return ingest_records(_read_queue(spark, data_dir), kinds)


def _report_on_queue(
    queue: DataFrame, build_report: Callable[[RecordLoader], DataFrame]
) -> DataFrame:
    """Quarantine invalid messages and build a report from the deduplicated records of the rest."""
    spark = queue.sparkSession
    with load_messages.check_queue(queue, AS_OF) as validated:
        report_df = build_report(
            lambda spec: deduplicate_records(validated.rows_for(spec), spec)
        )
        result, _ = run_concurrently(
            spark,
            [
                lambda: materialise(report_df),
                lambda: load_messages.quarantine(new_warehouse(spark), validated),
            ],
        )
    return result
