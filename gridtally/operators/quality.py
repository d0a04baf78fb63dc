"""Data quality metrics for log files and message senders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, count, count_if, expr, lit

from gridtally.operators.validation import INCOMING
from gridtally.sources.log_formats import FAILED, IGNORED, PARSED, LogFormat
from gridtally.sources.log_lines import get_parse_result, apply_parsers

LOG_FILE_KEY = ("site", "machine_name", "file_path")


def count_lines_by_outcome(ingested: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``lines`` per log file, format, outcome, reason and any ``extra_keys``."""
    grouped = ingested.groupBy(
        *LOG_FILE_KEY, "log_format", *extra_keys, "outcome", "reason"
    )
    return grouped.agg(count("*").alias("lines"))


def report_ingest_quality(line_counts: DataFrame) -> DataFrame:
    """Pivot line counts by outcome for each log file and format."""
    counts = (
        expr(f"sum(IF(outcome = '{outcome}', lines, 0)) AS {outcome}_lines")
        for outcome in (PARSED, IGNORED, FAILED)
    )
    return line_counts.groupBy(*LOG_FILE_KEY, "log_format").agg(
        F.sum("lines").alias("total_lines"), *counts
    )


def count_failures(line_counts: DataFrame) -> DataFrame:
    """Return the number of failed lines per log file, format and reason."""
    failed = line_counts.filter(col("outcome") == FAILED)
    return failed.drop("outcome").withColumnRenamed("lines", "failed_lines")


def profile_log_formats(lines: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    """Count the lines each format can parse per log file, regardless of its declared format."""
    parsed = apply_parsers(
        lines, formats, lambda fmt: contains("whole_line", lit(fmt.marker))
    )
    counts = (
        count_if(get_parse_result(fmt)["outcome"] == PARSED).alias(f"{fmt.name}_lines")
        for fmt in formats
    )
    return parsed.groupBy(*LOG_FILE_KEY).agg(count("*").alias("total_lines"), *counts)


def report_message_status(outcomes: DataFrame, pending: DataFrame) -> DataFrame:
    """Count accepted, rejected and pending messages per signer."""
    envelope_columns = ("message_id", "signer", "received_at")
    incoming = (
        pending.select(*envelope_columns).distinct().withColumn("state", lit(INCOMING))
    )
    return (
        outcomes.selectExpr(*envelope_columns, "outcome AS state")
        .union(incoming)
        .groupBy("signer", "state")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
