"""Site log parser: load scheduler and gateway logs into the event and submission tables."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from gridtally.functions.text import first_matching_label
from gridtally.functions.times import timestamp_literal
from gridtally.model import inputs
from gridtally.model.tables import (
    EVENTS,
    FILE_HASHES,
    FILE_LEDGER,
    PARSE_FAILURES,
    SUBMISSIONS,
)
from gridtally.operators.dedup import last_received
from gridtally.operators.matching import PENDING
from gridtally.operators.quality import count_failures, count_lines_by_outcome
from gridtally.session import run_concurrently
from gridtally.sources.log_files import (
    FILE,
    FILE_VERSION_KEY,
    fingerprint_files,
    list_log_files,
    read_lines,
)
from gridtally.sources.log_formats import GATEWAY, PARSED, LogFormat
from gridtally.sources.log_lines import (
    select_events,
    ingest_mixed_logs,
    select_submissions,
)
from gridtally.store.scratch import materialise, staging
from gridtally.store.warehouse import Warehouse

log = logging.getLogger(__name__)

# Values of the per-file ``action`` column.
UNMATCHED = "unmatched"
UNREADABLE = "unreadable"
SKIPPED = "skipped"
READ = "read"

_FILE_METADATA_COLUMNS = (*FILE, "folder", "file_size", *inputs.LOG_ORIGIN_FIELDS)

# Stage lines in small row groups so that even a single large file is parsed in parallel.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2 * 1024 * 1024}


def scan_logs(folders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of all matching files, and the unreadable files with their errors."""
    files = materialise(fingerprint_files(list_log_files(folders).filter("matched")))
    readable = files.filter("error IS NULL").select(*_FILE_METADATA_COLUMNS)
    unreadable = files.filter("error IS NOT NULL").select(*FILE, "folder", "error")
    if count := unreadable.count():
        log.warning("%d log files could not be read.", count)
    lines = read_lines(readable)
    read_errors = lines.filter("problem IS NOT NULL").select(*FILE, "folder", "problem")
    return lines.filter("problem IS NULL").drop("problem"), unreadable.union(
        read_errors
    )


def parse_log_folders(
    warehouse: Warehouse,
    folders: DataFrame,
    formats: Sequence[LogFormat],
    as_of: datetime,
    reparse: bool = False,
) -> DataFrame:
    """Ingest log files that are not in the ledger and return a report covering every file found.

    Deduplication keeps the first record per key, so it is safe to reread a log after an append.
    With ``reparse``, all scheduler logs are read regardless of the ledger. The last line for
    each event then overwrites the stored event and resets its status to pending.

    The ledger is written last, so files from an interrupted run are reread by the next. Missing
    folders, corrupt files and files rotated during the run are reported as unreadable.
    """
    ledger = warehouse[FILE_LEDGER]
    processed_files = ledger.read_for_update()
    hashes = warehouse[FILE_HASHES].read_for_update()
    discovered_files = fingerprint_files(
        list_log_files(folders), known=None if reparse else hashes
    )
    files = materialise(select_new_files(discovered_files, processed_files, reparse))
    to_read = files.filter(col("action") == READ)
    lines = read_lines(to_read.select(*_FILE_METADATA_COLUMNS, "content_hash")).drop(
        "folder", "file_size"
    )
    with staging(warehouse.spark) as stage:
        staged = stage(lines, _SMALL_ROW_GROUPS)
        ingested = stage(ingest_mixed_logs(staged.filter("problem IS NULL"), formats))
        timestamped = ingested.withColumn("update_time", timestamp_literal(as_of))
        steps = [
            partial(
                _store_failures_and_count_lines,
                warehouse,
                _flag_unreadable_files(files, staged),
                timestamped,
            ),
            partial(_store_file_hashes, warehouse, files, hashes),
        ]
        if any(log_format.name != GATEWAY.name for log_format in formats):
            steps.append(partial(_store_events, warehouse, timestamped, reparse))
        if any(log_format.name == GATEWAY.name for log_format in formats):
            steps.append(partial(_store_submissions, warehouse, timestamped))
        report, *_ = run_concurrently(warehouse.spark, steps)
    if count := report.filter(col("action") == UNREADABLE).count():
        log.warning("%d log files or folders could not be read.", count)
    entries = report.filter(col("action") == READ).withColumn(
        "update_time", timestamp_literal(as_of)
    )
    if reparse:
        ledger.put(last_received(entries, FILE_LEDGER))
    else:
        ledger.insert_new(entries)
    return report


def select_new_files(
    files: DataFrame, ledger: DataFrame, reparse: bool = False
) -> DataFrame:
    """Add an ``action`` to each fingerprinted file, skipping content already read for its machine."""
    key = list(FILE_LEDGER.key)
    processed_files = ledger.select(*key, lit(True).alias("known"))
    should_reparse = lit(reparse) & (col("log_format") != GATEWAY.name)
    action = first_matching_label(
        {
            UNMATCHED: ~col("matched"),
            UNREADABLE: isnotnull("error"),
            SKIPPED: col("known") & ~should_reparse,
        }
    )
    return (
        files.join(processed_files, key, "left")
        .withColumn("action", action.otherwise(READ))
        .drop("known")
    )


def clear_machine_ledger(warehouse: Warehouse, machine_name: str) -> None:
    """Delete a machine's ledger entries so that the next run reprocesses its files."""
    ledger = warehouse[FILE_LEDGER]
    ledger.delete(ledger.read_for_update().filter(col("machine_name") == machine_name))


def _flag_unreadable_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Mark files that failed at read time as unreadable, which excludes them from the ledger."""
    read_errors = lines.filter("problem IS NOT NULL").select(*FILE, "problem")
    updated_columns = {
        "action": when(isnull("problem"), col("action")).otherwise(UNREADABLE),
        "error": coalesce("error", "problem"),
    }
    return (
        files.join(read_errors, list(FILE), "left")
        .withColumns(updated_columns)
        .drop("problem")
    )


def _store_file_hashes(
    warehouse: Warehouse, files: DataFrame, known: DataFrame
) -> None:
    """Upsert the hashes of both read and skipped files so that unchanged files are not reopened."""
    hashed = files.filter("content_hash IS NOT NULL").select(*FILE_HASHES.fields)
    changed = hashed.join(known, [*FILE_VERSION_KEY, "content_hash"], "left_anti")
    warehouse[FILE_HASHES].put(
        materialise(changed.dropDuplicates(list(FILE_HASHES.key)))
    )


def _store_failures_and_count_lines(
    warehouse: Warehouse, files: DataFrame, ingested: DataFrame
) -> DataFrame:
    """Store parse failure reasons and add total and parsed line counts to each file read."""
    tagged_lines = ingested.withColumn(
        "reading", concat_ws(":", "source_id", "content_hash")
    )
    outcome_counts = count_lines_by_outcome(tagged_lines, "reading", "update_time")
    warehouse[PARSE_FAILURES].insert_new(count_failures(outcome_counts))
    line_counts = ingested.groupBy(*FILE).agg(
        F.count("*").alias("stop_line"),
        count_if(col("outcome") == PARSED).alias("parsed_lines"),
    )
    was_read = col("action") == READ
    count_columns = {
        name: when(was_read, zeroifnull(name)) for name in ("stop_line", "parsed_lines")
    }
    return materialise(
        files.join(line_counts, list(FILE), "left").withColumns(count_columns)
    )


def _with_arrival_columns(ingested: DataFrame) -> DataFrame:
    return ingested.withColumnsRenamed(
        {"file_path": "source_path", "line_no": "arrival_seq"}
    )


def _store_events(warehouse: Warehouse, ingested: DataFrame, replace: bool) -> None:
    events = select_events(_with_arrival_columns(ingested)).withColumn(
        "status", lit(PENDING)
    )
    if replace:
        warehouse[EVENTS].put(last_received(events, EVENTS))
    else:
        warehouse[EVENTS].insert_new(events)


def _store_submissions(warehouse: Warehouse, ingested: DataFrame) -> None:
    warehouse[SUBMISSIONS].insert_new(
        select_submissions(_with_arrival_columns(ingested))
    )
