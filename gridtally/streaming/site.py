"""Site streaming services: parse log lines and match events to submissions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.times import timestamp_literal
from gridtally.model.columns import STRING, union_by_name
from gridtally.model.tables import EVENTS, PARSE_FAILURES, SUBMISSIONS
from gridtally.operators.conform import conform_submissions
from gridtally.operators.matching import PENDING, build_rating_periods
from gridtally.operators.quality import count_failures, count_lines_by_outcome
from gridtally.plans.site_accounting import match_and_store_events
from gridtally.session import run_concurrently
from gridtally.sources.log_formats import GATEWAY, LogFormat
from gridtally.sources.log_lines import (
    select_events,
    ingest_mixed_logs,
    select_submissions,
)
from gridtally.store.partitions import with_adjacent_months
from gridtally.store.scratch import staging
from gridtally.store.warehouse import Warehouse
from gridtally.streaming.service import Service


def stream_parse_logs(
    service: Service, lines: DataFrame, log_formats: Sequence[LogFormat]
) -> StreamingQuery:
    """Parse log lines into events and submissions, deduplicate by key and count parse failures.

    The record with the lowest ``line_id`` is kept across all batches. Gateway lines are skipped
    unless their format is in ``log_formats``.
    """
    include_gateway = any(log_format.name == GATEWAY.name for log_format in log_formats)

    def write_records(
        warehouse: Warehouse, events: DataFrame, submissions: DataFrame
    ) -> None:
        warehouse[EVENTS].merge(events.withColumn("status", lit(PENDING)))
        if include_gateway:
            warehouse[SUBMISSIONS].merge(submissions)

    filtered_lines = (
        lines if include_gateway else lines.filter(col("log_format") != GATEWAY.name)
    )
    return _start_log_stream(
        service, "parse_logs", filtered_lines, log_formats, write_records
    )


def stream_logs_to_jobs(
    service: Service,
    lines: DataFrame,
    log_formats: Sequence[LogFormat],
    rating_history: DataFrame,
    local_jobs: bool = False,
) -> StreamingQuery:
    """Parse and match log lines in one query to keep a site's jobs and summaries up to date.

    A job's scheduler and gateway lines may arrive in either order, with any delay between them.
    """
    write_records = partial(
        _store_and_match_batch,
        service,
        build_rating_periods(rating_history),
        local_jobs,
    )
    return _start_log_stream(service, "logs_to_jobs", lines, log_formats, write_records)


def stream_match_events(
    service: Service,
    events: DataFrame,
    submissions: DataFrame,
    rating_history: DataFrame,
    local_jobs: bool = True,
) -> StreamingQuery:
    """Keep a site's jobs and summaries up to date from two streams, either of which may be late.

    A stream-stream join would have to evict rows to bound its state. Instead, the streams are
    unioned into one query, and each batch retries matching only for the months it can affect.
    ``rating_history`` is read once, when the service starts.
    """
    periods = build_rating_periods(rating_history)

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        new_events = batch_df.filter("event IS NOT NULL").select("event.*")
        new_submissions = batch_df.filter("submission IS NOT NULL").select(
            "submission.*"
        )
        _store_and_match_batch(
            service, periods, local_jobs, warehouse, new_events, new_submissions
        )

    combined_df = union_by_name(
        stream_df.select(struct("*").alias(name))
        for name, stream_df in (("event", events), ("submission", submissions))
    )
    return service.start("match_events", combined_df, process_batch)


def _start_log_stream(
    service: Service,
    name: str,
    lines: DataFrame,
    log_formats: Sequence[LogFormat],
    write_records: Callable[[Warehouse, DataFrame, DataFrame], None],
) -> StreamingQuery:
    """Parse each batch once, write its events and submissions, and count its parse failures."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        with staging(warehouse.spark) as stage:
            ingested = stage(batch_df).withColumns(
                {
                    "update_time": timestamp_literal(service.clock()),
                    "arrival_seq": col("line_id"),
                }
            )
            write_task = partial(
                write_records,
                warehouse,
                select_events(ingested),
                select_submissions(ingested),
            )
            run_concurrently(
                warehouse.spark,
                [write_task, partial(_write_failure_counts, warehouse, ingested)],
            )

    return service.start(name, ingest_mixed_logs(lines, log_formats), process_batch)


def _store_and_match_batch(
    service: Service,
    periods: DataFrame,
    local_jobs: bool,
    warehouse: Warehouse,
    events: DataFrame,
    submissions: DataFrame,
) -> None:
    """Store a batch and retry matching only for stored events in the months it can affect."""
    submissions_table = warehouse[SUBMISSIONS]
    submissions_table.merge(conform_submissions(submissions))
    months = with_adjacent_months(submissions_table.months_of(submissions))
    now = service.clock()
    match_and_store_events(
        warehouse, periods, now, local_jobs, events, months, arrival_decides=True
    )


def _write_failure_counts(warehouse: Warehouse, ingested: DataFrame) -> None:
    """Write failure counts keyed by the batch's lowest ``line_id``, so replays are idempotent."""
    min_line_id = lit(ingested.agg(F.min("line_id")).first()[0]).cast(STRING)
    outcome_counts = count_lines_by_outcome(
        ingested.withColumn("reading", min_line_id), "reading", "update_time"
    )
    warehouse[PARSE_FAILURES].insert_new(count_failures(outcome_counts))
