"""Site client: update ratings, build jobs and monthly summaries, and publish the results."""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gridtally.functions.text import MISSING
from gridtally.functions.times import timestamp_literal
from gridtally.model import tables
from gridtally.model.columns import conform_to_schema
from gridtally.model.tables import EVENTS, SITE_JOBS, SITE_SUMMARIES, SUBMISSIONS
from gridtally.operators.conform import conform_submissions
from gridtally.operators.dedup import (
    first_received,
    flag_replacements,
    select_new_records,
)
from gridtally.operators.matching import (
    GRID,
    PENDING,
    classify_events,
    build_rating_periods,
)
from gridtally.operators.ratings import (
    resolve_observed_ratings,
    update_benchmark_history,
)
from gridtally.operators.summaries import build_sync_counts, summarise_jobs
from gridtally.plans.unload import LATEST, Destination, unload
from gridtally.session import run_concurrently
from gridtally.sinks.outbox import Export
from gridtally.sources.feeds import parse_manual_ratings
from gridtally.store.partitions import Months, with_adjacent_months
from gridtally.store.scratch import COMPRESSION_OPTIONS, broadcast_if_small, staging
from gridtally.store.table import Table
from gridtally.store.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishConfig:
    """Settings for publishing either a site's jobs or its summaries, always with sync counts."""

    destination: Destination
    summaries: bool = False
    interval: str = LATEST
    gap: tuple[date, date] | None = None


def run_site_accounting(
    warehouse: Warehouse,
    as_of: datetime,
    *,
    events: DataFrame | None = None,
    submissions: DataFrame | None = None,
    feeds: DataFrame | None = None,
    local_jobs: bool = False,
    publishing: PublishConfig | None = None,
    changed_after: datetime | None = None,
) -> list[Export]:
    """Run the site client on stored data plus any new ``events`` and ``submissions``.

    Ratings are updated if ``feeds`` is given, and messages are written if ``publishing`` is set.
    ``changed_after`` limits rematching to months that events and submissions stored since then
    can affect. A gateway's first rating affects all months, so it needs a run without this filter.
    """
    if feeds is not None:
        update_ratings(warehouse, feeds)
    if submissions is not None:
        warehouse[SUBMISSIONS].insert_new(conform_submissions(submissions))
    months = None
    if changed_after:
        months = warehouse[EVENTS].months_changed_after(changed_after, for_update=True)
        months |= with_adjacent_months(
            warehouse[SUBMISSIONS].months_changed_after(changed_after)
        )
    rating_periods = build_rating_periods(
        warehouse[tables.RATING_HISTORY].read_for_update()
    )
    match_and_store_events(warehouse, rating_periods, as_of, local_jobs, events, months)
    return _publish(warehouse, publishing, as_of) if publishing else []


def update_ratings(warehouse: Warehouse, feeds: DataFrame) -> DataFrame:
    """Update the rating history from the polls in ``feeds`` and return the skipped settings."""
    history = warehouse[tables.RATING_HISTORY]
    history.rebuild(
        update_benchmark_history(
            history.read_for_update(), resolve_observed_ratings(feeds)
        )
    )
    skipped = (
        parse_manual_ratings(feeds)
        .filter("service_level IS NULL")
        .select(feeds.columns)
    )
    if count := skipped.count():
        log.warning("Skipped %d rating settings that are not 'name,type,level'.", count)
    return skipped


def match_and_store_events(
    warehouse: Warehouse,
    rating_periods: DataFrame,
    as_of: datetime,
    local_jobs: bool,
    new_events: DataFrame | None = None,
    months: Months = None,
    arrival_decides: bool = False,
) -> None:
    """Match new events and stored non-grid events to submissions, and persist the changes.

    Statuses are never downgraded: local jobs are retried until their submission arrives, and grid
    jobs are final. ``months`` limits which stored events are retried. A new event with an
    existing key is dropped, unless ``arrival_decides`` is set and it arrived earlier from the same
    source. An event and its submission are at most one calendar month apart.
    """
    events = warehouse[EVENTS]
    submissions = warehouse[SUBMISSIONS]
    if months is not None and new_events is not None:
        months = {*months, *events.months_of(new_events)}
    candidates = _get_events_to_match(events, months, new_events, arrival_decides)
    classified = classify_events(
        candidates.withColumnRenamed("status", "old_status"),
        submissions.read_for_update(
            None if months is None else with_adjacent_months(months)
        ),
        rating_periods,
        local_jobs,
    )
    changed_events = classified.filter("old_status IS NULL OR status > old_status")
    with staging(warehouse.spark) as stage:
        _store_changes(warehouse, stage(changed_events, COMPRESSION_OPTIONS), as_of)


def _get_events_to_match(
    table: Table, months: Months, new_events: DataFrame | None, arrival_decides: bool
) -> DataFrame:
    """Return stored non-grid events plus deduplicated new events, which have a null status."""
    unmatched = conform_to_schema(table.read_for_update(months), EVENTS.fields).filter(
        col("status") != GRID
    )
    if new_events is None:
        return unmatched
    incoming = conform_to_schema(new_events.drop("status"), EVENTS.fields)
    existing = table.read_months_of(incoming)
    if not arrival_decides:
        return unmatched.unionByName(select_new_records(existing, incoming, EVENTS))
    key = list(EVENTS.key)
    conflicts = flag_replacements(existing, incoming, EVENTS).filter(
        "replaces IS NOT NULL"
    )
    replace_flags = broadcast_if_small(conflicts.select(*key, "replaces"))
    upserts = first_received(incoming, EVENTS).join(
        replace_flags.filter("NOT replaces"), key, "left_anti"
    )
    return unmatched.join(
        replace_flags.filter("replaces"), key, "left_anti"
    ).unionByName(upserts)


def _store_changes(
    warehouse: Warehouse, changed_events: DataFrame, as_of: datetime
) -> None:
    """Persist the changes. Event statuses are written last so that an interrupted run is retried."""
    jobs = warehouse[SITE_JOBS]
    summaries = warehouse[SITE_SUMMARIES]
    months = jobs.months_of(changed_events)
    if not months:
        return
    job_records = _as_job_records(changed_events, as_of)
    jobs.put(job_records.filter(col("status") != PENDING), replacing=job_records)
    summaries.rebuild(summarise_jobs(jobs.read(months)), months)
    warehouse[tables.SITE_SYNC_COUNTS].rebuild(
        build_sync_counts(summaries.read(months)), months
    )
    warehouse[EVENTS].put(changed_events)


def _as_job_records(classified: DataFrame, as_of: datetime) -> DataFrame:
    """Convert events to jobs. Messages require durations, so nulls become 0, as in the summaries."""
    column_mapping = {
        "job_name": "local_job_id",
        "infrastructure": "infrastructure_description",
    }
    publisher = when(col("status") == GRID, "client").otherwise("local")
    return (
        classified.withColumnsRenamed(column_mapping)
        .withColumns(
            {"update_time": timestamp_literal(as_of), "publisher_dn": publisher}
        )
        .fillna({"queue": MISSING, **dict.fromkeys(tables.RAW_DURATIONS, 0)})
    )


def _publish(
    warehouse: Warehouse, publishing: PublishConfig, as_of: datetime
) -> list[Export]:
    view_name = "site_summaries" if publishing.summaries else "site_jobs"
    destination = publishing.destination
    text_destination = replace(publishing.destination, xml=False)
    export_usage = partial(
        unload,
        warehouse,
        view_name,
        destination,
        as_of,
        publishing.interval,
        publishing.gap,
    )
    export_sync_counts = partial(
        unload, warehouse, "site_sync_counts", text_destination, as_of
    )
    return run_concurrently(warehouse.spark, [export_usage, export_sync_counts])
