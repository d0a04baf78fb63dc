"""Unloader: export stored records as message files."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.model import tables, wire
from gridtally.model.tables import TableSpec
from gridtally.model.wire import Dialect, TextKind, XmlKind
from gridtally.operators import selection, summaries
from gridtally.operators.selection import Condition
from gridtally.sinks import text_records, xml_records
from gridtally.sinks.outbox import Export, export_messages
from gridtally.store.marks import Watermark
from gridtally.store.warehouse import Warehouse

log = logging.getLogger(__name__)

LATEST, GAP, ALL = "latest", "gap", "all"

Transform = Callable[[DataFrame], DataFrame]


def _identity(records: DataFrame) -> DataFrame:
    return records


@dataclass(frozen=True)
class Destination:
    """An output folder and the format and filter options for its consumer."""

    folder: str
    xml: bool = False
    include_vos: Collection[str] | None = None
    exclude_vos: Collection[str] | None = None
    local_jobs: bool = False
    withhold_users: bool = False
    name_users_in_xml_summaries: bool = False
    dialect: Dialect = wire.DEFAULT_DIALECT


@dataclass(frozen=True)
class View:
    """A publishable view of a stored table.

    ``reshape`` transforms table rows into records identified by ``key``. If ``by_community`` is
    set, the destination's VO and local job filters are applied.
    """

    name: str
    layout: TableSpec
    key: tuple[str, ...]
    text: TextKind | None
    xml: XmlKind | None = None
    by_community: bool = True
    reshape: Transform = _identity


def _table_view(
    spec: TableSpec, text: TextKind | None, xml: XmlKind | None = None, **options
) -> View:
    return View(spec.name, spec, spec.key, text, xml, **options)


VIEWS = {
    view.name: view
    for view in (
        _table_view(tables.SITE_JOBS, wire.JOB, wire.JOB_XML),
        _table_view(tables.SITE_SUMMARIES, wire.SUMMARY, wire.SUMMARY_XML),
        View(
            "site_sync_counts",
            tables.SITE_SUMMARIES,
            tables.SYNC_KEY,
            wire.SYNC,
            reshape=summaries.build_sync_counts,
        ),
        _table_view(tables.JOBS, wire.JOB, wire.JOB_XML),
        _table_view(tables.SUMMARIES, wire.SUMMARY, wire.SUMMARY_XML),
        _table_view(tables.NORMALISED_SUMMARIES, wire.NORMALISED, wire.SUMMARY_XML),
        _table_view(tables.SYNC_COUNTS, wire.SYNC, by_community=False),
        _table_view(
            tables.CPU_SUMMARIES,
            wire.SUMMARY,
            wire.SUMMARY_XML,
            reshape=summaries.project_raw_summaries,
        ),
        View(
            "normalised_cpu_summaries",
            tables.CPU_SUMMARIES,
            tables.ROLLUP_KEY,
            wire.NORMALISED,
            wire.SUMMARY_XML,
            reshape=summaries.rollup_normalised_summaries,
        ),
        _table_view(tables.CLOUD_RECORDS, wire.CLOUD, by_community=False),
        _table_view(tables.CLOUD_SUMMARIES, wire.CLOUD_SUMMARY, by_community=False),
        _table_view(
            tables.RECEIVED_CLOUD_SUMMARIES, wire.CLOUD_SUMMARY, by_community=False
        ),
        _table_view(tables.STORAGE_RECORDS, None, wire.STORAGE_XML, by_community=False),
    )
}

# Other record kinds include the user in their key, so redaction would cause key collisions.
_KINDS_SUPPORTING_USER_REDACTION = (wire.JOB, wire.CLOUD, wire.SYNC)

# Non-key columns to include in the manifest when present.
_MANIFEST_DETAILS = ("update_time", "record_id", "number_of_jobs")


def unload(
    warehouse: Warehouse,
    view_name: str,
    destination: Destination,
    as_of: datetime,
    interval: str = LATEST,
    gap: tuple[date, date] | None = None,
) -> Export:
    """Publish one of ``VIEWS`` incrementally, for the ``gap`` date range (jobs only), or in full."""
    if view_name not in VIEWS:
        raise ValueError(f"Cannot unload {view_name!r}; known are {list(VIEWS)}.")
    view = VIEWS[view_name]
    table = warehouse[view.layout]
    if interval == LATEST and "update_time" in view.layout.fields:
        watermark = table.exports.to(destination.folder)
        months = (
            table.months_changed_after(watermark_time)
            if (watermark_time := watermark.read())
            else None
        )
        return publish_changes(table.read(months), view, destination, as_of, watermark)
    if interval == LATEST:
        return publish_recent(table.read(), view, destination, as_of)
    if interval == GAP and gap:
        return publish_gap(table.read(), view, destination, as_of, *gap)
    if interval == ALL:
        return publish(table.read(), view, destination, as_of)
    raise ValueError(
        f"The interval must be {LATEST!r}, {ALL!r}, or {GAP!r} with its two days."
    )


def publish(
    df: DataFrame,
    view: View,
    destination: Destination,
    as_of: datetime,
    record_filter: Transform = _identity,
) -> Export:
    """Apply the destination's filters and ``record_filter``, then write the records as messages."""
    _validate_request(view, destination)
    if view.by_community:
        df = selection.select_publishable(
            df, destination.include_vos, destination.exclude_vos, destination.local_jobs
        )
    records = record_filter(view.reshape(df))
    if destination.withhold_users and view.text is not wire.SYNC:
        records = selection.withhold_users(records, even_if_missing=not destination.xml)
    if destination.xml:
        encoded = _with_xml_record(records, view, destination, as_of)
        frame = xml_records.message_frame(view.xml, destination.dialect)
    else:
        encoded = records.withColumn("record", text_records.record_text(view.text))
        frame = text_records.message_frame(view.text, destination.dialect)
    detail_columns = (
        name for name in _MANIFEST_DETAILS if name in encoded.drop(*view.key).columns
    )
    export_records = encoded.select(*view.key, *detail_columns, "record")
    export = export_messages(
        export_records, frame, destination.folder, view.name, as_of
    )
    log.info(
        "Unloaded %d %s in %d messages.", export.records, view.name, export.messages
    )
    return export


def publish_gap(
    df: DataFrame,
    view: View,
    destination: Destination,
    as_of: datetime,
    first_day: date,
    last_day: date,
) -> Export:
    """Republish the jobs in a date range without updating the export watermark."""
    if view.text is not wire.JOB:
        raise ValueError(f"Only jobs can be published by date range, not {view.name}.")
    date_filter = partial(selection.select_gap, first_day=first_day, last_day=last_day)
    return publish(df, view, destination, as_of, date_filter)


def publish_changes(
    df: DataFrame,
    view: View,
    destination: Destination,
    as_of: datetime,
    watermark: Watermark,
) -> Export:
    """Publish rows updated after the watermark, then advance it to the latest exported update time.

    The watermark advances only after the messages are written, giving at-least-once delivery:
    an interrupted run may cause duplicates but never skips records.
    """
    if watermark_time := watermark.read():
        df = selection.filter_records(
            df, [Condition("update_time", ">", watermark_time)]
        )
    export = publish(df, view, destination, as_of)
    if export.records:
        watermark.advance(export.manifest.agg(F.max("update_time")).first()[0])
    return export


def publish_recent(
    df: DataFrame, view: View, destination: Destination, as_of: datetime
) -> Export:
    """Publish rows that may have changed in a derived table with no ``update_time`` column.

    CPU summaries are limited to the current and previous month; other tables are exported in full.
    """
    is_cpu_summary = view.text in (wire.SUMMARY, wire.NORMALISED)
    recent_filter = partial(selection.select_recent_summaries, as_of=as_of)
    return publish(
        df, view, destination, as_of, recent_filter if is_cpu_summary else _identity
    )


def _validate_request(view: View, destination: Destination) -> None:
    if (view.xml if destination.xml else view.text) is None:
        raise ValueError(
            f"There is no {'XML' if destination.xml else 'text'} form of {view.name}."
        )
    if destination.withhold_users and view.text not in _KINDS_SUPPORTING_USER_REDACTION:
        raise ValueError(f"User names cannot be withheld from {view.name}.")


def _with_xml_record(
    records: DataFrame, view: View, destination: Destination, as_of: datetime
) -> DataFrame:
    if view.xml is wire.JOB_XML:
        return xml_records.with_job_xml(records, as_of)
    if view.xml is wire.STORAGE_XML:
        return xml_records.with_storage_xml(records, as_of)
    is_normalised = view.text is wire.NORMALISED
    include_identity = destination.name_users_in_xml_summaries
    return xml_records.with_summary_xml(
        records, is_normalised, include_identity=include_identity
    )
