"""Decode queued messages into typed records, handling all message kinds in a single pass."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, posexplode_outer

from gridtally.model.wire import (
    DEFAULT_DIALECT,
    Dialect,
    MessageKind,
    TextKind,
    XmlKind,
)
from gridtally.sources.fields import conform_records
from gridtally.sources.routing import (
    deduplicate_messages,
    route_messages,
    route_text_messages,
)
from gridtally.sources.text_records import extract_text_records
from gridtally.sources.xml_records import extract_xml_records

# Message metadata carried over to every decoded record.
ENVELOPE_COLUMNS = ("message_id", "received_at", "signer", "kind")


def ingest_records(
    messages: DataFrame,
    kinds: Sequence[MessageKind],
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Return a row per record of ``kinds``, numbered by ``record_no``. See ``conform_records``."""
    candidates = deduplicate_messages(messages).filter(
        _may_contain_kinds(kinds, dialect)
    )
    if xml_kinds := _filter_by_type(kinds, XmlKind):
        routed = route_messages(candidates, dialect, unpack=xml_kinds)
    else:
        routed = route_text_messages(candidates, dialect)
    return _decode(routed, ENVELOPE_COLUMNS, posexplode(_extract_records(kinds)), kinds)


def ingest_queue(
    messages: DataFrame,
    kinds: Sequence[MessageKind],
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Decode already deduplicated messages like ``ingest_records``, preserving every message.

    A message with no matching records produces one row with a null ``record_no`` and the
    ``reason`` from routing.
    """
    routed = route_messages(messages, dialect, unpack=_filter_by_type(kinds, XmlKind))
    return _decode(
        routed,
        (*ENVELOPE_COLUMNS, "reason"),
        posexplode_outer(_extract_records(kinds)),
        kinds,
    )


def _decode(
    routed: DataFrame,
    passthrough_columns: Sequence[str],
    generator: Column,
    kinds: Sequence[MessageKind],
) -> DataFrame:
    records = routed.select(*passthrough_columns, generator.alias("position", "record"))
    return conform_records(
        records.selectExpr(*passthrough_columns, "position + 1 AS record_no", "record"),
        kinds,
    )


def _extract_records(kinds: Sequence[MessageKind]) -> Column:
    """Extract records, checking the kind inline because a filter would reparse each document."""
    record_arrays = [
        extract_xml_records(kind) for kind in _filter_by_type(kinds, XmlKind)
    ]
    if text_kinds := _filter_by_type(kinds, TextKind):
        record_arrays.append(extract_text_records(text_kinds))
    return coalesce(*record_arrays)


def _may_contain_kinds(kinds: Sequence[MessageKind], dialect: Dialect) -> Column:
    title_patterns = [
        re.escape(dialect.title(kind)) for kind in _filter_by_type(kinds, TextKind)
    ]
    element_patterns = [
        f"<(?:.*?[<:])??{kind.element}" for kind in _filter_by_type(kinds, XmlKind)
    ]
    return col("body").rlike(
        rf"(?s)\A\s*+(?:{'|'.join(title_patterns + element_patterns)})"
    )


def _filter_by_type(kinds: Sequence[MessageKind], kind_class: type) -> list:
    return [kind for kind in kinds if isinstance(kind, kind_class)]
