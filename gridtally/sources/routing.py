"""Classify queued messages by kind."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from gridtally.functions.text import first_matching_label, strip
from gridtally.functions.xml_reader import read_xml
from gridtally.model import wire
from gridtally.model.wire import DEFAULT_DIALECT, UNKNOWN_KIND, Dialect, XmlKind
from gridtally.sources.text_records import HEADER_LINE_PATTERN
from gridtally.sources.xml_records import build_record_shape
from gridtally.store.scratch import broadcast_if_small


def classify_messages(
    messages: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return each message's ``kind`` and ``reason``, deduplicating after dropping the bodies."""
    return (
        route_messages(messages, dialect)
        .select("message_id", "kind", "reason")
        .distinct()
    )


def route_messages(
    messages: DataFrame,
    dialect: Dialect = DEFAULT_DIALECT,
    unpack: Sequence[XmlKind] = (),
) -> DataFrame:
    """Add each message's ``kind``, and a ``reason`` if the kind is "unknown".

    Routing XML requires parsing it. To avoid parsing twice, records of the kinds in ``unpack``
    are retained in the ``xml_records`` column.
    """
    xml_text = when(col("body").rlike(r"\A\s*+<"), strip("body"))
    document = read_xml(
        xml_text, [build_record_shape(kind, dialect) for kind in unpack]
    )
    namespace = col("document.namespace")
    xml_kind = first_matching_label(
        {kind.name: namespace == dialect.namespace(kind) for kind in wire.XML_KINDS}
    )
    reason = coalesce(
        concat(lit("XML is not well-formed: "), "document.error"),
        concat(lit("XML is in an unknown namespace: "), namespace),
        lit("header not recognised"),
    )
    return (
        route_text_messages(messages, dialect)
        .withColumn("document", document)
        .withColumn("kind", coalesce("kind", xml_kind, lit(UNKNOWN_KIND)))
        .withColumns(
            {
                "reason": when(col("kind") == UNKNOWN_KIND, reason),
                "xml_records": col("document.records"),
            }
        )
        .drop("document")
    )


def route_text_messages(
    messages: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Add ``kind`` based on each message's header line, or null if it is not recognised."""
    return (
        messages.withColumn(
            "header", strip(regexp_extract("body", HEADER_LINE_PATTERN, 1))
        )
        .withColumn("kind", _detect_text_kind(col("header"), dialect))
        .drop("header")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one arbitrary row per ``message_id``, since redelivered rows are identical.

    Duplicates are detected from IDs alone to avoid shuffling the bodies of unique messages.
    """
    counts = messages.groupBy("message_id").count()
    duplicate_ids = broadcast_if_small(counts.filter("count > 1").select("message_id"))
    retained_copies = messages.join(
        duplicate_ids, "message_id", "left_semi"
    ).dropDuplicates(["message_id"])
    deduplicated = messages.join(duplicate_ids, "message_id", "left_anti").unionByName(
        retained_copies
    )
    # The generator prevents Spark from pushing the decoder into both sides of the union.
    return deduplicated.select(inline(array(struct("*"))))


def _detect_text_kind(header: Column, dialect: Dialect) -> Column:
    title = strip(regexp_extract(header, r"\A([^:]*):", 1))

    def matches_header(kind: wire.TextKind) -> Column:
        if kind.version_matters:
            return header == dialect.header(kind)
        return title == dialect.title(kind)

    return first_matching_label(
        {kind.name: matches_header(kind) for kind in wire.TEXT_KINDS}
    )
