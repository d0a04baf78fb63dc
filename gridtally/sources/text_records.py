"""Split text messages into records of ``Name: value`` lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gridtally.functions.text import substring_after, strip
from gridtally.model.wire import RECORD_SEPARATOR, TextKind
from gridtally.sources.fields import names_per_kind, raw_record

# Matches leading whitespace and captures the first line of a text message.
HEADER_LINE_PATTERN = r"\A\s*+([^\r\n]*+)"


def extract_text_records(kinds: Sequence[TextKind]) -> Column:
    """Parse ``body`` into an array of ``raw_record`` structs, or null for other message kinds."""
    allowed_names = names_per_kind(
        kinds, lambda kind: [*(f.name for f in kind.fields), *kind.ignored]
    )

    def validate_record(record: Column) -> Column:
        names, values = record["names"], record["values"]
        unknown_field_error = concat(
            lit("unknown_field: "), get(array_except(names, allowed_names), 0)
        )
        bad_line_error = when(exists(values, isnull), "bad_line: a line has no colon")
        return raw_record(names, values, bad_line_error.otherwise(unknown_field_error))

    raw_blocks = split(
        _normalise_line_endings(regexp_replace("body", HEADER_LINE_PATTERN, "")),
        RECORD_SEPARATOR,
    )
    blocks = F.filter(transform(raw_blocks, strip), lambda block: block != "")
    # Reverse the lines so the last value of a duplicate field takes precedence.
    lines = transform(blocks, lambda block: reverse(split(block, "\n")))
    records = transform(transform(lines, _parse_key_value_pairs), validate_record)
    return when(col("kind").isin([kind.name for kind in kinds]), records)


def _normalise_line_endings(text: Column) -> Column:
    line_feed = lit("\n")
    return replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)


def _parse_key_value_pairs(lines: Column) -> Column:
    """Split each line at its first colon into a trimmed name and value (null if no colon)."""
    return struct(
        transform(lines, lambda line: strip(substring_index(line, ":", 1))).alias(
            "names"
        ),
        transform(lines, lambda line: strip(substring_after(line, ":"))).alias(
            "values"
        ),
    )
