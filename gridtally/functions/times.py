"""Timestamp and duration helpers. Malformed input returns null.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    timestamp_add,
    translate,
    try_add,
    unix_seconds,
    when,
    zip_with,
)

from gridtally.functions.numbers import integer
from gridtally.functions.text import full_match_or_null
from gridtally.model.columns import LONG, STRING

EPOCH = datetime(1970, 1, 1)

# Epoch seconds from the start of year 1 to the end of year 9999, inclusive.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_CLOCK_DURATION_PATTERN = r"\A(?:(?:\d+-)?\d+:\d+:\d+|\d+:\d+\.\d+)\z"
_CLOCK_COMPONENTS_PATTERN = r"\A(?:(\d+)-)?(?:(\d+):)?(\d+):([\d.]+)\z"
# Seconds in a day, an hour, a minute and a second.
_CLOCK_UNIT_SECONDS = (86_400, 3_600, 60, 1)

_ISO_DURATION_PATTERN = (
    r"\AP(?:(\d+)Y)?(?:(\d+)M)?(?:(\d+)W)?(?:(\d+)D)?"
    r"(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:[.,]\d+)?)S)?)?\z"
)
# Seconds in a year (365 days), a month (1/12 year) and a week, followed by the clock units.
_ISO_DURATION_UNIT_SECONDS = (31_536_000, 2_628_000, 604_800, *_CLOCK_UNIT_SECONDS)

_ISO_TIMESTAMP_PATTERN = (
    r"(?:\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d|\d{8}T\d{6})(?:[.,]\d+)?(?:Z|[+-]\d\d:\d\d)?"
)
_ISO_TIMESTAMP_COMPONENTS_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d).(\d\d):?(\d\d):?(\d\d)[^+-]*"
)
_LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def timestamp_literal(value: date) -> Column:
    """Build a timestamp literal from a naive UTC datetime, or from a date at midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def month_start(day: date, months_back: int = 0) -> datetime:
    """Return the start of the month that is ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return datetime(year, month + 1, 1)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside years 1 to 9999."""
    return when(
        seconds.between(*_EPOCH_SECONDS_RANGE),
        timestamp_add("SECOND", seconds, timestamp_literal(EPOCH)),
    )


def to_epoch(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds, rounding down."""
    return floor((timestamp - timestamp_literal(EPOCH)).cast("decimal(18,6)")).cast(
        LONG
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add seconds to a timestamp, returning null if the result is outside years 1 to 9999."""
    in_range = try_add(to_epoch(timestamp), seconds).between(*_EPOCH_SECONDS_RANGE)
    return when(in_range, timestamp_add("SECOND", seconds, timestamp))


def clock_seconds(text: Column) -> Column:
    """Parse ``d-h:m:s``, ``h:m:s`` or ``m:s.fff`` into seconds, rounding half up."""
    return when(
        text.rlike(_CLOCK_DURATION_PATTERN),
        _sum_duration_components(text, _CLOCK_COMPONENTS_PATTERN, _CLOCK_UNIT_SECONDS),
    )


def parse_duration_seconds(text: Column) -> Column:
    """Parse a scheduler duration given in clock format or as integer seconds."""
    return when(text.contains(":"), clock_seconds(text)).otherwise(integer(text))


def iso_duration_seconds(text: Column) -> Column:
    """Parse an ISO 8601 duration such as ``P1DT2H3.5S`` into seconds, rounding half up."""
    seconds = _sum_duration_components(
        translate(text, ",", "."), _ISO_DURATION_PATTERN, _ISO_DURATION_UNIT_SECONDS
    )
    only_seconds = when(
        text.rlike(r"\APT\d+S\z"), btrim(text, lit("PTS")).try_cast(LONG)
    )
    return only_seconds.when(text.rlike(_ISO_DURATION_PATTERN), seconds)


def iso_epoch(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp into epoch seconds, assuming UTC if it has no offset."""
    validated = full_match_or_null(text, _ISO_TIMESTAMP_PATTERN)
    return _parse_zoned_to_epoch(
        regexp_replace(
            validated, _ISO_TIMESTAMP_COMPONENTS_PATTERN, "$1-$2-$3 $4:$5:$6 UTC"
        )
    )


def parse_utc_to_epoch(text: Column | str) -> Column:
    """Parse a timestamp in the exact format ``2024-01-31T10:00:00Z`` into epoch seconds."""
    return _parse_zoned_to_epoch(
        full_match_or_null(text, f"{_LOCAL_TIMESTAMP_PATTERN}Z")
    )


def parse_local_to_epoch(text: Column, time_zone: Column) -> Column:
    """Parse a local timestamp like ``2024-01-31T10:00:00`` in ``time_zone`` into epoch seconds.

    Ambiguous or nonexistent times (e.g. around DST) use the offset before the transition. An
    unknown time zone returns null.
    """
    is_valid = text.rlike(rf"\A{_LOCAL_TIMESTAMP_PATTERN}\z") & time_zone.rlike(
        r"\A\S+\z"
    )
    return when(is_valid, _parse_zoned_to_epoch(concat_ws(" ", text, time_zone)))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2024-01-31 10:00:00``."""
    return substring_index(timestamp.cast(STRING), ".", 1)


def format_iso_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``2024-01-31T10:00:00Z``."""
    return concat(replace(format_timestamp(timestamp), lit(" "), lit("T")), lit("Z"))


def _parse_zoned_to_epoch(text: Column) -> Column:
    return unix_seconds(text.try_cast("timestamp_ltz"))


def _sum_duration_components(
    text: Column, pattern: str, unit_seconds: Sequence[int]
) -> Column:
    """Sum the capture groups of ``pattern``, each scaled by its unit. Unmatched groups are 0."""
    replacement = " ".join(f"0${group}" for group in range(1, len(unit_seconds) + 1))
    seconds = zip_with(
        split(regexp_replace(text, pattern, replacement), " "),
        expr(f"array{tuple(unit_seconds)}"),
        lambda count, unit: (count.try_cast("decimal(20,0)") * unit).try_cast(LONG),
    )
    return aggregate(seconds, lit(0).cast(LONG), lambda acc, x: try_add(acc, x))
