"""Parsers for scheduler memory sizes and host lists. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    lit,
    position,
    regexp_extract_all,
    substring,
    substring_index,
    try_add,
    when,
)

from gridtally.functions.numbers import NUMBER_PATTERN, truncate_to_long
from gridtally.model.columns import INT, LONG

# Each suffix is 1024 times the one before.
_MEMORY_SUFFIXES = "KMGTP"

_HOST_CORES_PATTERN = r"[^/+]*+/\d++(?:-\d++)?+(?:,\d++(?:-\d++)?+)*+"
_HOST_LIST_PATTERN = rf"\A{_HOST_CORES_PATTERN}(?:\+{_HOST_CORES_PATTERN})*+\z"


def memory_kb(text: Column) -> Column:
    """Parse a memory size like ``438.5M`` into whole kilobytes."""
    size = btrim(text, lit(_MEMORY_SUFFIXES)).try_cast("double")
    exponent = position(substring(text, -1, 1), lit(_MEMORY_SUFFIXES)) - 1
    return when(
        text.rlike(rf"\A{NUMBER_PATTERN}[{_MEMORY_SUFFIXES}]\z"),
        truncate_to_long(size * F.pow(1024.0, exponent)),
    )


def count_nodes_and_cores(hosts: Column) -> dict[str, Column]:
    """Count distinct hosts and total cores in a list like ``h1/0-1,5+h2/3`` (inclusive ranges)."""
    is_valid = hosts.rlike(_HOST_LIST_PATTERN)
    hostnames = regexp_extract_all(hosts, lit("([^/+]*+)/[^+]++"))
    core_ranges = regexp_extract_all(hosts, lit(r"(?:/|\G,)([\d-]++)"))
    core_count = aggregate(
        core_ranges,
        lit(0).cast(LONG),
        lambda acc, core_range: try_add(acc, _core_range_length(core_range)),
    )
    return {
        "node_count": when(is_valid, F.size(array_distinct(hostnames))),
        "processors": when(is_valid, core_count.try_cast(INT)),
    }


def _core_range_length(core_range: Column) -> Column:
    first = substring_index(core_range, "-", 1).try_cast(INT)
    last = substring_index(core_range, "-", -1).try_cast(INT)
    return when(first <= last, last.cast(LONG) - first + 1)
