"""String helpers for trimming, null-token handling and rule matching."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    contains,
    instr,
    lit,
    octet_length,
    rlike,
    substr,
    when,
)

WHITE_SPACE = " \t\n\r\x0b\x0c"

# Sentinel for missing strings in keys and messages.
MISSING = "None"

# Null tokens used in logs and messages: empty, "none" or "null" (case-insensitive).
_NULL_TOKEN_PATTERN = r"(?i)\A(?:none|null)?\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_value(text: Column) -> Column:
    """Check that the text is not a null token. Null input returns null."""
    return (octet_length(text) > len(MISSING)) | ~text.rlike(_NULL_TOKEN_PATTERN)


def null_if_token(text: Column) -> Column:
    """Replace null tokens with null."""
    return when(has_value(text), text)


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null.

    Guarding a cast with this is also faster, since each failed cast throws and catches an exception.
    """
    text = col(text) if isinstance(text, str) else text
    return when(rlike(text, lit(rf"\A(?:{pattern})\z")), text)


def substring_after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first ``separator``, or null if it is not found."""
    suffix = substr(text, instr(text, separator) + len(separator))
    return when(contains(text, lit(separator)), suffix)


def first_matching_label(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    (label, condition), *remaining_rules = rules.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]),
        remaining_rules,
        when(condition, label),
    )
