"""CPU rating ("service level") conversion and duration normalisation, using exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, upper, when

from gridtally.model.columns import LONG

HEPSPEC = "HEPSPEC"
SI2K = "SI2K"
# Default rating type for unrated jobs; its service level is always 1.
CUSTOM = "CUSTOM"

SI2K_PER_HEPSPEC = 250


def rating_in_hepspec() -> Column:
    """Convert a row's rating to HEPSPEC. Every type other than HEPSPEC is treated as Si2k."""
    level = col("service_level")
    converted = level * lit(Decimal(1) / SI2K_PER_HEPSPEC)
    return when(_is_hepspec(), level).otherwise(converted).cast("decimal(13,6)")


def rating_in_si2k() -> Column:
    """Convert a row's rating to Si2k."""
    level = col("service_level")
    return when(_is_hepspec(), level * SI2K_PER_HEPSPEC).otherwise(level)


def normalise_duration(seconds: Column | str) -> Column:
    """Scale seconds by the row's HEPSPEC rating, rounding half up. Negative seconds clamp to 0."""
    clamped_seconds = greatest(seconds, lit(0)).cast("decimal(19,0)")
    return F.round(clamped_seconds * rating_in_hepspec()).cast(LONG)


def _is_hepspec() -> Column:
    return upper("service_level_type") == HEPSPEC
