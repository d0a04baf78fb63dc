"""Compute monthly storage usage from readings that each cover a time interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    month,
    sequence,
    unix_date,
    year,
)

from gridtally.functions.numbers import divide_half_up
from gridtally.functions.text import MISSING
from gridtally.functions.times import to_epoch
from gridtally.model.columns import LONG

_AREA_KEY = ("site", "group_name", "storage_media")
_DAY_SECONDS = 86_400


def storage_monthly_usage(readings: DataFrame) -> DataFrame:
    """Return the time-weighted average bytes used per site, VO, storage medium and month.

    Each reading is split across the months it overlaps. Byte-seconds are summed as decimals
    because they overflow a 64-bit integer at a few terabytes.
    """
    months = sequence(_month_number("start_time"), _month_number("end_time"))
    month_start = unix_date(_first_day()).cast(LONG) * _DAY_SECONDS
    month_seconds = dayofmonth(last_day(_first_day())) * _DAY_SECONDS
    overlap_seconds = least("ended", month_start + month_seconds) - greatest(
        "started", month_start
    )
    byte_seconds = col("resource_capacity_used").cast(
        "decimal(19,0)"
    ) * overlap_seconds.cast("decimal(7,0)")
    return (
        readings.fillna(MISSING, _AREA_KEY)
        .withColumns(
            {"started": to_epoch(col("start_time")), "ended": to_epoch(col("end_time"))}
        )
        .filter("end_time > start_time")
        .withColumn("month_number", explode(months))
        .withColumns(
            {
                "usage_year": expr("int(month_number DIV 12)"),
                "usage_month": expr("month_number % 12 + 1"),
            }
        )
        .filter(overlap_seconds > 0)
        .groupBy(*_AREA_KEY, "usage_year", "usage_month")
        .agg(
            count("*").alias("readings"),
            F.sum(byte_seconds).cast("decimal(38,0)").alias("byte_seconds"),
        )
        .withColumn("mean_bytes", divide_half_up(col("byte_seconds"), month_seconds))
    )


def _month_number(time_column: str) -> Column:
    return year(time_column) * 12 + month(time_column) - 1


def _first_day() -> Column:
    return make_date("usage_year", "usage_month", lit(1))
