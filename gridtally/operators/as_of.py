"""As-of joins that avoid a Cartesian product within each join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    floor,
    isnull,
    last,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    unix_date,
    when,
    xxhash64,
)

SLICE_DAYS = 64


def join_latest_intervals(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    per: str,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """Join each point to the latest interval starting at or before ``at``, for each ``per`` value.

    A point gets one row for each ``per`` value in its join key and time slice, and always at least
    one row. The interval is returned in the ``match`` struct, which is null if there is none or it
    has expired. Intervals cover ``[valid_from, valid_until)``. An interval that starts later must
    not end earlier, which always holds for intervals of equal length.

    Both sides are unioned and sorted by time, and a running ``last`` forward-fills each interval,
    so the cost is a sort however many rows share a key. Rows are bucketed into time slices, with
    each interval replicated to every slice it overlaps. If timestamps are unique within a key, the
    slice length bounds the sort size per task regardless of table size. The result is partitioned
    by ``on`` and ``time_slice``, so choosing among a point's rows needs no further shuffle.
    """
    sliced_points = points.withColumns(
        {"time_slice": _time_slice_index(at, slice_days), "_at": col(at)}
    )
    sliced_intervals = _explode_time_slices(intervals, on, slice_days).withColumn(
        "_at", col("match.valid_from")
    )
    is_point = isnull("match")
    lane = col("match")[per]
    latest_interval = col("_latest")
    running_window = (
        Window.partitionBy(*on, "time_slice", "_lane")
        .orderBy("_at", is_point)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_points.unionByName(sliced_intervals, allowMissingColumns=True)
        .withColumn(
            "_lanes", collect_set(lane).over(Window.partitionBy(*on, "time_slice"))
        )
        .withColumn(
            "_lane", explode_outer(when(is_point, col("_lanes")).otherwise(array(lane)))
        )
        .withColumn("_latest", last("match", ignorenulls=True).over(running_window))
        .filter(is_point)
        .withColumn(
            "match", when(latest_interval["valid_until"] > col(at), latest_interval)
        )
        .select(*points.columns, "time_slice", "match")
    )


def join_intervals_by_slot(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    lanes: int,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """Join like ``join_latest_intervals``, where ``lane`` is a slot index in ``range(lanes)``.

    Returns one row per point, with at most one interval per slot in the ``matches`` array.
    Each slot is forward-filled in its own column using a single sort, so keep ``lanes`` small.
    """
    sliced_points = points.withColumn("time_slice", _time_slice_index(at, slice_days))
    partition_cols = [*on, "time_slice"]
    interval = col("match")
    # Sort by a hash first, because names often share a prefix. Its upper 32 bits exclude the first
    # key column, so that similar rows stay together and compress well.
    upper_hash_bits = shiftleft(xxhash64(*partition_cols[1:]), 32)
    running_window = (
        Window.partitionBy("_hash", *partition_cols)
        .orderBy("_at", "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_by_slot = {
        f"_latest_{slot}": last(when(interval["lane"] == slot, interval), True).over(
            running_window
        )
        for slot in range(lanes)
    }
    sort_cols = {
        "_hash": upper_hash_bits.bitwiseOR(
            shiftrightunsigned(xxhash64(partition_cols[0]), 32)
        ),
        "_at": coalesce(at, interval["valid_from"]),
        "_asks": interval.isNull(),
    }
    matches = F.filter(
        array(*latest_by_slot), lambda match: match["valid_until"] > col(at)
    )
    return (
        sliced_points.unionByName(
            _explode_time_slices(intervals, on, slice_days), allowMissingColumns=True
        )
        .repartition(*partition_cols)
        .withColumns(sort_cols)
        .withColumns(latest_by_slot)
        .filter("_asks")
        .select(*points.columns, matches.alias("matches"))
    )


def _explode_time_slices(
    intervals: DataFrame, on: Sequence[str], slice_days: int
) -> DataFrame:
    """Explode each interval into one row per ``time_slice`` it overlaps, as a ``match`` struct."""
    first_slice, last_slice = (
        _time_slice_index(time_col, slice_days)
        for time_col in ("valid_from", "valid_until")
    )
    return intervals.select(
        *on,
        explode(sequence(first_slice, last_slice)).alias("time_slice"),
        struct(*intervals.drop(*on).columns).alias("match"),
    )


def _time_slice_index(time_col: str, slice_days: int) -> Column:
    return floor(unix_date(col(time_col).cast("date")) / slice_days)
