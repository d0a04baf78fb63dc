"""Compute daily core occupancy per site.

Each job produces two load deltas, regardless of its duration. Deltas are aggregated per second,
then cumulatively summed within each day and across days. Window partitions therefore hold at most
one row per second of a day or per calendar day, even if all jobs are skewed to one site.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
)

from gridtally.functions.times import from_epoch, to_epoch

_DAY_SECONDS = 86_400


def core_occupancy(jobs: DataFrame) -> DataFrame:
    """Return the job count, core seconds and first peak per site and UTC day with a running job.

    A job occupies its processors (at least one core) over ``[start_time, end_time)``, with both
    bounds truncated to whole seconds. ``jobs`` must be deduplicated.
    """
    site_window = Window.partitionBy("site").orderBy("day")
    running_totals = {
        f"{name}_after": F.sum(name).over(site_window) for name in ("cores", "jobs")
    }
    last_active_day = expr("IF(jobs_after > 0, next_day - 1, day)")
    daily_load = (
        _aggregate_daily_deltas(_compute_load_deltas(jobs))
        .withColumns({**running_totals, "next_day": lead("day").over(site_window)})
        .withColumn("usage_day", explode(sequence("day", last_active_day)))
    )

    def build_metric_sql(name: str, delta_column: str, factor: int = 1) -> str:
        """Build SQL for midnight load plus the day's delta, forward-filling days without deltas."""
        adjusted_sql = f"({name}_after - {name}) * {factor} + {delta_column}"
        return f"IF(usage_day = day, {adjusted_sql}, {name}_after * {factor})"

    peak_epoch = expr(
        f"usage_day * {_DAY_SECONDS} - IF(usage_day = day, peak.earliness, 0)"
    )
    return daily_load.select(
        "site",
        date_from_unix_date(col("usage_day").cast("int")).alias("usage_date"),
        expr(build_metric_sql("jobs", "joining_jobs")).alias("running_jobs"),
        expr(build_metric_sql("cores", "core_seconds", _DAY_SECONDS)).alias(
            "core_seconds"
        ),
        expr(build_metric_sql("cores", "peak.level")).alias("peak_cores"),
        from_epoch(peak_epoch).alias("peak_time"),
    ).filter("running_jobs > 0")


def _compute_load_deltas(jobs: DataFrame) -> DataFrame:
    """Compute core deltas, job deltas and job start counts per site, day and second."""
    intervals = jobs.select(
        "site",
        to_epoch(col("start_time")).alias("started"),
        to_epoch(col("end_time")).alias("ended"),
        greatest("processors", lit(1)).cast("long").alias("cores"),
    )
    boundaries = intervals.filter("ended > started").selectExpr(
        "site", "cores", "stack(2, started, 1, ended, -1) AS (time, sign)"
    )
    second_of_day = pmod("time", lit(_DAY_SECONDS))
    epoch_day = ((col("time") - second_of_day) / _DAY_SECONDS).cast("long")
    return boundaries.groupBy(
        "site", epoch_day.alias("day"), second_of_day.alias("second")
    ).agg(
        expr("sum(sign * cores) AS cores"),
        expr("sum(sign) AS jobs"),
        expr("count_if(sign > 0) AS starts"),
    )


def _aggregate_daily_deltas(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas per site and day, relative to the load at the end of the previous day."""
    cumulative_cores = F.sum("cores").over(
        Window.partitionBy("site", "day").orderBy("second")
    )
    midnight_baseline = (
        "IF(min(second) > 0, struct(0L AS level, 0L AS earliness), NULL)"
    )
    return (
        deltas.withColumn("level", cumulative_cores)
        .groupBy("site", "day")
        .agg(
            expr("sum(cores) AS cores"),
            expr("sum(jobs) AS jobs"),
            expr("sum(IF(second = 0, jobs, starts)) AS joining_jobs"),
            expr(f"sum(cores * ({_DAY_SECONDS} - second)) AS core_seconds"),
            expr(
                f"greatest(max(struct(level, -second AS earliness)), {midnight_baseline}) AS peak"
            ),
        )
    )
