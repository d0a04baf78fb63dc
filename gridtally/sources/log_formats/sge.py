"""Parse Grid Engine accounting logs: colon-delimited fields, with durations scaled per host."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, split, when

from gridtally.functions.numbers import integer, number, round_to_long, truncate_to_long
from gridtally.functions.text import null_if_token
from gridtally.model.columns import INT
from gridtally.sources.log_formats import base
from gridtally.sources.log_formats.base import LogFormat, token
from gridtally.store.scratch import broadcast_if_small

# Field positions.
_HOST = 1
_GROUP = 2
_USER = 3
_JOB = 5
_START = 9
_END = 10
_WALL = 13
_SLOTS = 34
_CPU = 36
_MEMORY_GB = 37
_VIRTUAL_MEMORY = 42

_KB_PER_GB = 1024 * 1024
_MULTIPLIER_NAMES = ("wallmult", "cputmult")


def build_sge_format(host_multipliers: DataFrame | None = None) -> LogFormat:
    """Build the Grid Engine format with an optional ``(site, host, cputmult, wallmult)`` lookup."""
    multipliers = (
        None if host_multipliers is None else broadcast_if_small(host_multipliers)
    )
    return LogFormat("sge", partial(_parse, multipliers=multipliers))


def apply_host_multipliers(
    events: DataFrame, multipliers: DataFrame | None
) -> DataFrame:
    """Round each duration, scale it by its ``host``'s multiplier (default 1), and truncate it."""
    if multipliers is None:
        enriched_events = events.withColumns(dict.fromkeys(_MULTIPLIER_NAMES, lit(1.0)))
    else:
        enriched_events = events.join(multipliers, ["site", "host"], "left")
    scaled_durations = {
        duration: truncate_to_long(F.round(duration) * coalesce(multiplier, lit(1.0)))
        for duration, multiplier in zip(
            ("wall_duration", "cpu_duration"), _MULTIPLIER_NAMES
        )
    }
    return enriched_events.withColumns(scaled_durations).drop(*_MULTIPLIER_NAMES)


def _parse(lines: DataFrame, multipliers: DataFrame | None) -> DataFrame:
    events = (
        lines.withColumn("tokens", split("line_text", ":"))
        .withColumns(
            {
                "host": null_if_token(token(_HOST)),
                "local_user_group": null_if_token(token(_GROUP)),
                "local_user_id": null_if_token(token(_USER)),
                "job_name": null_if_token(token(_JOB)),
                "started": _parse_epoch_seconds(_START),
                "ended": _parse_epoch_seconds(_END),
                "wall_duration": number(token(_WALL)),
                "cpu_duration": number(token(_CPU)),
                "memory_real": truncate_to_long(number(token(_MEMORY_GB)) * _KB_PER_GB),
                "memory_virtual": truncate_to_long(number(token(_VIRTUAL_MEMORY))),
                "processors": when(
                    base.parser_flag("mpi"), integer(token(_SLOTS), INT)
                ).otherwise(0),
                "node_count": lit(0),
            }
        )
        .transform(apply_host_multipliers, multipliers)
        .transform(base.with_times)
    )
    failures = {
        **base.check_required_columns(
            (*base.REQUIRED_JOB_COLUMNS, *base.MEMORY_COLUMNS, "processors")
        ),
        **base.check_negative_duration(),
        "never ended": col("ended") <= 0,
    }
    return base.judge(events, failures)


def _parse_epoch_seconds(position: int) -> Column:
    ticks_per_second = when(base.parser_flag("ms_timestamps"), 1000).otherwise(1)
    return round_to_long(number(token(position)) / ticks_per_second)
