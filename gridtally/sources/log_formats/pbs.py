"""Parse PBS and Torque accounting logs: ``date;status;job;key=value key=value ...``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    isnull,
    left,
    length,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from gridtally.functions.numbers import integer
from gridtally.functions.resources import count_nodes_and_cores
from gridtally.functions.text import null_if_token
from gridtally.functions.times import parse_duration_seconds
from gridtally.sources.log_formats import base
from gridtally.sources.log_formats.base import LogFormat, token

_JOB_END_RECORD_TYPE = "E"

# Maps each raw string column to the log key it is extracted from.
_LOG_KEY_BY_COLUMN = {
    "user_text": "user",
    "group_text": "group",
    "start_text": "start",
    "end_text": "end",
    "hosts_text": "exec_host",
    "wall_text": "resources_used.walltime",
    "cpu_text": "resources_used.cput",
    "memory_text": "resources_used.mem",
    "virtual_text": "resources_used.vmem",
}


def _parse(lines: DataFrame) -> DataFrame:
    mpi_enabled = base.parser_flag("mpi")
    allocation = count_nodes_and_cores(col("hosts_text"))
    events = (
        lines.withColumn("tokens", split("line_text", ";"))
        .withColumn(
            "pairs", concat(lit(" "), regexp_replace(token(3), r"[\t-\r]", " "))
        )
        .withColumns(
            {name: _last_value(key) for name, key in _LOG_KEY_BY_COLUMN.items()}
        )
        .withColumns(
            {
                "job_name": null_if_token(token(2)),
                "local_user_id": null_if_token(col("user_text")),
                "local_user_group": null_if_token(col("group_text")),
                "started": integer("start_text"),
                "ended": integer("end_text"),
                "wall_duration": parse_duration_seconds(col("wall_text")),
                "cpu_duration": parse_duration_seconds(col("cpu_text")),
                "memory_real": _strip_size_unit("memory_text"),
                "memory_virtual": _strip_size_unit("virtual_text"),
                **{
                    name: when(mpi_enabled, count).otherwise(0)
                    for name, count in allocation.items()
                },
            }
        )
        .transform(base.with_times)
    )
    has_four_fields = size("tokens") == 4
    failures = {
        "not four pieces": ~has_four_fields,
        "a pair has no '='": col("pairs").rlike(r" [^ =]++(?!=)"),
        "no user or group": isnull("user_text") | isnull("group_text"),
        **base.check_required_columns(
            (*base.REQUIRED_JOB_COLUMNS, *base.MEMORY_COLUMNS, *base.ALLOCATION_COLUMNS)
        ),
        **base.check_negative_duration(),
        **base.check_time_order(),
    }
    return base.judge(
        events, failures, ignore=has_four_fields & (token(1) != _JOB_END_RECORD_TYPE)
    )


def _last_value(key: str) -> Column:
    key_prefix = f" {key}="
    value = substring_index(substring_index("pairs", key_prefix, -1), " ", 1)
    return when(contains("pairs", lit(key_prefix)), value)


def _strip_size_unit(column: str) -> Column:
    """Parse the numeric part of a size such as ``2031040kb``."""
    return integer(left(column, length(column) - 2))


PBS = LogFormat("pbs", _parse, marker=f";{_JOB_END_RECORD_TYPE};")
