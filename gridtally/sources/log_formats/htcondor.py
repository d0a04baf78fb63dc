"""Parse HTCondor history: pipe-delimited fields with an optional trailing duration multiplier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, split, when

from gridtally.functions.numbers import integer, number, truncate_to_long
from gridtally.functions.text import null_if_token, strip
from gridtally.model.columns import INT
from gridtally.sources.log_formats import base
from gridtally.sources.log_formats.base import LogFormat, token

# Field positions.
_JOB = 0
_USER = 1
_WALL = 2
_USER_CPU = 3
_SYSTEM_CPU = 4
_START = 5
_END = 6
_MEMORY = 7
_VIRTUAL_MEMORY = 8
_CORES = 9
_MULTIPLIER = 10


def _parse(lines: DataFrame) -> DataFrame:
    multiplier = when(token(_MULTIPLIER) != "", number(token(_MULTIPLIER))).otherwise(
        1.0
    )
    cpu_seconds = _parse_seconds(_USER_CPU) + _parse_seconds(_SYSTEM_CPU)
    events = (
        lines.withColumn("tokens", split(strip("line_text"), r"\|"))
        .withColumns(
            {
                "job_name": null_if_token(token(_JOB)),
                "local_user_id": null_if_token(token(_USER)),
                "wall_duration": truncate_to_long(_parse_seconds(_WALL) * multiplier),
                "cpu_duration": truncate_to_long(cpu_seconds * multiplier),
                "started": integer(token(_START)),
                "ended": integer(token(_END)),
                "memory_real": integer(token(_MEMORY)),
                "memory_virtual": integer(token(_VIRTUAL_MEMORY)),
                "processors": integer(token(_CORES), INT),
                "node_count": lit(0),
            }
        )
        .transform(base.with_times)
    )
    return base.judge(
        events,
        base.check_required_columns(
            (*base.REQUIRED_JOB_COLUMNS, *base.MEMORY_COLUMNS, "processors")
        ),
    )


def _parse_seconds(position: int) -> Column:
    return integer(token(position)).cast("double")


HTCONDOR = LogFormat("htcondor", _parse, marker="|")
