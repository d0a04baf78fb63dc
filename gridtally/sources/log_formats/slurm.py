"""Parse SLURM accounting logs: pipe-delimited ``sacct`` fields with site-local timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, split

from gridtally.functions.numbers import integer
from gridtally.functions.resources import memory_kb
from gridtally.functions.text import null_if_token, strip
from gridtally.functions.times import (
    parse_duration_seconds,
    clock_seconds,
    parse_local_to_epoch,
)
from gridtally.model.columns import INT
from gridtally.sources.log_formats import base
from gridtally.sources.log_formats.base import LogFormat, token

# Terminal states, in which a job no longer uses resources.
_FINAL_STATES = (
    "CANCELLED",
    "COMPLETED",
    "FAILED",
    "NODE_FAIL",
    "PREEMPTED",
    "TIMEOUT",
)

# Field positions.
_JOB = 0
_USER = 2
_GROUP = 3
_START = 4
_END = 5
_ELAPSED = 6
_CPU = 7
_QUEUE = 8
_CORES = 9
_NODES = 10
_MEMORY = 12
_VIRTUAL_MEMORY = 13
_STATE = 14


def _parse(lines: DataFrame) -> DataFrame:
    time_zone = coalesce("parser_options.time_zone", lit("UTC"))
    events = (
        lines.withColumn("tokens", split(strip("line_text"), r"\|"))
        .withColumns(
            {
                "job_name": null_if_token(token(_JOB)),
                "local_user_id": null_if_token(token(_USER)),
                "local_user_group": null_if_token(token(_GROUP)),
                "queue": null_if_token(token(_QUEUE)),
                "started": parse_local_to_epoch(token(_START), time_zone),
                "ended": parse_local_to_epoch(token(_END), time_zone),
                "wall_duration": clock_seconds(token(_ELAPSED)),
                "cpu_duration": parse_duration_seconds(token(_CPU)),
                "processors": integer(token(_CORES), INT),
                "node_count": integer(token(_NODES), INT),
                "memory_real": memory_kb(token(_MEMORY)),
                "memory_virtual": memory_kb(token(_VIRTUAL_MEMORY)),
            }
        )
        .transform(base.with_times)
    )
    failures = {
        "too few fields": token(_STATE).isNull(),
        **base.check_required_columns(
            (*base.REQUIRED_JOB_COLUMNS, *base.ALLOCATION_COLUMNS)
        ),
        **{
            f"{name} is malformed": isnull(name) & (token(position) != "")
            for name, position in zip(base.MEMORY_COLUMNS, (_MEMORY, _VIRTUAL_MEMORY))
        },
        **base.check_negative_duration(),
        **base.check_time_order(),
    }
    return base.judge(events, failures, ignore=~token(_STATE).isin(*_FINAL_STATES))


SLURM = LogFormat("slurm", _parse, marker="|")
