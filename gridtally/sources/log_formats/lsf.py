"""Parse LSF accounting logs: numbers and quoted strings, with two variable-length host lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    transform,
    try_subtract,
    when,
)

from gridtally.functions.numbers import (
    NUMBER_PATTERN,
    integer,
    number,
    round_to_long,
    truncate_to_long,
)
from gridtally.functions.text import null_if_token
from gridtally.model.columns import INT
from gridtally.sources.log_formats import base
from gridtally.sources.log_formats.base import LogFormat, token

_JOB_END_RECORD_TYPE = "JOB_FINISH"

# Possessive quantifiers avoid backtracking and deep recursion on long quoted job scripts.
_TOKEN_PATTERN = rf'(?:"[^"]*+")++|{NUMBER_PATTERN}'

# Token positions when both host lists are empty. Each list follows its count.
_END = 2
_JOB = 3
_START = 10
_USER = 11
_QUEUE = 12
_ASKED_COUNT, _USED_COUNT = 22, 23
_HOST_FACTOR = 25
_USER_CPU = 28
_SYSTEM_CPU = 29
_MEMORY = 54
_SWAP = 55


def _parse(lines: DataFrame) -> DataFrame:
    is_job = col("is_job")
    asked_count = col("asked_hosts")
    used_count = col("used_hosts")
    pattern = lit(_TOKEN_PATTERN)
    mpi_enabled = base.parser_flag("mpi")

    def get_token_after_hosts(position: int) -> Column:
        return _unquote(token(asked_count + used_count + position))

    used_hostnames = transform(
        F.slice("tokens", asked_count + (_USED_COUNT + 2), used_count), _unquote
    )
    host_factor = when(
        base.parser_flag("scale_host_factor"),
        number(get_token_after_hosts(_HOST_FACTOR)),
    )
    events = (
        lines.withColumn(
            "is_job",
            _unquote(regexp_substr("line_text", pattern)) == _JOB_END_RECORD_TYPE,
        )
        .withColumn("tokens", when(is_job, regexp_extract_all("line_text", pattern, 0)))
        .withColumn("asked_hosts", _parse_host_count(_ASKED_COUNT))
        .withColumn("used_hosts", _parse_host_count(asked_count + _USED_COUNT))
        .withColumns(
            {
                "job_name": null_if_token(_unquote(token(_JOB))),
                "local_user_id": null_if_token(_unquote(token(_USER))),
                "queue": null_if_token(_unquote(token(_QUEUE))),
                "started": integer(_unquote(token(_START))),
                "ended": integer(_unquote(token(_END))),
                "factor": host_factor.otherwise(1.0),
                "cpu": number(get_token_after_hosts(_USER_CPU))
                + number(get_token_after_hosts(_SYSTEM_CPU)),
                "memory_real": integer(get_token_after_hosts(_MEMORY)),
                "memory_virtual": integer(get_token_after_hosts(_SWAP)),
                "processors": when(mpi_enabled, used_count).otherwise(0),
                "node_count": when(
                    mpi_enabled, F.size(array_distinct(used_hostnames))
                ).otherwise(0),
            }
        )
        .withColumns(
            {
                "wall_duration": truncate_to_long(
                    col("factor") * try_subtract("ended", "started")
                ),
                "cpu_duration": round_to_long(col("factor") * col("cpu")),
                **{name: _negative_to_zero(col(name)) for name in base.MEMORY_COLUMNS},
            }
        )
        .transform(base.with_times)
    )
    failures = {
        "a host list is missing or malformed": used_count.isNull(),
        **base.check_required_columns(
            (*base.REQUIRED_JOB_COLUMNS, *base.MEMORY_COLUMNS)
        ),
        **base.check_time_order(),
        **base.check_negative_duration(),
    }
    return base.judge(events, failures, ignore=~is_job)


def _unquote(text: Column) -> Column:
    """Strip a token's outer quotes and unescape doubled quotes."""
    return regexp_replace(text, r'\A"|"\z|"(")', "$1")


def _parse_host_count(position: int | Column) -> Column:
    """Parse a host count, returning null if out of range so derived positions cannot overflow."""
    count = integer(_unquote(token(position)), INT)
    return when(count.between(0, F.size("tokens")), count)


def _negative_to_zero(size: Column) -> Column:
    """Replace negative sizes, which LSF uses for missing measurements, with zero."""
    return when(size < 0, 0).otherwise(size)


LSF = LogFormat("lsf", _parse, marker=_JOB_END_RECORD_TYPE)
