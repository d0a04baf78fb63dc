"""The ``LogFormat`` definition and shared parsing and validation helpers."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnull, lit, when

from gridtally.functions.text import first_matching_label
from gridtally.functions.times import from_epoch
from gridtally.model import inputs
from gridtally.model.columns import Columns

PARSED = "parsed"
IGNORED = "ignored"
FAILED = "failed"


@dataclass(frozen=True)
class LogFormat:
    """A named log parser and its output schema.

    ``parse`` receives a DataFrame with ``line_text`` plus the caller's columns, such as ``site``
    and ``parser_options``. It must preserve all rows and columns, and add ``outcome``, ``reason``
    and the ``fields`` it supports, including all ``required`` ones. ``marker`` is a substring
    present in every parseable line, used to speed up format detection.
    In mixed logs, ``line_text`` is null for lines in other formats.
    """

    name: str
    parse: Callable[[DataFrame], DataFrame]
    fields: Columns = field(default_factory=lambda: inputs.EVENT_FIELDS)
    required: tuple[str, ...] = ("job_name", "start_time", "end_time")
    marker: str = ""


def judge(
    rows: DataFrame, failures: Mapping[str, Column], ignore: Column | None = None
) -> DataFrame:
    """Validate each row and add the ``outcome`` and ``reason`` columns.

    Unless ``ignore`` is true, a row fails if any condition in ``failures`` is true. The key of
    the first matching condition becomes its reason.
    """
    is_ignored = lit(False) if ignore is None else ignore.eqNullSafe(True)
    outcome = when(is_ignored, IGNORED).when(isnull("reason"), PARSED).otherwise(FAILED)
    reason = when(~is_ignored, first_matching_label(failures))
    return rows.withColumn("reason", reason).withColumn("outcome", outcome)


def token(position: int | Column) -> Column:
    """Return the element of ``tokens`` at a zero-based position, or null if out of bounds."""
    return get("tokens", position)


def parser_flag(name: str) -> Column:
    """Return a boolean flag from ``parser_options``, defaulting to false."""
    return expr(f"parser_options.{name} IS TRUE")


def with_times(rows: DataFrame) -> DataFrame:
    """Add ``start_time`` and ``end_time`` from the epoch seconds ``started`` and ``ended``."""
    return rows.withColumns(
        {"start_time": from_epoch(col("started")), "end_time": from_epoch(col("ended"))}
    )


def check_required_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Return failure conditions for columns left null by missing or malformed input."""
    return {f"{name} is missing or malformed": isnull(name) for name in columns}


def check_negative_duration() -> dict[str, Column]:
    return {"negative duration": expr("wall_duration < 0 OR cpu_duration < 0")}


def check_time_order() -> dict[str, Column]:
    return {"ends before it starts": expr("end_time < start_time")}


REQUIRED_JOB_COLUMNS = (
    "job_name",
    "start_time",
    "end_time",
    "wall_duration",
    "cpu_duration",
)
MEMORY_COLUMNS = ("memory_real", "memory_virtual")
ALLOCATION_COLUMNS = ("processors", "node_count")
