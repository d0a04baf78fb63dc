"""Filter records for reading or publishing."""

import operator
from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, when

from gridtally.functions.text import has_value
from gridtally.functions.times import timestamp_literal, month_start
from gridtally.model import tables, wire

_COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_RELATIONS = {
    **_COMPARISONS,
    "in": lambda column, values: column.isin(values),
    "not in": lambda column, values: ~column.isin(values),
}

# Strict timestamp comparisons become inclusive at month granularity.
_MONTH_COMPARISONS = {**_COMPARISONS, "<": operator.le, ">": operator.ge}

_CASE_INSENSITIVE_COLUMNS = ("vo",)


class Condition(NamedTuple):
    """A predicate on one column, such as ``Condition("queue", "not in", ["express"])``."""

    column: str
    relation: str
    value: Any


def filter_records(
    records: DataFrame, conditions: Iterable[Condition] = ()
) -> DataFrame:
    """Return the records that match all conditions. VO names are compared case-insensitively.

    A bound on the timestamp that a table is partitioned by also adds a partition filter, so
    months outside the range are pruned.
    """
    for column, relation, value in conditions:
        if relation not in _RELATIONS:
            raise ValueError(
                f"Unknown relation {relation!r}; known are {list(_RELATIONS)}."
            )
        normalise = lower if column in _CASE_INSENSITIVE_COLUMNS else lit
        if relation in _COMPARISONS:
            operand = normalise(_literal(value))
        else:
            operand = [normalise(_literal(item)) for item in value]
        records = records.filter(_RELATIONS[relation](normalise(col(column)), operand))
        if isinstance(value, date):
            records = _prune_month_partitions(records, column, relation, value)
    return records


def select_publishable(
    records: DataFrame,
    include_vos: Collection[str] | None = None,
    exclude_vos: Collection[str] | None = None,
    local_jobs: bool = False,
) -> DataFrame:
    """Return the jobs or summaries a site may publish. ``include_vos`` overrides ``exclude_vos``."""
    conditions = [] if local_jobs else [Condition("infrastructure_type", "=", "grid")]
    if include_vos is not None:
        conditions.append(Condition("vo", "in", include_vos))
    elif exclude_vos:
        conditions.append(Condition("vo", "not in", exclude_vos))
    return filter_records(records, conditions)


def select_gap(jobs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return jobs that ended in the inclusive date range. Midnight counts as the previous day."""
    upper_bound = last_day + timedelta(days=1)
    bounds = [
        Condition("end_time", ">", first_day),
        Condition("end_time", "<=", upper_bound),
    ]
    return filter_records(jobs, bounds)


def select_recent_summaries(summaries: DataFrame, as_of: datetime) -> DataFrame:
    """Return summaries from the previous month onwards, which may still change."""
    return filter_records(
        summaries, [Condition("earliest_end_time", ">=", previous_month_start(as_of))]
    )


def previous_month_start(as_of: datetime) -> datetime:
    return month_start(as_of, months_back=1)


def before_month(partitioning: tables.MonthlyPartitioning, day: date) -> Column:
    """Check whether a row's partition month is earlier than the month of ``day``."""
    return _compare_months(partitioning, operator.lt, day)


def withhold_users(records: DataFrame, even_if_missing: bool) -> DataFrame:
    """Replace users' certificate names by a marker. Local user ids stay."""
    should_redact = lit(True) if even_if_missing else has_value(col("global_user_name"))
    return records.withColumn("global_user_name", when(should_redact, wire.WITHHELD))


def _literal(value: Any) -> Column:
    return timestamp_literal(value) if isinstance(value, date) else lit(value)


def _prune_month_partitions(
    records: DataFrame, column: str, relation: str, bound: date
) -> DataFrame:
    partitioning = tables.BY_END_TIME
    if partitioning.of == column and partitioning.year in records.columns:
        return records.filter(
            _compare_months(partitioning, _MONTH_COMPARISONS[relation], bound)
        )
    return records


def _compare_months(
    partitioning: tables.MonthlyPartitioning, compare: Callable, day: date
) -> Column:
    return compare(
        col(partitioning.year) * 12 + col(partitioning.month), day.year * 12 + day.month
    )
