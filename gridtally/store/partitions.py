"""Table partitioning. A row's partition depends only on its key, so it never changes."""

from collections.abc import Collection, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, raise_error

from gridtally.model.columns import INT, TIMESTAMP, to_ddl, empty_dataframe
from gridtally.model.tables import TableSpec
from gridtally.store import files

MAX_PARTS = 1000

# A partition is fragmented above this many files, plus one per ``_SMALL_FILE_BYTES`` of data.
_SPARE_FILES = 16
_SMALL_FILE_BYTES = 4 * 1024 * 1024


class Month(NamedTuple):
    year: int
    month: int


# The months an operation applies to; None means the whole table.
Months = Collection[Month] | None

# A partition, identified by the values of the leading partition columns.
Part = tuple[int, ...]

# Dates come from senders, who must not be able to create arbitrary partitions. Invalid months and
# those outside these years share an overflow partition, with the actual month stored in each row.
FIRST_YEAR, LAST_YEAR = 2000, 2049
OTHER_MONTHS = Month(0, 0)
_ACTUAL_MONTH_COLUMNS = ("real_year", "real_month")


def with_adjacent_months(months: Collection[Month]) -> set[Month]:
    """Return the partitions for these months and for the month before and after each."""
    indices = {
        year * 12 + month - 1 + offset
        for year, month in months
        for offset in (-1, 0, 1)
    }
    if OTHER_MONTHS in months:
        indices |= {FIRST_YEAR * 12, LAST_YEAR * 12 + 11}
    candidates = (Month(index // 12, index % 12 + 1) for index in indices)
    return {
        month if FIRST_YEAR <= month.year <= LAST_YEAR else OTHER_MONTHS
        for month in candidates
    }


class Partitioning:
    """A table's partition scheme: year and month if monthly, then ``part`` if ``split_by`` is set.

    Timestamp columns are bucketed into day ranges, since corrections tend to affect nearby days.
    All other columns are bucketed by hash.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, parts: int
    ) -> None:
        self._spark = spark
        self._layout = spec
        self._path = path
        self._parts = parts
        self.columns = (*spec.partition_columns, *(["part"] if spec.split_by else []))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so each partition gets a few evenly sized files, splitting large partitions."""
        temp_cols = {
            f"_{name}": F.expr(expr) for name, expr in zip(self.columns, self._values)
        }
        return (
            self._dated(df)
            .withColumns(temp_cols)
            .hint("rebalance", *temp_cols)
            .drop(*temp_cols)
        )

    def is_fragmented(self, part: Part) -> bool:
        file_count, total_bytes = files.get_file_count_and_size(
            self._spark, self.folder(part)
        )
        return file_count > _SPARE_FILES + total_bytes // _SMALL_FILE_BYTES

    def filed(self, df: DataFrame) -> DataFrame:
        """Add the partition and actual-month columns needed for writing."""
        actual_month_cols = dict(
            zip(_ACTUAL_MONTH_COLUMNS, self._layout.partition_columns)
        )
        exprs = {**actual_month_cols, **dict(zip(self.columns, self._values))}
        return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

    def scan(self, parts: Collection[Part] | None) -> DataFrame:
        """Read the given months or partitions. Spark lists only those months' directories."""
        columns = self._layout.columns
        month_cols = self._layout.partition_columns
        months = {()} if parts is None else {part[: len(month_cols)] for part in parts}
        paths = files.filter_existing_paths(
            self._spark, [self.folder(month) for month in sorted(months)]
        )
        if not paths:
            return empty_dataframe(self._spark, columns)
        actual_month_cols = dict(zip(month_cols, _ACTUAL_MONTH_COLUMNS))
        schema = {
            **columns,
            **dict.fromkeys([*actual_month_cols.values(), *self.columns], INT),
        }
        df = (
            self._spark.read.schema(to_ddl(schema))
            .option("basePath", self._path)
            .parquet(*paths)
        )
        if any(len(part) > len(month_cols) for part in parts or ()):
            df = df.filter(_build_partition_filter(self.columns, parts))
        includes_overflow = month_cols and (parts is None or OTHER_MONTHS in months)
        if not includes_overflow or not files.exists(
            self._spark, self.folder(OTHER_MONTHS)
        ):
            return df.selectExpr(*columns)
        # Read overflow rows in a separate branch so month filters still prune the other partitions.
        is_overflow = col(month_cols[0]) == OTHER_MONTHS.year
        overflow_df = df.filter(is_overflow).selectExpr(
            *(actual_month_cols.get(name, name) for name in columns)
        )
        return df.filter(~is_overflow).selectExpr(*columns).union(overflow_df)

    def folder(self, part: Part) -> str:
        return "/".join(
            [
                self._path,
                *(f"{name}={value}" for name, value in zip(self.columns, part)),
            ]
        )

    def months_of(self, df: DataFrame) -> Months:
        if not self._layout.monthly:
            return None
        return {
            Month(*row)
            for row in self._places(df, self._values[:2]).distinct().collect()
        }

    def parts_of(self, df: DataFrame) -> set[Part]:
        """Collect the distinct partitions, bounded by supported months times parts per month."""
        return set(
            map(tuple, self._places(self._dated(df), self._values).distinct().collect())
        )

    def parts_and_totals(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[set[Part], list]:
        """Compute ``parts_of`` and the given global aggregates in a single pass."""
        partition_key = array(*map(F.expr, self._values)).cast(f"array<{INT}>")
        parts, *totals = (
            self._dated(df).agg(collect_set(partition_key), *aggregates).first()
        )
        return set(map(tuple, parts)), totals

    def is_in(self, parts: Collection[Part]) -> Column:
        return _build_partition_filter(self._values, parts) if parts else lit(False)

    def _dated(self, df: DataFrame) -> DataFrame:
        """Add a check that fails the job if a row's year or month is null.

        Do not follow this with a filter or join. Predicate pushdown would move the check too,
        applying it to rows that an earlier join removes.
        """
        spec = self._layout
        null_month_error = raise_error(f"A row for {spec.name} belongs to no month.")
        checked_cols = {
            name: coalesce(name, null_month_error) for name in spec.partition_columns
        }
        return df.withColumns(checked_cols)

    def _places(self, df: DataFrame, exprs: Sequence[str]) -> DataFrame:
        return df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in zip(self.columns, exprs))
        )

    @cached_property
    def _values(self) -> list[str]:
        """SQL expressions that compute a row's partition values."""
        exprs, split_by = [], self._layout.split_by
        if monthly := self._layout.monthly:
            in_range = f"{monthly.year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
            in_range += f" AND {monthly.month} BETWEEN 1 AND 12"
            exprs = [f"IF({in_range}, {name}, 0)" for name in monthly.columns]
        if split_by and self._layout.fields[split_by] == TIMESTAMP:
            exprs.append(f"int((day({split_by}) - 1) * {self._parts} DIV 31)")
        elif split_by:
            exprs.append(f"int(pmod(xxhash64({split_by}), {self._parts}))")
        return exprs


def _build_partition_filter(exprs: Sequence[str], parts: Collection[Part]) -> Column:
    """Build a filter that encodes each partition as one integer, so Spark can use a set lookup."""
    id_expr = reduce(lambda acc, expr: f"({acc}) * {MAX_PARTS} + {expr}", exprs, "0L")
    part_ids = (
        reduce(lambda acc, value: acc * MAX_PARTS + value, part, 0) for part in parts
    )
    return F.expr(f"{id_expr} IN ({', '.join(map(str, part_ids))})")
