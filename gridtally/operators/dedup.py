"""Key-based deduplication, used by every merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, struct, when

from gridtally.functions.times import to_epoch
from gridtally.model.columns import TIMESTAMP
from gridtally.model.tables import TableSpec


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the first row when sorted by ``order_by``.

    Spark also applies the ``row_number`` limit before the shuffle, so even a heavily skewed key
    shuffles just one row per input partition. Timestamp columns come first in the sort, because
    they resolve comparisons immediately, which low-cardinality columns such as site rarely do.
    """
    dtypes = dict(df.dtypes)
    partition_cols = sorted(key_cols, key=lambda name: dtypes[name] != TIMESTAMP)
    rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_received(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate by the table key, keeping the row that arrived first."""
    return first_per_key(df, spec.key, *_get_arrival_columns(df, spec))


def last_received(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate by the table key, keeping the row that arrived last."""
    return first_per_key(df, spec.key, *map(desc, _get_arrival_columns(df, spec)))


def deduplicate_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate ``df`` using the table's first-write-wins or last-write-wins policy."""
    return first_received(df, spec) if spec.first_wins else last_received(df, spec)


def flag_replacements(
    current: DataFrame, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    """Deduplicate ``incoming`` and flag whether each row ``replaces`` the current row for its key.

    The flag is null for new keys. Conflicts within one origin are resolved by arrival order, so
    merges are idempotent and batches can be replayed or reordered. Across origins, a
    first-write-wins table keeps the current row, while a last-write-wins table replaces it unless
    the incoming ``update_time`` is older.
    """
    row_version = struct(
        expr(spec.origin).alias("origin"),
        struct(*spec.arrival).alias("arrival"),
        to_epoch(col("update_time")).alias("second"),
    )
    new, old = col("_new"), col("_old")
    same_origin = new["origin"] == old["origin"]
    if spec.first_wins:
        should_replace = same_origin & (new["arrival"] < old["arrival"])
    else:
        is_older = (new["second"] < old["second"]).eqNullSafe(True)
        should_replace = when(same_origin, new["arrival"] > old["arrival"]).otherwise(
            ~is_older
        )
    return (
        deduplicate_records(incoming, spec)
        .withColumn("_new", row_version)
        .join(
            current.select(*spec.key, row_version.alias("_old")), list(spec.key), "left"
        )
        .withColumn("replaces", when(old.isNotNull(), should_replace))
        .drop("_new", "_old")
    )


def select_new_records(
    current: DataFrame, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the first ``incoming`` row for each key that is not already in ``current``.

    If the table has no arrival columns, the keys in ``incoming`` must already be unique.
    """
    deduplicated = first_received(incoming, spec) if spec.arrival else incoming
    return deduplicated.join(current, list(spec.key), "left_anti")


def _get_arrival_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the arrival columns present in ``df``. Typed inputs have no file or record number."""
    return [name for name in spec.arrival if name in df.columns]
