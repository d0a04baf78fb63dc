"""A keyed table in plain Parquet. Only partitions with updated or deleted rows are rewritten."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lower,
    month,
    xxhash64,
    year,
)

from gridtally.functions.times import timestamp_literal
from gridtally.model.columns import to_ddl, empty_dataframe, conform_to_schema
from gridtally.model.tables import TableSpec
from gridtally.operators.dedup import (
    deduplicate_records,
    flag_replacements,
    select_new_records,
)
from gridtally.session import run_concurrently
from gridtally.store import files
from gridtally.store.marks import ExportWatermarks
from gridtally.store.partitions import Month, Months, Part, Partitioning
from gridtally.store.scratch import (
    BROADCAST_LIMIT_BYTES,
    COMPRESSION_OPTIONS,
    estimate_row_bytes,
    staging,
)

# Entries in a rewrite's staging directory.
_ROWS = "rows"
_EMPTIED = "emptied"
_READY = "_READY"
_APPLIED = "_APPLIED"

# Broadcast limits: total bytes for full keys, then key count for the 8-byte hash fallback.
_MOST_KEY_BYTES = BROADCAST_LIMIT_BYTES
_MOST_HASHES = 2_000_000


class IncompleteWriteError(RuntimeError):
    """Raised when a rewrite of the table is in progress or was interrupted."""


class Table:
    """A stored table. It supports one writing job at a time, and all writes are idempotent.

    Partition overwrites are not atomic, so rows that exist nowhere else are first written to a
    staging directory. The next write uses the staged data to complete an interrupted overwrite.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, root: str, parts: int
    ) -> None:
        self.spark = spark
        self.layout = spec
        self.path = f"{root}/{spec.name}"
        self.exports = ExportWatermarks(spark, f"{root}/_marks/{spec.name}")
        self._partitioning = Partitioning(spark, spec, self.path, parts)
        self._staging_path = f"{root}/_staging/{spec.name}"

    def exists(self) -> bool:
        """Return whether any job has written to the table."""
        return files.exists(self.spark, self.path)

    def read(self, months: Months = None) -> DataFrame:
        """Read the table with its declared schema. The result is empty before the first write."""
        if self._unfinished():
            raise IncompleteWriteError(
                f"{self.path} is half written; let its job finish or rerun it."
            )
        return self._partitioning.scan(months)

    def read_for_update(self, months: Months = None) -> DataFrame:
        """Recover any interrupted write, then ``read``. For the job that writes this table."""
        self._recover()
        return self.read(months)

    def read_months_of(self, df: DataFrame) -> DataFrame:
        """Call ``read_for_update`` for the months covered by ``df``."""
        return self.read_for_update(self.months_of(df) if self.exists() else None)

    def merge(self, df: DataFrame, case_insensitive_cols: Sequence[str] = ()) -> Months:
        """Upsert ``df``, resolving duplicate keys by arrival order.

        Key columns in ``case_insensitive_cols`` are compared in lower case but stored unchanged.
        Returns the months covered by ``df``, or None if the table is new or not monthly.
        """
        lowercase_cols = {
            f"folded_{name}": lower(name) for name in case_insensitive_cols
        }
        key_cols = [
            *(name for name in self.layout.key if name not in case_insensitive_cols),
            *lowercase_cols,
        ]
        spec = replace(self.layout, key=tuple(key_cols))
        incoming_df = self._begin_write(df).withColumns(lowercase_cols)
        if not self.exists():
            self._append(deduplicate_records(incoming_df, spec))
            return None
        incoming_parts = self._partitioning.parts_of(incoming_df)
        existing_df = self._partitioning.scan(incoming_parts).withColumns(
            lowercase_cols
        )
        if lowercase_cols:
            existing_df = deduplicate_records(existing_df, spec)
        conflicts_df = flag_replacements(existing_df, incoming_df, spec).filter(
            "replaces IS NOT NULL"
        )
        with staging(self.spark) as stage:
            flagged_keys = stage(
                conflicts_df.select(*{*key_cols, *spec.partition_columns}, "replaces")
            )
            updated_keys = flagged_keys.filter("replaces")
            skipped_keys = flagged_keys.filter("NOT replaces")
            none_skipped = skipped_keys.isEmpty()

            def get_upserts(partition_filter: Column) -> DataFrame:
                deduped_df = deduplicate_records(
                    incoming_df.filter(partition_filter), spec
                )
                return (
                    deduped_df
                    if none_skipped
                    else deduped_df.join(skipped_keys, key_cols, "left_anti")
                )

            self._change(
                get_upserts, incoming_parts, updated_keys, key_cols, lowercase_cols
            )
        return (
            {Month(*part[:2]) for part in incoming_parts}
            if self.layout.monthly
            else None
        )

    def insert_new(self, df: DataFrame) -> None:
        """Append the first row for each new key, leaving existing files untouched."""
        incoming_df = self._begin_write(df)
        parts = self._partitioning.parts_of(incoming_df) if self.exists() else ()
        self._append(
            select_new_records(self._partitioning.scan(parts), incoming_df, self.layout)
        )

    def put(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert ``df``, always overwriting rows with matching keys. Its keys must be unique.

        If given, ``replacing`` must include those keys, and existing rows matching it are deleted.
        """
        incoming_df = self._begin_write(df)
        key_cols = list(self.layout.key)
        if not self.exists():
            self._append(incoming_df)
            return
        deletes_df = incoming_df if replacing is None else self._begin_write(replacing)
        affected_parts = self._partitioning.parts_of(deletes_df)
        matched_df = self._partitioning.scan(affected_parts).join(
            deletes_df, key_cols, "left_semi"
        )
        with staging(self.spark) as stage:
            delete_keys = stage(
                matched_df.select(*{*key_cols, *self.layout.partition_columns})
            )
            self._change(
                incoming_df.where,
                affected_parts,
                delete_keys,
                key_cols,
                {},
                may_empty=replacing is not None,
            )

    def delete(self, df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``df``."""
        self.put(df.limit(0), replacing=df)

    def rebuild(self, df: DataFrame, months: Months = None) -> None:
        """Replace the contents of ``months`` with ``df``, which is derived from other tables."""
        rebalanced_df = self._partitioning.gathered(self._begin_write(df))
        if not self.exists():
            self._write(rebalanced_df, "append")
        elif months is None or months:
            months_are_parts = months and not self.layout.split_by
            stale_parts = (
                months
                if months_are_parts
                else self._partitioning.parts_of(self.read(months))
            )
            self._finish(self._stage(rebalanced_df, stale_parts))

    def clear(self, months: Collection[Month]) -> None:
        """Truncate the partitions for these months."""
        self._recover()
        self._clear(months)

    def months_of(self, df: DataFrame) -> Months:
        """Return the monthly partitions covered by ``df``."""
        return self._partitioning.months_of(self._with_month(df))

    def months_changed_after(
        self, cutoff: datetime, for_update: bool = False
    ) -> Months:
        """Return the months with an ``update_time`` after ``cutoff``, reading only that column."""
        df = self.read_for_update() if for_update else self.read()
        return self._partitioning.months_of(
            df.filter(col("update_time") > timestamp_literal(cutoff))
        )

    def _begin_write(self, df: DataFrame) -> DataFrame:
        missing_cols = [name for name in self.layout.key if name not in df.columns]
        if missing_cols:
            raise ValueError(
                f"Rows for {self.layout.name} lack the key columns {missing_cols}."
            )
        self._recover()
        return conform_to_schema(self._with_month(df), self.layout.columns)

    def _with_month(self, df: DataFrame) -> DataFrame:
        monthly = self.layout.monthly
        if not monthly or monthly.of not in df.columns:
            return df
        return df.withColumns(
            {monthly.year: year(monthly.of), monthly.month: month(monthly.of)}
        )

    def _after_exports(self, df: DataFrame) -> DataFrame:
        """Move ``update_time`` past the latest export watermark so exports do not miss new rows."""
        df = df.selectExpr(*self.layout.columns)
        if (watermark := self.exports.newest()) is None:
            return df
        min_update_time = timestamp_literal(watermark + timedelta.resolution)
        return df.withColumn("update_time", greatest("update_time", min_update_time))

    def _append(self, df: DataFrame) -> None:
        self._write(self._partitioning.gathered(self._after_exports(df)), "append")

    def _change(
        self,
        get_upserts: Callable[[Column], DataFrame],
        affected_parts: set[Part],
        delete_keys: DataFrame,
        key_cols: list[str],
        derived_cols: Mapping[str, Column],
        may_empty: bool = False,
    ) -> None:
        """Delete existing rows that match ``delete_keys`` on ``key_cols``, and insert the new rows.

        ``get_upserts`` returns the new rows that match a partition filter. ``derived_cols``
        defines the key columns that are computed rather than stored.
        """
        aggregates = count("*"), F.sum(estimate_row_bytes(delete_keys.select(key_cols)))
        rewrite_parts, (key_count, key_bytes) = self._partitioning.parts_and_totals(
            delete_keys, *aggregates
        )
        rewrite_filter = self._partitioning.is_in(rewrite_parts)
        append_tasks = (
            [partial(self._append, get_upserts(~rewrite_filter))]
            if affected_parts - rewrite_parts
            else []
        )
        if not rewrite_parts:
            run_concurrently(self.spark, append_tasks)
            return
        passthrough_df, candidates_df = self._sift(
            rewrite_parts, delete_keys, key_cols, derived_cols, key_count, key_bytes
        )
        retained_df = candidates_df.join(delete_keys, key_cols, "left_anti").selectExpr(
            *self.layout.columns
        )
        rebalanced_df = self._partitioning.gathered(
            retained_df.union(self._after_exports(get_upserts(rewrite_filter)))
        )
        output_df = passthrough_df.selectExpr(*self.layout.columns).union(rebalanced_df)
        self._finish(
            self._stage(output_df, rewrite_parts if may_empty else ()), *append_tasks
        )

    def _sift(
        self,
        parts: set[Part],
        delete_keys: DataFrame,
        key_cols: list[str],
        derived_cols: Mapping[str, Column],
        key_count: int,
        key_bytes: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows of ``parts`` into those that can be copied without a shuffle and the rest.

        If ``delete_keys`` can be broadcast, a single scan resolves every row. Otherwise the key
        hashes act as a prefilter: a row with no matching hash is safe to copy. Fragmented
        partitions are shuffled in full to compact their files, as are all partitions if even the
        hashes are too many to broadcast. ``key_count`` and ``key_bytes`` describe ``delete_keys``.
        """
        can_broadcast = key_count <= _MOST_HASHES
        copyable_parts = {
            part
            for part in parts
            if can_broadcast and not self._partitioning.is_fragmented(part)
        }
        copyable_df, shuffle_df = (
            self._partitioning.scan(subset).withColumns(derived_cols)
            for subset in (copyable_parts, parts - copyable_parts)
        )
        if not copyable_parts:
            return copyable_df, shuffle_df
        if key_bytes <= _MOST_KEY_BYTES:
            return (
                copyable_df.join(broadcast(delete_keys), key_cols, "left_anti"),
                shuffle_df,
            )
        key_hashes = broadcast(delete_keys.select(xxhash64(*key_cols).alias("_hash")))
        hash_matches = xxhash64(*key_cols) == col("_hash")
        candidates_df = copyable_df.join(key_hashes, hash_matches, "left_semi")
        return copyable_df.join(
            key_hashes, hash_matches, "left_anti"
        ), shuffle_df.union(candidates_df)

    def _stage(
        self, df: DataFrame, stale_parts: Collection[Part]
    ) -> files.ManagedFolder:
        """Stage an overwrite of the partitions in ``df``, marking other ``stale_parts`` to clear."""
        staging_dir = files.ManagedFolder(self.spark, self._staging_path, "rewrite")
        df.write.options(**COMPRESSION_OPTIONS).parquet(f"{staging_dir.path}/{_ROWS}")
        if stale_parts and self._partitioning.columns:
            for part in set(stale_parts) - self._partitioning.parts_of(
                self._staged(staging_dir.path)
            ):
                files.touch(
                    self.spark,
                    f"{staging_dir.path}/{_EMPTIED}/{'_'.join(map(str, part))}",
                )
        files.touch(self.spark, f"{staging_dir.path}/{_READY}")
        return staging_dir

    def _finish(
        self, staging_dir: files.ManagedFolder, *concurrent_tasks: Callable[[], None]
    ) -> None:
        run_concurrently(
            self.spark, [partial(self._apply, staging_dir.path), *concurrent_tasks]
        )
        staging_dir.remove(_READY)
        staging_dir.remove()

    def _recover(self) -> None:
        """Complete any overwrite left unfinished by an interrupted job."""
        for staging_dir in self._unfinished():
            self._apply(staging_dir)
            files.touch(self.spark, f"{staging_dir}/{_APPLIED}")

    def _apply(self, staging_dir: str) -> None:
        self._write(self._staged(staging_dir), "overwrite")
        if empty_markers := files.list_names(self.spark, f"{staging_dir}/{_EMPTIED}"):
            self._clear([tuple(map(int, name.split("_"))) for name in empty_markers])

    def _write(self, df: DataFrame, mode: str) -> None:
        """Write ``df``. Rebalance it first, or every task writes a file to every partition."""
        writer = files.create_isolated_writer(self._partitioning.filed(df)).options(
            **COMPRESSION_OPTIONS
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode=mode, partitionBy=list(self._partitioning.columns)
        )

    def _clear(self, parts: Collection[Part]) -> None:
        """Truncate partitions individually, since a dynamic overwrite skips those with no rows."""
        empty_df = empty_dataframe(self.spark, self.layout.fields)

        def truncate_partition(part: Part) -> None:
            # A partitioned write of an empty DataFrame produces no data files.
            writer = empty_df.write.partitionBy(empty_df.columns[0]).mode("overwrite")
            writer.option("partitionOverwriteMode", "static").parquet(
                self._partitioning.folder(part)
            )

        run_concurrently(
            self.spark, (partial(truncate_partition, part) for part in parts)
        )

    def _staged(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.layout.columns)).parquet(
            f"{staging_dir}/{_ROWS}"
        )

    def _unfinished(self) -> list[str]:
        names = files.list_names(self.spark, self._staging_path)
        staging_dirs = (f"{self._staging_path}/{name}" for name in names)
        return [
            staging_dir
            for staging_dir in staging_dirs
            if files.exists(self.spark, f"{staging_dir}/{_READY}")
            and not files.exists(self.spark, f"{staging_dir}/{_APPLIED}")
        ]
