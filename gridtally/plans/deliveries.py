"""Load records delivered as typed tables in a data directory, rather than as logs or messages."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from gridtally.model import tables, wire
from gridtally.model.tables import TableSpec
from gridtally.operators.conform import conform
from gridtally.operators.dedup import deduplicate_records
from gridtally.operators.matching import PENDING
from gridtally.sources.tables import read_input
from gridtally.store.table import Table

# Input table name for each target table.
INPUT_NAME_BY_TABLE = {
    tables.EVENTS: "batch_events",
    tables.SUBMISSIONS: "submissions",
    tables.JOBS: "job_records",
    tables.SUMMARIES: "summary_records",
    tables.NORMALISED_SUMMARIES: "summary_records",
    tables.SYNC_COUNTS: "summary_records",
    tables.CLOUD_RECORDS: "vm_records",
    tables.STORAGE_RECORDS: "storage_records",
    tables.STORAGE_ATTRIBUTES: "storage_records",
}

# The record_kind value that routes summary records to each target table.
SUMMARY_KINDS = {
    tables.SUMMARIES: wire.SUMMARY.name,
    tables.NORMALISED_SUMMARIES: wire.NORMALISED.name,
    tables.SYNC_COUNTS: wire.SYNC.name,
}


def offered_records(spark: SparkSession, data_dir: str, layout: TableSpec) -> DataFrame:
    """Read and conform a table's input records from ``data_dir``, without deduplicating them."""
    records = read_input(spark, data_dir, INPUT_NAME_BY_TABLE[layout])
    if layout in SUMMARY_KINDS:
        records = records.filter(col("record_kind") == SUMMARY_KINDS[layout])
    if layout is tables.EVENTS:
        records = records.withColumn("status", lit(PENDING))
    return conform(records, layout)


def merged_records(spark: SparkSession, data_dir: str, layout: TableSpec) -> DataFrame:
    """Return the deduplicated records that loading ``data_dir`` would store, without writing."""
    return deduplicate_records(offered_records(spark, data_dir, layout), layout)


def load_delivery(
    table: Table,
    data_dir: str,
    batches: int = 1,
    store: Callable[[DataFrame], object] | None = None,
) -> None:
    """Load records from ``data_dir`` into a table, in arrival order.

    A large backlog is best split into several ``batches``, which commit independently.
    ``store`` overrides the table's default write method (insert or merge) for each batch.
    """
    store = store or (table.insert_new if table.layout.first_wins else table.merge)
    for batch in split_into_batches(
        offered_records(table.spark, data_dir, table.layout), batches
    ):
        store(batch)


def split_into_batches(
    df: DataFrame, batches: int, order_by: str = "arrival_seq"
) -> list[DataFrame]:
    """Split rows into consecutive batches of roughly equal size, using ``order_by`` quantiles."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        df.agg(percentile_approx(order_by, quantiles, accuracy=100)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [df] * batches
    sort_key = col(order_by)
    inner_ranges = [
        (sort_key > low) & (sort_key <= high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            sort_key <= boundaries[0],
            *inner_ranges,
            sort_key > boundaries[-1],
        )
    ]
