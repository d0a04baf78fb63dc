"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

from gridtally.store.files import ManagedFolder

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16

# Parquet options for records that are stored permanently or written more than once.
COMPRESSION_OPTIONS = {"compression": "zstd"}

Stage = Callable[..., DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridtally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """Return an unused path under the checkpoint directory."""
    return ManagedFolder(spark, get_checkpoint_dir(spark), label).path


def materialise(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield ``stage(df, options)``, which writes a DataFrame to Parquet and reads it back.

    Unlike a checkpoint, a staged table lets each reader prune columns and skip row groups.
    Staged tables are deleted when the context exits.
    """
    staging_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "staging")
    table_ids = count()

    def stage(df: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
        path = f"{staging_dir.path}/{next(table_ids)}"
        df.write.options(**options or {}).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        staging_dir.remove()


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialise a flat DataFrame and add a broadcast hint if it fits within ``limit_bytes``.

    Spark cannot estimate the size of a derived table, and would shuffle the large side of a
    join before finding out. A DataFrame over the limit falls back to a regular shuffle join.
    """
    materialised_df = materialise(df)
    size_bytes = (
        materialised_df.select(F.sum(estimate_row_bytes(materialised_df))).first()[0]
        or 0
    )
    return broadcast(materialised_df) if size_bytes <= limit_bytes else materialised_df


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of a flat DataFrame, in bytes."""
    text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    return octet_length(text) + _BYTES_PER_VALUE * len(df.columns)
