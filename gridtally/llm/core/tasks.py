"""Helpers for running NumPy code on Spark rows with bounded chunk and broadcast sizes."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.core.ragged import slices_by_size

MEGABYTE = 1024 * 1024
MODEL_LIMIT_BYTES = 512 * MEGABYTE
_ROW_OVERHEAD_BYTES = 64

BatchFunction = Callable[..., Sequence]


def with_arrow_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema_ddl: str,
    *inputs: Column | str,
    piece_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` by running ``batch_fn`` as an Arrow UDF.

    ``batch_fn`` takes one Arrow array per input and returns one array or list per output field.
    Each call receives whole rows, totalling about ``piece_bytes`` of the first input. Other
    columns never leave the JVM, and Spark prunes those that are not needed.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch.flatten(), piece_bytes):
                yield to_record_batch(batch_fn(*chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not rerun it in each filter on its result.
    batch_udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    new_columns = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, batch_udf(struct(*inputs)))
        .withColumns(new_columns)
        .drop(result_col)
    )


def apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to ``(doc_id, text)``, preserving all other columns.

    The transform may filter rows and modify the text. The other columns are packed into a
    temporary struct, so columns added by the transform cannot overwrite them.
    """
    passthrough_col = temp_column_name()
    result = transform(
        docs.select(
            "doc_id", "text", struct("*").dropFields("text").alias(passthrough_col)
        )
    )
    columns = (
        col(name) if name == "text" else col(passthrough_col)[name].alias(name)
        for name in docs.columns
    )
    return result.select(*columns)


def pieces(columns: Sequence[pa.Array], piece_bytes: int) -> Iterator[list[pa.Array]]:
    """Split the columns into chunks that each hold about ``piece_bytes`` of the first column.

    The first column must contain strings, binary values or numeric lists.
    """
    first_column = columns[0]
    if pa.types.is_list(first_column.type):
        row_bytes = pc.multiply(first_column.value_lengths(), 8)
    else:
        row_bytes = pc.binary_length(first_column)
    for row_slice in slices_by_size(
        row_bytes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, piece_bytes
    ):
        yield [column[row_slice] for column in columns]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each Python worker deserialises it once."""
    packed = cloudpickle.dumps(model)
    if len(packed) > MODEL_LIMIT_BYTES:
        raise ValueError(f"A model of {len(packed)} bytes is too large to broadcast.")
    return spark.sparkContext.broadcast(_PickleWrapper(packed))


def sanitise_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings and repair invalid UTF-8."""
    return make_valid_utf8(coalesce(name, lit("")))


def document_key() -> Column:
    """Return a non-null join and sort key for documents, even if ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"work_{uuid4().hex}"


class _PickleWrapper:
    """Wraps a cloudpickle payload for a broadcast, which uses plain pickle.

    This allows broadcasting classes that executors cannot import.
    """

    def __init__(self, packed: bytes) -> None:
        self._packed = packed

    def __reduce__(self):
        return pickle.loads, (self._packed,)
