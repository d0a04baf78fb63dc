"""Read input Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.model import inputs
from gridtally.model.columns import Columns, to_ddl


def read_parquet(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or folder without schema inference, so an empty folder yields no rows."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in a folder as a streaming DataFrame."""
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its schema in ``model.inputs``."""
    return read_parquet(
        spark, input_path(data_dir, table_name), inputs.SCHEMAS_BY_NAME[table_name]
    )
