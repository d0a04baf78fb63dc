"""Schemas as ordered mappings from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

STRING = "string"
INT = "int"
LONG = "bigint"
SERVICE_LEVEL_TYPE = "decimal(10,3)"
TIMESTAMP = "timestamp_ntz"


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, in order, filling missing ones with null."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
