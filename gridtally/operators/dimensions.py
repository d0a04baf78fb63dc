"""Stable integer surrogate keys for names, for use in anonymised tables or a star schema.

Each dimension is named after its source column. All dimensions are stored in a single table,
defined by ``tables.DIMENSIONS``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64, zeroifnull

from gridtally.functions.text import MISSING
from gridtally.model.columns import LONG
from gridtally.store.scratch import BROADCAST_LIMIT_BYTES, estimate_row_bytes

JOB_DIMENSIONS = (
    "site",
    "submit_host",
    "machine_name",
    "queue",
    "global_user_name",
    "vo",
    "vo_group",
    "vo_role",
)
CLOUD_DIMENSIONS = ("cloud_compute_service",)
STORAGE_DIMENSIONS = (
    "storage_system",
    "storage_share",
    "storage_media",
    "storage_class",
    "user_identity",
    "group_name",
    "sub_group",
    "role_name",
)

# Assign new ids in parallel across hash buckets, so no single task processes a whole dimension.
_NUM_ID_BUCKETS = 1024


def count_names(records: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``(dimension, name, uses)`` counts in a single pass. Nulls are counted as "None"."""
    names = records.unpivot([], list(dimensions), "dimension", "name").fillna(MISSING)
    return names.groupBy("dimension", "name").agg(count("*").alias("uses"))


def assign_dimension_ids(names: DataFrame, known: DataFrame) -> DataFrame:
    """Assign each of the distinct ``names`` not in ``known`` an id above its dimension's maximum.

    Ids are unique but not contiguous: bucket ``k`` uses offsets ``k``, ``k + _NUM_ID_BUCKETS``, etc.
    """
    # Safe to broadcast: there is only one row per dimension column.
    max_ids = broadcast(
        known.groupBy("dimension").agg(F.max("name_id").alias("highest"))
    )
    new_names = names.join(known, ["dimension", "name"], "left_anti").join(
        max_ids, "dimension", "left"
    )
    bucket = pmod(xxhash64("name"), lit(_NUM_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy("dimension", bucket).orderBy("name"))
        .cast(LONG)
    )
    name_id = zeroifnull("highest") + (row_number - 1) * _NUM_ID_BUCKETS + bucket + 1
    return new_names.select("dimension", "name", name_id.alias("name_id"))


def encode_dimensions(
    records: DataFrame, ids: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Replace the names in the dimension columns with their ids. All names must be in ``ids``."""
    return _map_dimension_values(
        records.fillna(MISSING, list(dimensions)), ids, dimensions, "name", "name_id"
    )


def decode_dimensions(
    facts: DataFrame, ids: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Replace the ids in the dimension columns with their names."""
    return _map_dimension_values(facts, ids, dimensions, "name_id", "name")


def anonymise_cloud(cloud_records: DataFrame, ids: DataFrame) -> DataFrame:
    """Cloud records with a ``user_id`` for the user, and without certificate names or roles."""
    encoded = encode_dimensions(cloud_records, ids, ["global_user_name"])
    return encoded.withColumnRenamed("global_user_name", "user_id").drop(
        "publisher_dn",
        "vo_group",
        "vo_role",
        "record_create_time",
        "measurement_time",
        "usage_year",
        "usage_month",
    )


def _map_dimension_values(
    df: DataFrame,
    ids: DataFrame,
    dimensions: Sequence[str],
    source_col: str,
    target_col: str,
) -> DataFrame:
    """Map each dimension with a broadcast join, or a shuffle join if its lookup is too large."""
    columns = df.columns
    selected_ids = ids.filter(col("dimension").isin(*dimensions))
    bytes_by_dimension = dict(
        selected_ids.groupBy("dimension").agg(F.sum(estimate_row_bytes(ids))).collect()
    )
    for dimension in dimensions:
        lookup = ids.filter(col("dimension") == dimension).selectExpr(
            f"{source_col} AS {dimension}", f"{target_col} AS _translated"
        )
        if bytes_by_dimension.get(dimension, 0) <= BROADCAST_LIMIT_BYTES:
            lookup = broadcast(lookup)
        joined = df.join(lookup, dimension).drop(dimension)
        df = joined.withColumnRenamed("_translated", dimension)
    return df.select(columns)
