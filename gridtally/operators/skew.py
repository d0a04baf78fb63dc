"""Support joining rows to their group's aggregates when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def aggregate_for_skew_join(
    df: DataFrame, join_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``join_keys`` and rebalance, so that joining the result back tolerates skew.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle. A plain aggregate is already partitioned by the key, which would prevent this.
    """
    return df.groupBy(*join_keys).agg(*aggregates).hint("rebalance")
