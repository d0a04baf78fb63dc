"""Maintain the effective-dated (SCD Type 2) history of CPU ratings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    upper,
    when,
)

from gridtally.functions.ratings import SI2K
from gridtally.functions.times import EPOCH, timestamp_literal
from gridtally.model.columns import conform_to_schema
from gridtally.model.tables import RATING_HISTORY
from gridtally.operators.dedup import first_per_key
from gridtally.sources import feeds as feed_readers
from gridtally.sources.feeds import POLL_KEY

# A rating has changed when it differs from the stored one by more than this.
TOLERANCE = Decimal("0.001")

_SERIES_KEY = ["site", "ce", "service_level_type"]
_DIRECTORY = "directory"
_ORIGINS_BY_PRIORITY = ("local_spec", _DIRECTORY, "manual_spec")


def resolve_benchmarks(feeds: DataFrame) -> DataFrame:
    """Return each gateway's Si2k rating per directory poll, falling back to its cluster's."""
    gateway_key = [*POLL_KEY, "ce"]
    capabilities = feed_readers.parse_gateway_capabilities(feeds)
    gateway_ratings = first_per_key(
        capabilities, gateway_key, desc("feed_id"), desc("position")
    )
    cluster_key = [*POLL_KEY, "cluster"]
    cluster_ratings = first_per_key(
        feed_readers.parse_subcluster_benchmarks(feeds), cluster_key, "feed_id"
    )
    inherited = feed_readers.parse_cluster_gateways(feeds).join(
        cluster_ratings, cluster_key
    )
    candidates = gateway_ratings.withColumn("source", lit("capability")).unionByName(
        inherited.withColumn("source", lit("subcluster")), allowMissingColumns=True
    )
    resolved = first_per_key(
        candidates, gateway_key, col("source") != "capability", "feed_id"
    )
    return resolved.select(*gateway_key, "si2k", "source")


def resolve_observed_ratings(feeds: DataFrame) -> DataFrame:
    """Return the highest-priority service level per poll, gateway and rating type."""
    manual_ratings = feed_readers.parse_manual_ratings(feeds).filter(
        "service_level IS NOT NULL"
    )
    directory_ratings = resolve_benchmarks(feeds).withColumns(
        {
            "feed_kind": lit(_DIRECTORY),
            "service_level_type": lit(SI2K),
            "service_level": col("si2k"),
        }
    )
    priority = call_function(
        "array_position", lit(list(_ORIGINS_BY_PRIORITY)), "feed_kind"
    )
    observed = manual_ratings.unionByName(directory_ratings, allowMissingColumns=True)
    resolved = first_per_key(
        observed, [*_SERIES_KEY, "fetched_at"], priority, desc("feed_id")
    )
    return resolved.select(*_SERIES_KEY, "fetched_at", "service_level")


def update_benchmark_history(history: DataFrame, observed: DataFrame) -> DataFrame:
    """Apply observations in poll order: a level change closes the open rows and inserts a new one.

    The first rating of a series is backdated to the Unix epoch. ``checked_at`` is the high-water
    mark of polls applied to each series, so replaying polls is idempotent.
    """
    normalised = history.withColumn("service_level_type", upper("service_level_type"))
    stored = conform_to_schema(normalised, RATING_HISTORY.columns)
    changes = _detect_level_changes(stored, observed)
    first_change_time = get("changes", 0)["fetched_at"]
    existing_rows = stored.join(changes, _SERIES_KEY, "left").withColumns(
        {
            "stop_time": coalesce("stop_time", first_change_time),
            "checked_at": coalesce("last_poll", "checked_at"),
        }
    )
    change_index = col("step")
    is_first_rating = (change_index == 0) & isnull("open_level")
    start = when(is_first_rating, timestamp_literal(EPOCH)).otherwise(
        col("change.fetched_at")
    )
    new_rows = changes.select(
        "*", posexplode("changes").alias("step", "change")
    ).withColumns(
        {
            "start_time": start,
            "stop_time": get("changes", change_index + 1)["fetched_at"],
            "service_level": col("change.service_level"),
            "checked_at": col("last_poll"),
        }
    )
    return existing_rows.select(stored.columns).unionByName(
        new_rows.select(stored.columns)
    )


def _detect_level_changes(stored: DataFrame, observed: DataFrame) -> DataFrame:
    """Return the new observations that change the service level of each series.

    Each observation is compared with the last retained level, so small drifts accumulate. This
    requires a fold in time order; the array is small, with one observation per new poll.
    """
    open_row = when(isnull("stop_time"), struct("start_time", "service_level"))
    current_state = stored.groupBy(_SERIES_KEY).agg(
        F.max(open_row)["service_level"].alias("open_level"),
        F.max("checked_at").alias("checked_at"),
    )
    series = (
        observed.join(current_state, _SERIES_KEY, "left")
        .filter("checked_at IS NULL OR fetched_at > checked_at")
        .groupBy(*_SERIES_KEY, "open_level")
        .agg(
            sort_array(collect_list(struct("fetched_at", "service_level"))).alias(
                "polls"
            ),
            F.max("fetched_at").alias("last_poll"),
        )
    )

    def append_if_changed(acc: Column, poll: Column) -> Column:
        last_level = coalesce(
            try_element_at(acc, lit(-1))["service_level"], "open_level"
        )
        is_unchanged = F.abs(poll["service_level"] - last_level) <= TOLERANCE
        return when(is_unchanged, acc).otherwise(concat(acc, array(poll)))

    empty_changes = array().cast(
        "array<struct<fetched_at:timestamp_ntz,service_level:decimal(10,3)>>"
    )
    changes = aggregate("polls", empty_changes, append_if_changed)
    return series.withColumn("changes", changes).drop("polls")
