"""Which certificate names may publish, and whether the senders of messages are among them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
)

from gridtally.functions.identity import is_valid_dn


def build_trusted_publishers(dn_entries: DataFrame) -> DataFrame:
    """Return ``(dn, copies)`` for valid, non-banned DNs from ``feeds.extract_distinguished_names``."""
    dn_counts = (
        dn_entries.filter(is_valid_dn(col("dn")))
        .groupBy("dn")
        .agg(
            count("*").alias("copies"), expr("any(feed_kind = 'banned_dns') AS banned")
        )
    )
    return dn_counts.filter("NOT banned").drop("banned")


def find_list_problems(dn_entries: DataFrame) -> DataFrame:
    """Return unreadable registry pages and invalid DNs, ignoring comments and blank entries."""
    dn = col("dn")
    is_invalid = ~is_valid_dn(dn) & (dn != "") & ~dn.startswith("#")
    problem = coalesce(
        concat(lit("unreadable page: "), "error"), when(is_invalid, "invalid name")
    )
    validated = dn_entries.select(
        "feed_id", "feed_kind", "dn", problem.alias("problem")
    )
    return validated.filter("problem IS NOT NULL")


def screen_signers(messages: DataFrame, trusted_publishers: DataFrame) -> DataFrame:
    """Return the trust status, message count and last received time for each signer in a queue."""
    signer_stats = messages.groupBy("signer").agg(
        count_distinct("message_id").alias("messages"),
        F.max("received_at").alias("last_received"),
    )
    return signer_stats.join(trusted_publishers, expr("signer = dn"), "left").select(
        "signer", isnotnull("dn").alias("trusted"), "messages", "last_received"
    )
