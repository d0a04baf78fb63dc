"""Group users whose usage is indistinguishable because they share local accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from gridtally.functions.text import MISSING
from gridtally.model.wire import WITHHELD
from gridtally.operators.components import connected_components
from gridtally.operators.skew import aggregate_for_skew_join
from gridtally.store.scratch import materialise

_USER_KEY = ["global_user_name"]
_ACCOUNT_KEY = ["site", "local_user_id"]


def link_user_accounts(job_records: DataFrame) -> DataFrame:
    """Each certificate name with the least name and the size of the group that it is linked into.

    The least name of an account stands in for it, and a user links the stand-ins of their accounts
    to the least of those. So the graph has a node per account at most, and a pool account with a
    million users adds nothing to it.
    """
    user_name = col("global_user_name")
    is_identified = ~user_name.isin(MISSING, WITHHELD) & (
        col("local_user_id") != MISSING
    )
    user_accounts = (
        job_records.filter(is_identified).select(user_name, *_ACCOUNT_KEY).distinct()
    )
    account_nodes = aggregate_for_skew_join(
        user_accounts, _ACCOUNT_KEY, F.min(user_name).alias("other")
    )
    user_edges = materialise(
        user_accounts.join(account_nodes, _ACCOUNT_KEY).select(user_name, "other")
    )
    users = aggregate_for_skew_join(
        user_edges,
        _USER_KEY,
        F.min("other").alias("node"),
        count("*").alias("accounts"),
    )
    components = connected_components(user_edges.join(users, _USER_KEY))
    user_groups = users.join(components, "node", "left").select(
        user_name, coalesce("leader", "node").alias("group_leader"), "accounts"
    )
    group_sizes = aggregate_for_skew_join(
        user_groups, ["group_leader"], count("*").alias("group_size")
    )
    return user_groups.join(group_sizes, "group_leader").select(
        user_name, "group_leader", "group_size", "accounts"
    )
