"""Writing the list of certificate names that may publish."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from gridtally.operators.publishers import build_trusted_publishers, find_list_problems
from gridtally.sources.feeds import extract_distinguished_names
from gridtally.store.scratch import materialise

log = logging.getLogger(__name__)


def write_trusted_publishers(feeds: DataFrame, output_dir: str) -> DataFrame:
    """Write the allowlist to a new ``output_dir`` and return it as ``(dn, copies)``.

    ``names`` contains one text line per DN occurrence, in a single file unless the list exceeds
    one partition. ``problems`` contains invalid DNs and unreadable pages as JSON.
    """
    names = materialise(extract_distinguished_names(feeds))
    trusted = build_trusted_publishers(names)
    trusted_entries = names.join(trusted, "dn", "left_semi").select("dn")
    trusted_entries.hint("rebalance").write.text(f"{output_dir}/names")
    observation = Observation()
    problems = find_list_problems(names).observe(
        observation, count("*").alias("problems")
    )
    problems.write.json(f"{output_dir}/problems")
    log.info(
        "Wrote the trusted publishers; %d entries had problems.",
        observation.get["problems"],
    )
    return trusted
