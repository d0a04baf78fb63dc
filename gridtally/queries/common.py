"""Reporting dates and helpers shared by the predefined queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.times import timestamp_literal
from gridtally.plans import summarise
from gridtally.plans.deliveries import merged_records
from gridtally.store.scratch import new_folder
from gridtally.store.warehouse import Warehouse

# Fixed timestamp that the queries use as the current time.
AS_OF = datetime(2024, 6, 15)

# In queries that compare two runs, the first run processes records received before this cutoff.
FIRST_RUN = datetime(2024, 1, 1)

# VOs used for monitoring jobs, and VOs requested by the reporting portal.
MONITORING_VOS = ("probe",)
PORTAL_VOS = ("aurvix", "borqen", "probe")


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared folder."""
    return Warehouse(spark, new_folder(spark, "warehouse"))


def split_at_first_run(
    df: DataFrame, time_column: str = "update_time"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows received before ``FIRST_RUN`` and rows received at or after it."""
    is_before_cutoff = col(time_column) < timestamp_literal(FIRST_RUN)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def cpu_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined CPU summaries from ``data_dir``. Most reports use these as input."""
    return summarise.cpu_summaries(partial(merged_records, spark, data_dir))


def cloud_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cloud summaries from ``data_dir``."""
    return summarise.cloud_summaries(partial(merged_records, spark, data_dir))
