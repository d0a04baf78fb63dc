"""Derive monthly cloud usage from the cumulative counters that virtual machines (VMs) report."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    isnull,
    lag,
    struct,
    zeroifnull,
)

from gridtally.model.tables import CLOUD_SUMMARY_KEY, VM_COUNTERS, VM_KEY, VM_SIZES
from gridtally.operators.reports import SITE_VO_MONTH
from gridtally.operators.summaries import sum_columns


def cloud_monthly_usage(cloud_records: DataFrame) -> DataFrame:
    """Replace each cumulative counter with its delta from the VM's previous reported month.

    The input has one row per VM and month, so window size is bounded by the number of months.
    Undated reports have no previous row and are never used as the previous row.
    """
    history_window = _vm_history_window()
    return cloud_records.withColumns(
        {
            name: col(name) - zeroifnull(lag(name).over(history_window))
            for name in VM_COUNTERS
        }
    )


def compute_affected_usage(cloud_records: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the monthly usage rows affected by the merged ``reports``.

    A report affects its own month and its VM's next reported month.
    """
    is_affected = col("is_reported") | lag("is_reported").over(_vm_history_window())
    usage = cloud_monthly_usage(_filter_to_reported_vms(cloud_records, reports))
    return (
        usage.withColumn("affected", is_affected)
        .filter("affected")
        .select(cloud_records.columns)
    )


def get_adjacent_month_keys(cloud_records: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the record keys that ``compute_affected_usage`` needs, reading only key columns.

    These cover each report's own month and its VM's previous and next reported months.
    """
    history_window = Window.partitionBy("vm_uuid").orderBy("usage_year", "usage_month")
    is_near = bool_or("is_reported").over(history_window.rowsBetween(-1, 1))
    keys = _filter_to_reported_vms(cloud_records, reports).withColumn(
        "is_near", is_near
    )
    return keys.filter("is_near").select(*VM_KEY)


def summarise_cloud(usage: DataFrame) -> DataFrame:
    """Aggregate monthly usage by site, service, user, VO, status, image, size and benchmark."""
    return usage.groupBy(*CLOUD_SUMMARY_KEY).agg(
        F.min("start_time").alias("earliest_start_time"),
        F.max("start_time").alias("latest_start_time"),
        *sum_columns((*VM_COUNTERS, *VM_SIZES)),
        count("*").alias("number_of_vms"),
    )


def report_site_vo_cloud(usage: DataFrame) -> DataFrame:
    """Aggregate VM counts and usage by site, VO and month."""
    vm_count = count("*").alias("number_of_vms")
    return usage.groupBy(*SITE_VO_MONTH).agg(vm_count, *sum_columns(VM_COUNTERS))


def _filter_to_reported_vms(cloud_records: DataFrame, reports: DataFrame) -> DataFrame:
    """Filter records to the VMs in ``reports``, flagging reported months with ``is_reported``."""
    month = struct("usage_year", "usage_month")
    reported_vms = reports.groupBy("vm_uuid").agg(
        collect_set(month).alias("reported_months")
    )
    is_reported = array_contains("reported_months", month)
    return cloud_records.join(reported_vms, "vm_uuid").withColumn(
        "is_reported", is_reported
    )


def _vm_history_window() -> WindowSpec:
    return Window.partitionBy("vm_uuid", isnull("measurement_time")).orderBy(
        "measurement_time"
    )
