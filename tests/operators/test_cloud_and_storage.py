"""Tests for monthly cloud VM and storage usage."""

from datetime import datetime

from gridtally.model.tables import CLOUD_RECORDS
from gridtally.operators.cloud import cloud_monthly_usage
from gridtally.operators.conform import conform_cloud
from gridtally.operators.dedup import deduplicate_records
from gridtally.operators.storage import storage_monthly_usage
from tests.samples import make_storage_records, make_vm_records
from tests.support import values

SECONDS_PER_DAY = 86_400


def test_measurement_time_depends_on_status(spark):
    base_record = {"record_create_time": "2024-02-05"}
    vm_df = make_vm_records(
        spark,
        {**base_record, "status": "Completed", "end_time": "2024-01-31"},
        {**base_record, "status": "completed"},
        {**base_record, "status": None, "end_time": "2024-01-31"},
        {
            "start_time": "2024-02-29",
            "suspend_duration": SECONDS_PER_DAY - 1,
            "wall_duration": 1,
        },
        {"start_time": "2024-02-29", "wall_duration": 2**62},
    )
    months = values(conform_cloud(vm_df), "arrival_seq", "usage_month")
    assert months == [(1, 1), (2, 0), (3, 2), (4, 3), (5, 0)]


def test_deduplication_keeps_last_received_record_regardless_of_measurement_time(spark):
    rows = (
        {"start_time": "2024-03-01", "wall_duration": wall} for wall in (50, 5, 30, 20)
    )
    deduplicated_df = deduplicate_records(
        conform_cloud(make_vm_records(spark, *rows)), CLOUD_RECORDS
    )
    assert values(deduplicated_df, "measurement_time") == [
        datetime(2024, 3, 1, 0, 0, 20)
    ]


def test_converts_cumulative_counters_to_monthly_deltas(spark):
    totals = {1: 100, 2: 250, 4: 240, 5: None, 6: 400}.items()
    rows = (
        {"record_create_time": datetime(2024, m, 9), "wall_duration": t}
        for m, t in totals
    )
    usage_df = cloud_monthly_usage(
        conform_cloud(make_vm_records(spark, *rows, {"wall_duration": 50}))
    )
    expected = [(0, 50), (1, 100), (2, 150), (4, -10), (5, None), (6, 400)]
    assert values(usage_df, "usage_month", "wall_duration") == expected


def test_splits_storage_record_by_month_without_overflow(spark):
    used_bytes = 2**62
    multi_month = {
        "start_time": "2024-01-31",
        "end_time": "2024-03-01",
        "resource_capacity_used": used_bytes,
    }
    subsecond = {"end_time": "2024-03-01 00:00:00.9"}
    usage_df = storage_monthly_usage(
        make_storage_records(spark, multi_month, subsecond, {"end_time": "2023-01-01"})
    )
    expected = [
        (1, used_bytes * SECONDS_PER_DAY, used_bytes // 31),
        (2, used_bytes * 29 * SECONDS_PER_DAY, used_bytes),
    ]
    assert values(usage_df, "usage_month", "byte_seconds", "mean_bytes") == expected
