"""Tests for the central summariser's handling of corrections and crash recovery."""

from datetime import datetime

import pytest

from gridtally.model import tables
from gridtally.operators.cloud import get_adjacent_month_keys
from gridtally.operators.conform import conform_cloud, conform_jobs
from gridtally.plans.maintenance import expire_jobs
from gridtally.plans.summarise import (
    CLOUD,
    CPU,
    apply_job_records,
    apply_vm_reports,
    refresh_changed_months,
    summarise,
)
from gridtally.plans.views import read_records, register_views
from tests.samples import NOW, make_jobs, make_vm_records
from tests.support import stopped_before_writing, list_data_files, values

CORRECTION = {"arrival_seq": 9, "vo": "vo2"}


def test_group_emptied_by_correction_is_removed_even_after_crash(spark, warehouse):
    warehouse[tables.JOBS].merge(conform_jobs(make_jobs(spark, {})))
    summarise(warehouse, CPU)
    warehouse[tables.JOBS].merge(conform_jobs(make_jobs(spark, CORRECTION)))
    with stopped_before_writing(tables.CPU_SUMMARIES):
        summarise(warehouse, CPU)
    summarise(warehouse, CPU)
    register_views(warehouse)
    assert values(spark.sql("SELECT vo, number_of_jobs FROM site_vo_cpu")) == [
        ("vo2", 1)
    ]


def test_incremental_update_rewrites_only_changed_partitions(spark, warehouse):
    warehouse[tables.JOBS].merge(
        conform_jobs(make_jobs(spark, {}, {"end_time": "2024-01-01"}))
    )
    summarise(warehouse, CPU)
    late_df = make_jobs(spark, {**CORRECTION, "update_time": "2024-05-02"})
    warehouse[tables.JOBS].merge(conform_jobs(late_df))
    files_before = list_data_files(warehouse[tables.CPU_SUMMARIES])
    summaries_df = summarise(warehouse, CPU, changed_after=datetime(2024, 5, 1))
    assert values(summaries_df, "usage_month", "vo") == [(1, "vo1"), (3, "vo2")]
    (unchanged_file,) = files_before & list_data_files(warehouse[tables.CPU_SUMMARIES])
    assert "usage_month=1/" in unchanged_file


def test_totals_are_retained_after_jobs_expire(spark, warehouse):
    old_job = {"end_time": "2023-01-01"}
    apply_job_records(
        warehouse, make_jobs(spark, {}, old_job, {**old_job, "local_job_id": "2"})
    )
    summarise(warehouse, CPU)
    for retention_months in (6, 60):
        expire_jobs(warehouse, retention_months, NOW)
    apply_job_records(warehouse, make_jobs(spark, old_job))
    for totals_df in (
        summarise(warehouse, CPU),
        warehouse[tables.JOB_SUMMARIES].read(),
    ):
        assert values(totals_df, "usage_year", "number_of_jobs") == [
            (2023, 2),
            (2024, 1),
        ]
    assert values(read_records(warehouse, "late_jobs"), "end_time") == [
        datetime(2023, 1, 1)
    ]


def test_counts_jobs_that_expire_before_summarisation_or_arrive_after_expiry(
    spark, warehouse
):
    jobs_table = warehouse[tables.JOBS]
    august_job = {"end_time": "2023-08-01"}
    outlier_jobs = {"end_time": "1980-01-01"}, {"end_time": "2080-01-01"}
    jobs_table.merge(conform_jobs(make_jobs(spark, august_job, *outlier_jobs)))
    expire_jobs(warehouse, 6, NOW)
    assert values(jobs_table.read(), "end_year") == [2080]
    late_jobs = {**august_job, "local_job_id": "2", "vo": "vo2"}, {
        "end_time": "2022-01-01"
    }
    jobs_table.merge(conform_jobs(make_jobs(spark, *late_jobs)))
    expected = [
        (1980, "vo1"),
        (2022, "vo1"),
        (2023, "vo1"),
        (2023, "vo2"),
        (2080, "vo1"),
    ]
    assert values(summarise(warehouse, CPU), "usage_year", "vo") == expected
    expire_jobs(warehouse, 6, NOW)
    assert values(summarise(warehouse, CPU), "usage_year", "vo") == expected


def test_vm_is_counted_only_under_latest_status(spark, warehouse):
    completed = {"arrival_seq": 2, "status": "completed", "end_time": "2024-03-09"}
    for report in ({"start_time": "2024-03-01"}, completed):
        warehouse[tables.CLOUD_RECORDS].merge(
            conform_cloud(make_vm_records(spark, report))
        )
        summaries_df = summarise(warehouse, CLOUD)
    assert values(summaries_df, "status", "number_of_vms") == [("completed", 1)]


def test_vm_correction_requires_only_adjacent_months_of_same_vm(spark, warehouse):
    def make_report(month, seconds):
        return {"record_create_time": f"2023-{month:02}-15", "wall_duration": seconds}

    history = (make_report(month, 10 * month) for month in (1, 3, 6, 9, 12))
    apply_vm_reports(
        warehouse,
        make_vm_records(spark, *history, {**make_report(5, 7), "vm_uuid": "vm2"}),
    )
    correction_df = make_vm_records(spark, {**make_report(6, 80), "arrival_seq": 9})
    apply_vm_reports(warehouse, correction_df)
    keys_df = get_adjacent_month_keys(
        warehouse[tables.CLOUD_RECORDS].read(), conform_cloud(correction_df)
    )
    assert values(keys_df, "usage_month") == [3, 6, 9]
    usage = values(warehouse[tables.CLOUD_USAGE].read(), "usage_month", "wall_duration")
    assert dict(usage) == {1: 10, 3: 20, 5: 7, 6: 50, 9: 10, 12: 30}


def test_refresh_reports_changes_and_is_idempotent(spark, warehouse):
    apply_job_records(
        warehouse, make_jobs(spark, {}, {"site": "B"}, {"end_time": "2024-01-01"})
    )
    columns = ("vo", "jobs_before", "jobs_after")
    first_run = values(
        refresh_changed_months(warehouse, make_jobs(spark, CORRECTION)), *columns
    )
    second_run = values(
        refresh_changed_months(warehouse, make_jobs(spark, CORRECTION)), *columns
    )
    assert (first_run, second_run) == ([("vo1", 1, 0), ("vo2", 0, 1)], [("vo2", 1, 1)])
    assert values(warehouse[tables.JOB_SUMMARIES].read(), "vo") == ["vo1", "vo1", "vo2"]


@pytest.mark.parametrize("job", [summarise, read_records])
def test_rejects_unknown_names(warehouse, job):
    with pytest.raises(ValueError, match="'tapes'"):
        job(warehouse, "tapes")
