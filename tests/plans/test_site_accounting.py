"""Tests for site accounting across successive runs."""

from datetime import timedelta

import pytest

from gridtally.model import tables
from gridtally.plans.site_accounting import PublishConfig, run_site_accounting
from gridtally.plans.unload import Destination
from tests.samples import NOW, make_events, ratings, make_submissions
from tests.support import (
    stopped_before_writing,
    list_data_files,
    values,
    read_outgoing_messages,
)


@pytest.fixture(autouse=True)
def rated_gateways(spark, warehouse):
    warehouse[tables.RATING_HISTORY].rebuild(
        ratings(spark, {}, {"ce": "ce2"}, {"ce": "batch"})
    )


def read_accounting_state(warehouse):
    return (
        values(warehouse[tables.EVENTS].read(), "status"),
        values(warehouse[tables.SITE_JOBS].read(), "submit_host"),
        values(
            warehouse[tables.SITE_SUMMARIES].read(),
            "infrastructure_type",
            "number_of_jobs",
        ),
        values(
            warehouse[tables.SITE_SYNC_COUNTS].read(), "submit_host", "number_of_jobs"
        ),
    )


def test_local_job_is_promoted_to_grid_job_and_never_rematched(spark, warehouse):
    run_site_accounting(warehouse, NOW, events=make_events(spark, {}), local_jobs=True)
    assert read_accounting_state(warehouse) == (
        [1],
        ["None"],
        [("local", 1)],
        [("None", 1)],
    )
    run_site_accounting(
        warehouse, NOW, submissions=make_submissions(spark, {}), local_jobs=True
    )
    assert read_accounting_state(warehouse) == (
        [2],
        ["ce1"],
        [("grid", 1)],
        [("ce1", 1)],
    )
    files_before = list_data_files(warehouse[tables.SITE_JOBS])
    closer_match_df = make_submissions(
        spark, {"ce": "ce2", "submitted_at": "2024-03-10"}
    )
    run_site_accounting(
        warehouse, NOW, events=make_events(spark, {}), submissions=closer_match_df
    )
    assert list_data_files(warehouse[tables.SITE_JOBS]) == files_before


@pytest.mark.parametrize(
    "layout", [tables.SITE_SUMMARIES, tables.EVENTS], ids=lambda x: x.name
)
def test_rerun_after_crash_does_not_double_count_jobs(spark, warehouse, layout):
    batch = {
        "events": make_events(spark, {}),
        "submissions": make_submissions(spark, {}),
    }
    with stopped_before_writing(layout):
        run_site_accounting(warehouse, NOW, **batch)
    run_site_accounting(warehouse, NOW, **batch)
    assert read_accounting_state(warehouse) == (
        [2],
        ["ce1"],
        [("grid", 1)],
        [("ce1", 1)],
    )


def test_incremental_run_matches_only_affected_months(spark, warehouse):
    old_event = {"job_name": "2", "end_time": "2023-01-10"}
    warehouse[tables.EVENTS].insert_new(
        make_events(spark, {}, old_event).selectExpr("*", "0 AS status")
    )
    late_df = make_submissions(
        spark, {"submitted_at": "2024-02-20", "update_time": NOW}
    )
    yesterday = NOW - timedelta(days=1)
    run_site_accounting(
        warehouse, NOW, submissions=late_df, local_jobs=True, changed_after=yesterday
    )
    assert values(warehouse[tables.EVENTS].read(), "job_name", "status") == [
        ("1", 2),
        ("2", 0),
    ]


def test_publishes_jobs_once_and_sync_counts_on_every_run(spark, warehouse, tmp_path):
    publish_config = PublishConfig(Destination(str(tmp_path / "out"), xml=True))
    batch = {
        "events": make_events(spark, {}),
        "submissions": make_submissions(spark, {}),
    }
    run_site_accounting(warehouse, NOW, publishing=publish_config, **batch)
    run_site_accounting(warehouse, NOW + timedelta(days=1), publishing=publish_config)
    sync = "Site: A\nSubmitHost: ce1\nNumberOfJobs: 1\nMonth: 3\nYear: 2024\n"
    job_message, *sync_messages = sorted(read_outgoing_messages(tmp_path / "out"))
    assert (
        job_message.startswith("<?xml")
        and sync_messages == [f"ACCT-sync-message: v0.1 \n{sync}%%\n"] * 2
    )
