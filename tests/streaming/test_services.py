"""Tests for streaming services with out-of-order batches and mid-batch failures."""

import os
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from gridtally.model import inputs, tables
from gridtally.operators.conform import conform_jobs
from gridtally.plans.parse_logs import parse_log_folders
from gridtally.plans.unload import VIEWS, Destination, publish
from gridtally.sources.log_formats import GATEWAY
from gridtally.sources.log_formats.htcondor import HTCONDOR
from gridtally.sources.tables import read_parquet_stream
from gridtally.store.table import Table
from gridtally.streaming import central, site
from gridtally.streaming.service import Service
from tests import samples
from tests.samples import LINES, NOW, make_job_message
from tests.support import stopped_before_writing, table, values


@pytest.fixture
def service(warehouse):
    return Service(warehouse, clock=lambda: NOW)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes each batch to a file and streams one file per micro-batch."""
    mtimes = count(1)

    def stream_batches(name, *batches):
        (tmp_path / name).mkdir(exist_ok=True)
        for batch_df, mtime in zip(batches, mtimes):
            file_path = tmp_path / name / f"{mtime}.parquet"
            pq.write_table(batch_df.toArrow(), file_path)
            os.utime(file_path, (mtime, mtime))
        return read_parquet_stream(
            spark, str(tmp_path / name), inputs.SCHEMAS_BY_NAME[name], files_per_batch=1
        )

    return stream_batches


@pytest.fixture
def lines(spark):
    def make_log_lines(text_by_id, log_format="htcondor"):
        rows = (
            {"line_id": line_id, "line_text": text}
            for line_id, text in text_by_id.items()
        )
        defaults = {
            "site": "A",
            "machine_name": "m",
            "file_path": "f",
            "log_format": log_format,
        }
        return table(spark, inputs.LOG_LINES, rows, **defaults)

    return make_log_lines


def test_loader_quarantines_once_and_keeps_record_with_highest_message_id(
    spark, service, arrive
):
    later_df = samples.queue(
        spark, make_job_message({"CpuDuration": 7}), "noise", first_id=2
    )
    earlier_df = samples.queue(spark, make_job_message({})).union(
        later_df.filter("body = 'noise'")
    )
    stream = arrive("queue_messages", later_df, earlier_df)
    with stopped_before_writing(tables.ACCEPTED_MESSAGES):
        central.stream_load_messages(service, stream).awaitTermination()
    central.stream_load_messages(service, stream).awaitTermination()
    assert values(service.warehouse[tables.JOBS].read(), "cpu_duration") == [7]
    assert values(service.warehouse[tables.REJECTED_MESSAGES].read(), "message_id") == [
        3
    ]


def test_loader_continues_after_rejecting_record_with_missing_year(
    spark, service, arrive
):
    first_df = samples.queue(spark, samples.summary_message({}))
    # The record with a missing year is synthetic.
    later_bodies = map(samples.summary_message, ({"CpuDuration": 7}, {"Year": None}))
    stream = arrive(
        "queue_messages", first_df, samples.queue(spark, *later_bodies, first_id=2)
    )
    central.stream_load_messages(service, stream).awaitTermination()
    assert values(service.warehouse[tables.SUMMARIES].read(), "cpu_duration") == [7]
    assert values(service.warehouse[tables.REJECTED_MESSAGES].read(), "message_id") == [
        3
    ]


def test_loader_loads_all_kinds_with_at_most_two_concurrent_merges(
    spark, service, arrive, monkeypatch
):
    original_merge = Table.merge
    active_merges = set()
    concurrency_samples = []

    def tracked_merge(target, df):
        active_merges.add(target.path)
        concurrency_samples.append(len(active_merges))
        original_merge(target, df)
        active_merges.remove(target.path)

    monkeypatch.setattr(Table, "merge", tracked_merge)
    queue_df = samples.queue(
        spark, make_job_message({}), samples.summary_message({}), samples.STORAGE_XML
    )
    central.stream_load_messages(
        service, arrive("queue_messages", queue_df)
    ).awaitTermination()
    target_specs = (
        tables.JOBS,
        tables.SUMMARIES,
        tables.STORAGE_RECORDS,
        tables.STORAGE_ATTRIBUTES,
    )
    assert [service.warehouse[spec].read().count() for spec in target_specs] == [
        1,
        1,
        1,
        2,
    ]
    assert max(concurrency_samples) <= 2


def test_loader_ingests_messages_from_outgoing_folder(spark, service, tmp_path):
    outgoing_dir = str(tmp_path / "outgoing")

    def publish_and_load(job):
        publish(
            conform_jobs(samples.make_jobs(spark, job)),
            VIEWS["jobs"],
            Destination(outgoing_dir),
            NOW,
        )
        central.stream_load_folder(
            service, outgoing_dir, default_signer="/a/b"
        ).awaitTermination()

    with stopped_before_writing(tables.ACCEPTED_MESSAGES):
        publish_and_load({})
    publish_and_load({"local_job_id": "2"})
    jobs = values(service.warehouse[tables.JOBS].read(), "local_job_id", "publisher_dn")
    assert jobs == [("1", "/a/b"), ("2", "/a/b")]
    assert service.warehouse[tables.ACCEPTED_MESSAGES].read().count() == 2
    assert service.warehouse[tables.REJECTED_MESSAGES].read().isEmpty()


def test_streamed_line_does_not_overwrite_event_from_log_folder(
    spark, service, arrive, lines, tmp_path
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/log").write_text(f"\n{LINES['htcondor']}")
    source = {"site": "A", "machine_name": "m", "log_format": "htcondor"}
    folders_df = table(
        spark, inputs.LOG_FOLDERS, [source], source_id=1, folder=f"{tmp_path}/logs"
    )
    parse_log_folders(service.warehouse, folders_df, [HTCONDOR], NOW)
    update_stream = arrive(
        "log_lines", lines({1: LINES["htcondor"].replace("|19|", "|99|")})
    )
    site.stream_parse_logs(service, update_stream, [HTCONDOR]).awaitTermination()
    assert values(service.warehouse[tables.EVENTS].read(), "wall_duration") == [19]


@pytest.mark.parametrize("order", [("htcondor", "gateway"), ("gateway", "htcondor")])
def test_builds_grid_job_from_lines_in_either_order_after_restart(
    spark, service, arrive, lines, order
):
    batches = (
        lines({i: LINES[name], i + 10: "noise"}, name) for i, name in enumerate(order)
    )
    stream = arrive("log_lines", *batches)
    ratings_df = samples.ratings(spark, {})
    with stopped_before_writing(tables.EVENTS):
        site.stream_logs_to_jobs(
            service, stream, [HTCONDOR, GATEWAY], ratings_df
        ).awaitTermination()
    site.stream_logs_to_jobs(
        service, stream, [HTCONDOR, GATEWAY], ratings_df
    ).awaitTermination()
    jobs = values(
        service.warehouse[tables.SITE_JOBS].read(), "arrival_seq", "submission_seq"
    )
    assert jobs == [(order.index("htcondor"), order.index("gateway"))]
    assert values(service.warehouse[tables.PARSE_FAILURES].read(), "failed_lines") == [
        1,
        1,
    ]


def test_parser_keeps_lowest_line_id_and_counts_failures_once(service, arrive, lines):
    valid_line = LINES["htcondor"]
    stream = arrive(
        "log_lines",
        lines({5: valid_line, 6: "noise"}),
        lines({1: valid_line, 2: "noise"}),
    )
    with stopped_before_writing(tables.EVENTS):
        site.stream_parse_logs(service, stream, [HTCONDOR]).awaitTermination()
    site.stream_parse_logs(service, stream, [HTCONDOR]).awaitTermination()
    assert values(service.warehouse[tables.EVENTS].read(), "arrival_seq") == [1]
    assert values(service.warehouse[tables.PARSE_FAILURES].read(), "failed_lines") == [
        1,
        1,
    ]


def test_matcher_joins_across_months_in_either_arrival_order(spark, service, arrive):
    def run_matcher(event, submission):
        streams = (
            arrive("batch_events", samples.make_events(spark, event)),
            arrive("submissions", samples.make_submissions(spark, submission)),
        )
        ratings_df = samples.ratings(spark, {}, {"ce": "batch"})
        site.stream_match_events(service, *streams, ratings_df).awaitTermination()
        return values(
            service.warehouse[tables.SITE_JOBS].read(), "local_job_id", "submit_host"
        )

    assert run_matcher({}, {"lrms_id": "2", "submitted_at": "2024-01-01"}) == [
        ("1", "None")
    ]
    late_records = {"job_name": "2", "end_time": "2023-12-31 12:00"}, {
        "submitted_at": "2024-02-20"
    }
    assert run_matcher(*late_records) == [("1", "ce1"), ("2", "ce1")]


def test_updated_job_is_removed_from_old_summary_after_restart(spark, service, arrive):
    stream = arrive("job_records", samples.make_jobs(spark, {}))
    central.stream_job_summaries(service, stream).awaitTermination()
    arrive("job_records", samples.make_jobs(spark, {"arrival_seq": 2, "vo": "vo2"}))
    with stopped_before_writing(tables.JOB_SUMMARIES):
        central.stream_job_summaries(service, stream).awaitTermination()
    central.stream_job_summaries(service, stream).awaitTermination()
    summaries_df = service.warehouse[tables.JOB_SUMMARIES].read()
    assert values(summaries_df, "vo", "number_of_jobs") == [("vo2", 1)]


def test_late_vm_record_updates_usage_of_next_reported_month(spark, service, arrive):
    cumulative_cpu = {
        datetime(2024, 4, 9): 100,
        datetime(2024, 1, 9): 10,
        datetime(2024, 2, 9): 30,
    }
    batches = (
        samples.make_vm_records(
            spark, {"record_create_time": created_at, "cpu_duration": total}
        )
        for created_at, total in cumulative_cpu.items()
    )
    central.stream_cloud_usage(
        service, arrive("vm_records", *batches)
    ).awaitTermination()
    usage_df = service.warehouse[tables.CLOUD_USAGE].read()
    assert values(usage_df, "usage_month", "cpu_duration") == [
        (1, 10),
        (2, 20),
        (4, 70),
    ]
