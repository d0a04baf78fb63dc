"""Tests for the site log parser and its file ledger."""

import gzip
import os

import pytest

from gridtally.model import inputs
from gridtally.model.tables import EVENTS, FILE_LEDGER, PARSE_FAILURES, SUBMISSIONS
from gridtally.plans import parse_logs
from gridtally.plans.parse_logs import clear_machine_ledger, parse_log_folders
from gridtally.sources.log_formats import GATEWAY
from gridtally.sources.log_formats.htcondor import HTCONDOR
from tests.samples import LINES, NOW
from tests.support import stopped_before_writing, list_data_files, table, values

LINE = LINES["htcondor"]
CORRECTED_LINE = LINE.replace("|19|", "|99|")


@pytest.fixture
def logs(tmp_path):
    for name, text in (
        ("htcondor", f"{LINE}\nnoise\n{CORRECTED_LINE}\n"),
        ("gateway", LINES["gateway"]),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "log").write_text(text)
    return tmp_path / "htcondor"


@pytest.fixture
def run(spark, warehouse, tmp_path, logs):
    folder_rows = (
        {
            "source_id": i,
            "log_format": name,
            "machine_name": name,
            "folder": str(tmp_path / name),
        }
        for i, name in enumerate(("htcondor", "gateway"))
    )
    folders_df = table(spark, inputs.LOG_FOLDERS, folder_rows, site="A")

    def parse(formats=(HTCONDOR, GATEWAY), action="read", **options):
        report_df = parse_log_folders(warehouse, folders_df, formats, NOW, **options)
        return values(
            report_df.filter(report_df.action == action), "log_format", "file_path"
        )

    return parse


def test_skips_rotated_copies_and_ingests_only_appended_jobs(warehouse, logs, run):
    run()
    content = (logs / "log").read_bytes()
    (logs / "log.1.gz").write_bytes(gzip.compress(content))
    (logs / "log").write_bytes(content + LINE.replace("401", "402").encode())
    assert run() == [("htcondor", "log")]
    events = values(warehouse[EVENTS].read(), "job_name", "wall_duration")
    assert events == [("401", 19), ("402", 19)]
    clear_machine_ledger(warehouse, "gateway")
    assert run() == [("gateway", "log")]


def test_rerun_after_crash_before_ledger_write_ingests_exactly_once(warehouse, run):
    with stopped_before_writing(FILE_LEDGER):
        run()
    assert len(run()) == 2
    assert (
        warehouse[EVENTS].read().count() == warehouse[SUBMISSIONS].read().count() == 1
    )
    assert values(warehouse[PARSE_FAILURES].read(), "failed_lines") == [1]
    assert values(warehouse[FILE_LEDGER].read(), "stop_line", "parsed_lines") == [
        (1, 1),
        (3, 2),
    ]


def test_reparse_overwrites_events_but_not_submissions(warehouse, run):
    run()
    warehouse[EVENTS].put(warehouse[EVENTS].read().replace(0, 2, "status"))
    submission_files = list_data_files(warehouse[SUBMISSIONS])
    assert run(reparse=True) == [("htcondor", "log")]
    assert values(warehouse[EVENTS].read(), "wall_duration", "status") == [(99, 0)]
    assert list_data_files(warehouse[SUBMISSIONS]) == submission_files
    assert warehouse[FILE_LEDGER].read().count() == 2


def test_skipped_copy_is_not_reopened(logs, run):
    run()
    rotated_log = logs / "log.1.gz"
    rotated_log.write_bytes(gzip.compress((logs / "log").read_bytes()))
    run()
    # Change the content but keep the size and mtime; it would be ingested if the file were reopened.
    original_stat = rotated_log.stat()
    rotated_log.write_bytes(b"x" * original_stat.st_size)
    os.utime(rotated_log, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run() == []


def test_tolerates_missing_folder_and_mid_run_log_rotation(
    warehouse, logs, run, monkeypatch
):
    read_lines = parse_logs.read_lines

    def rotate_and_read(files):
        (logs / "log").write_text("")
        return read_lines(files)

    (logs / "other").write_text(LINE.replace("401", "402"))
    (logs.parent / "gateway").rename(logs.parent / "elsewhere")
    monkeypatch.setattr(parse_logs, "read_lines", rotate_and_read)
    assert run(action="unreadable") == [("gateway", ""), ("htcondor", "log")]
    assert values(warehouse[EVENTS].read(), "job_name") == ["402"]
    assert values(warehouse[FILE_LEDGER].read(), "file_path") == ["other"]


@pytest.mark.parametrize(("only", "counts"), [(HTCONDOR, [1, 0]), (GATEWAY, [0, 1])])
def test_parses_batch_and_gateway_formats_independently(warehouse, run, only, counts):
    run([only])
    assert [
        warehouse[layout].read().count() for layout in (EVENTS, SUBMISSIONS)
    ] == counts
