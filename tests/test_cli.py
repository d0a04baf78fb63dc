"""End-to-end CLI tests, from site logs to the central report."""

import json

import pyarrow.parquet as pq
import pytest

from gridtally.cli import main
from tests.samples import LINES, feeds, make_jobs
from tests.support import sample_folder


def run(command):
    main(command.split())


def test_pipeline_from_site_logs_to_central_report(spark, tmp_path):
    logs, site, central, out = (
        tmp_path / name for name in ("logs", "site", "central", "out")
    )
    logs.mkdir()
    with open(tmp_path / "folders.json", "w") as config_file:
        for source_id, name in enumerate(("htcondor", "gateway")):
            (logs / f"{name}.log").write_text(LINES[name])
            source = {"source_id": source_id, "site": "A", "machine_name": "batch"}
            read_options = {
                "folder": str(logs),
                "log_format": name,
                "name_prefix": name,
            }
            print(json.dumps(source | read_options), file=config_file)
    feeds(spark, ("manual_spec", "ce1,HEPSPEC,3600")).write.parquet(f"{tmp_path}/feeds")
    (tmp_path / "grid.args").write_text("--header-prefix\nOURS\n")

    run(f"parse {site} {tmp_path}/folders.json")
    run(
        f"account {site} --feeds {tmp_path}/feeds --outgoing {out} @{tmp_path}/grid.args"
    )
    run(f"load {central} {out} --files-from /O=Grid/CN=A @{tmp_path}/grid.args")
    run(f"summarise {central} cpu")
    for report in ("user_usage", "sync_reconciliation"):
        run(f"report {central} {report} --to {tmp_path}/{report}")

    (usage,) = pq.read_table(tmp_path / "user_usage").to_pylist()
    assert (usage["global_user_name"], usage["normalised_cpu_hours"]) == (
        "/O=Grid/CN=User One",
        26,
    )
    assert pq.read_table(tmp_path / "sync_reconciliation")["state"].to_pylist() == [
        "ok"
    ]


def test_central_warehouse_maintenance_commands(spark, tmp_path, capsys):
    data_dir = sample_folder("sf0.001").path
    central = tmp_path / "central"
    as_of_option = "--as-of 2024-06-15T02:00+02:00"
    run(f"import {central} {data_dir} jobs cloud_records")
    run(f"migrate {central} {data_dir}/legacy_jobs.parquet --months 3 {as_of_option}")
    run(f"expire {central} --months 1 {as_of_option}")
    assert set(pq.read_table(central / "jobs")["end_month"].to_pylist()) == {5, 6}

    run(
        f"unload {central} jobs {tmp_path}/gap --gap 2024-05-01 2024-05-31 --xml {as_of_option}"
    )
    run(f"relay {central} {tmp_path}/relay {as_of_option}")
    run(f"publishers {data_dir}/site_feeds.parquet {tmp_path}/trusted")
    assert all(
        any((tmp_path / name).rglob("part-*.txt"))
        for name in ("gap", "relay", "trusted")
    )

    run(f"anonymise {central} {tmp_path}/shared")
    assert "user_id" in pq.read_table(tmp_path / "shared").column_names
    run(
        f"status {central} {data_dir}/queue_messages.parquet --outgoing {tmp_path}/relay"
    )
    stdout = capsys.readouterr().out
    assert "incoming" in stdout and "outgoing" in stdout


def test_nonexistent_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run(f"report {tmp_path}/mistyped site_vo_cpu")
    assert not any(tmp_path.iterdir())


def test_stream_command_processes_inbox(spark, tmp_path):
    make_jobs(spark, {}).write.parquet(f"{tmp_path}/inbox/job_records")
    run(f"stream {tmp_path}/central summarise {tmp_path}/inbox")
    assert pq.read_table(tmp_path / "central/job_summaries")[
        "number_of_jobs"
    ].to_pylist() == [1]
