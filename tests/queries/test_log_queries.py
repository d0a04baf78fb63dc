"""Tests comparing log and site feed queries with the row-by-row reference implementation."""

from collections import Counter, defaultdict

import pytest

from gridtally.queries import logs, site, site_sql
from tests.plain import feeds as plain_feeds
from tests.plain import logs as plain_logs
from tests.support import assert_matches_sql, assert_same_rows

FILE = ("site", "machine_name", "file_path")


def read_lines(folder, log_format=None):
    multipliers = plain_feeds.parse_host_multipliers(folder.rows("site_feeds"))
    return [
        plain_logs.parse_line(row, multipliers, log_format)
        for row in folder.rows("log_lines")
    ]


def count_by(columns, lines, **predicates):
    counts = defaultdict(Counter)
    for line in lines:
        counts[tuple(line[name] for name in columns)].update(
            {name: int(predicate(line)) for name, predicate in predicates.items()}
        )
    return [{**dict(zip(columns, key)), **count} for key, count in counts.items()]


@pytest.mark.parametrize("log_format", plain_logs.FORMATS)
def test_parsed_lines_match_reference(spark, folder, log_format):
    parsed_df = getattr(logs, f"parse_{log_format}_log")(spark, folder.path)
    expected = (line for line in read_lines(folder) if line["log_format"] == log_format)
    assert_same_rows(parsed_df.drop("reason"), expected)
    assert parsed_df.filter("(outcome = 'failed') != (reason IS NOT NULL)").isEmpty()


def test_outcomes_are_counted_per_file(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "new_folder", lambda *_: str(tmp_path / "failures"))
    expected = count_by(
        (*FILE, "log_format"),
        read_lines(folder),
        total_lines=lambda line: True,
        parsed_lines=lambda line: line["outcome"] == "parsed",
        ignored_lines=lambda line: line["outcome"] == "ignored",
        failed_lines=lambda line: line["outcome"] == "failed",
    )
    assert_same_rows(logs.report_ingest_quality(spark, folder.path), expected)
    failures_df = logs.report_parse_failures(spark, folder.path)
    written_df = spark.read.parquet(str(tmp_path / "failures"))
    assert_same_rows(failures_df, (row.asDict() for row in written_df.collect()))
    group_keys = (*FILE, "log_format")
    per_file_df = (
        failures_df.groupBy(*group_keys).sum().toDF(*group_keys, "failed_lines")
    )
    assert_same_rows(per_file_df, (row for row in expected if row["failed_lines"]))


def test_profiling_tries_every_format_on_every_line(spark, folder):
    parsed_by_format = {name: read_lines(folder, name) for name in plain_logs.FORMATS}
    lines = [
        {
            **row,
            **{
                name: parsed[i]["outcome"] == "parsed"
                for name, parsed in parsed_by_format.items()
            },
        }
        for i, row in enumerate(folder.rows("log_lines"))
    ]
    predicates = {
        f"{name}_lines": lambda line, name=name: line[name] for name in parsed_by_format
    }
    expected = count_by(FILE, lines, total_lines=lambda line: True, **predicates)
    assert_same_rows(logs.profile_log_formats(spark, folder.path), expected)


def test_cpu_report_from_raw_lines(spark, folder):
    parsed_lines = [
        {**line, "arrival_seq": line["line_id"]}
        for line in read_lines(folder)
        if line["outcome"] == "parsed"
    ]
    assert_matches_sql(
        logs.logs_to_cpu_report(spark, folder.path),
        folder,
        site_sql.GRID_CPU,
        batch_events=(line for line in parsed_lines if line["log_format"] != "gateway"),
        submissions=(line for line in parsed_lines if line["log_format"] == "gateway"),
    )


def test_host_multipliers_match_reference(spark, folder):
    expected = (
        {"site": site_name, "host": host, **multipliers}
        for site_name, hosts in plain_feeds.parse_host_multipliers(
            folder.rows("site_feeds")
        ).items()
        for host, multipliers in hosts.items()
    )
    assert_same_rows(logs.extract_host_multipliers(spark, folder.path), expected)


def test_directory_benchmarks_match_reference(spark, folder):
    resolved_df = site.resolve_directory_benchmarks(spark, folder.path)
    ratings = plain_feeds.parse_directory_ratings(folder.rows("site_feeds"))
    assert_same_rows(
        resolved_df, (dict(zip(resolved_df.columns, k + v)) for k, v in ratings.items())
    )


def test_benchmark_history_and_downstream_summaries_match_reference(spark, folder):
    history = plain_feeds.update_history(
        folder.rows("spec_history"), folder.rows("site_feeds")
    )
    assert_same_rows(site.update_benchmark_history(spark, folder.path), history)
    summaries_df = site.run_site_accounting(spark, folder.path)
    assert_matches_sql(
        summaries_df, folder, site_sql.SITE_SUMMARIES, spec_history=history
    )
