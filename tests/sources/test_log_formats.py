"""Test each log parser on sample lines, and against the reference parser on corrupted lines."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from gridtally.model import inputs
from gridtally.sources.log_formats import LogFormat, built_in_formats, judge
from gridtally.sources.log_lines import ingest_logs, ingest_mixed_logs
from tests.plain import logs as plain
from tests.samples import LINES
from tests.support import assert_same_rows, make_corrupted_copies, table, values

USAGE_COLUMNS = ("wall_duration", "cpu_duration", "memory_real", "memory_virtual")
ALLOCATION_COLUMNS = ("processors", "node_count")


def make_log_lines(spark, *lines, log_format=None, **options):
    rows = (
        {"line_id": line_id, "line_text": line} for line_id, line in enumerate(lines)
    )
    defaults = {
        "site": "A",
        "log_format": log_format,
        "parser_options": options or None,
    }
    return table(spark, inputs.LOG_LINES, rows, **defaults)


def parse(spark, name, *lines, formats=None, **options):
    return ingest_logs(
        make_log_lines(spark, *lines or [LINES[name]], **options), name, formats
    )


@pytest.mark.parametrize(
    ("name", "options", "expected"),
    [
        ("pbs", {}, (14404, 8124, 2048, 4096, 0, 0)),
        ("pbs", {"mpi": True}, (14404, 8124, 2048, 4096, 4, 2)),
        ("lsf", {"mpi": True}, (544, 294, 3100, 0, 3, 2)),
        ("lsf", {"scale_host_factor": True}, (1795, 972, 3100, 0, 0, 0)),
        ("sge", {"mpi": True}, (101, 91, 223, 3017, 8, 0)),
        ("slurm", {}, (95053, 66, 449024, None, 4, 2)),
    ],
)
def test_parses_resource_usage_of_completed_job(spark, name, options, expected):
    assert values(
        parse(spark, name, **options), *USAGE_COLUMNS, *ALLOCATION_COLUMNS
    ) == [expected]


def test_htcondor_multiplier_is_optional(spark):
    parsed_df = parse(
        spark,
        "htcondor",
        *(LINES["htcondor"] + suffix for suffix in ("", "|", "|1.5", "|x")),
    )
    expected = [(0, 19, 26), (1, 19, 26), (2, 28, 39), (3, None, None)]
    assert values(parsed_df, "line_id", "wall_duration", "cpu_duration") == expected


def test_grid_engine_durations_are_rounded_before_scaling(spark):
    hosts = [("A", "n1", 2.0, None), ("B", "n1", 9.0, 9.0)]
    multipliers_df = spark.createDataFrame(
        hosts, ["site", "host", "cputmult", "wallmult"]
    )
    parsed_df = parse(spark, "sge", formats=built_in_formats(multipliers_df))
    assert values(parsed_df, "wall_duration", "cpu_duration") == [(101, 182)]


def test_grid_engine_milliseconds_are_rounded(spark):
    line = LINES["sge"].replace("1709280100", "1709280100500")
    parsed_df = parse(spark, "sge", line, ms_timestamps=True)
    assert values(parsed_df, "end_time") == [datetime(2024, 3, 1, 8, 1, 41)]


@pytest.mark.parametrize(
    ("zone", "start"),
    [("Asia/Tokyo", datetime(2024, 2, 29, 23)), ("Nowhere/Town", None)],
)
def test_slurm_timestamps_use_site_time_zone(spark, zone, start):
    assert values(parse(spark, "slurm", time_zone=zone), "start_time") == [start]


def test_gateway_attributes_usage_to_first_fqan(spark):
    validity_window = datetime(2024, 2, 29, 7, 0, 58), datetime(2024, 3, 29, 7, 0, 58)
    actual = values(
        parse(spark, "gateway"), "vo", "vo_role", "valid_from", "valid_until"
    )
    assert actual == [("vo1", "Role=pilot", *validity_window)]


def test_parses_lsf_line_with_very_long_script(spark):
    line = LINES["lsf"].replace('run ""x"" 7', 'echo ""1"" 2;' * 50_000)
    assert values(parse(spark, "lsf", line), "cpu_duration") == [294]


@pytest.mark.parametrize("name", LINES)
def test_matches_reference_parser_on_corrupted_lines(spark, name):
    options = {"mpi": True, "scale_host_factor": True, "time_zone": "Europe/Berlin"}
    corrupt_df = make_log_lines(
        spark,
        "",
        *make_corrupted_copies([LINES[name]], 3000),
        log_format=name,
        **options,
    )
    expected = (
        plain.parse_line(row.asDict(recursive=True), {}) for row in corrupt_df.collect()
    )
    assert_same_rows(
        ingest_logs(corrupt_df, name).drop("reason", "parser_options"), expected
    )


def test_lines_with_unknown_format_are_marked_failed(spark):
    mixed_df = make_log_lines(spark, LINES["pbs"], log_format="other").union(
        make_log_lines(spark, LINES["pbs"])
    )
    ingested_df = ingest_mixed_logs(mixed_df, built_in_formats()[:1])
    assert (
        values(ingested_df, "outcome", "reason")
        == [("failed", "unknown log format")] * 2
    )


def names_only(rows):
    day = expr("TIMESTAMP_NTZ '2024-01-01'")
    events_df = rows.withColumns(
        {"job_name": col("line_text"), "start_time": day, "end_time": day}
    )
    return judge(events_df, {"no name": col("job_name") == ""})


def test_custom_format_returns_full_event_schema(spark):
    parsed_df = parse(spark, "own", "job1", "", formats=[LogFormat("own", names_only)])
    assert parsed_df.dtypes == parse(spark, "htcondor").dtypes
    assert values(parsed_df, "outcome", "job_name") == [
        ("failed", None),
        ("parsed", "job1"),
    ]


@pytest.mark.parametrize(
    ("name", "step", "complaint"),
    [
        ("other", names_only, "Unknown log format"),
        ("own", lambda rows: names_only(rows).drop("end_time"), "end_time is absent"),
        (
            "own",
            lambda rows: names_only(rows).withColumn("queue", lit(1)),
            "queue is int",
        ),
    ],
)
def test_rejects_unknown_format_or_invalid_output_schema(spark, name, step, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse(spark, name, "job1", formats=[LogFormat("own", step)])
