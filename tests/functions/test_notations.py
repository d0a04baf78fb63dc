"""Tests for the column expressions, covering typical inputs and edge cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from gridtally.functions import identity, numbers, resources, text, times

NEW_YEAR_EPOCH = 1_704_067_200

# Each case is (parser, expected result by input, inputs that parse to null).
PARSER_CASES = {
    "integer": (
        numbers.integer,
        {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
        ["", " 7", "7\n", "7.0", "1e3", "٣", str(2**63)],
    ),
    "number": (
        numbers.number,
        {"-1.50": -1.5, "3": 3.0},
        ["1d", "NaN", ".5", "5.", "1e3"],
    ),
    "rating": (
        lambda column: numbers.number(column, "decimal(10,3)"),
        {"1.0005": Decimal("1.001"), "-1.0005": Decimal("-1.001")},
        ["10000000", "9999999.9995"],
    ),
    "clock": (
        times.clock_seconds,
        {
            "1-02:24:13": 95053,
            "100:0:4": 360004,
            "01:05.753": 66,
            "0:0.5": 1,
            "0:0.499": 0,
        },
        ["01:05", "1:02:03.5", "-1:00:00", "9" * 20 + ":00:00"],
    ),
    "ISO duration": (
        times.iso_duration_seconds,
        {
            "P1Y": 31536000,
            "P1M": 2628000,
            "P1W": 604800,
            "PT1H2M4,567S": 3725,
            "PT9S": 9,
        },
        ["1D", "PT-5S", "P1H", "PT1.5M", f"PT{2**63}S"],
    ),
    "ISO time": (
        times.iso_epoch,
        dict.fromkeys(
            (
                "2024-01-01 00:00:00",
                "20240101T000000Z",
                "2024-01-01T01:30:00.999+01:30",
            ),
            NEW_YEAR_EPOCH,
        ),
        ["2024", "2024-01-01", "2023-02-29T00:00:00", "2024-01-01T24:00:00"],
    ),
    "local time": (
        lambda column: times.parse_local_to_epoch(column, lit("Europe/Berlin")),
        {
            "2024-01-01T01:00:00": NEW_YEAR_EPOCH,
            "2023-10-29T02:30:00": 1_698_539_400,
            "2024-03-31T02:30:00": 1_711_848_600,
        },
        ["Unknown", "2024-01-01 01:00:00"],
    ),
    "memory": (
        resources.memory_kb,
        {"28K": 28, "438.50M": 449024, "0.9K": 0, "1P": 1024**4},
        ["", "0", "5k", "5KB", "KK", "99999999999P"],
    ),
    "null token": (
        text.null_if_token,
        {"nulls": "nulls", " ": " "},
        ["", "NONE", "Null"],
    ),
    "certificate name": (
        identity.is_valid_dn,
        {"/a/b": True, "/a,b/c": True, "/a": False, "# /a/b": False, "/a, /b": False},
        [],
    ),
}


def read(spark, texts, parser):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


@pytest.mark.parametrize("notation", PARSER_CASES)
def test_parser_returns_expected_value_or_null(spark, notation):
    parser, parsed_values, null_cases = PARSER_CASES[notation]
    expected = parsed_values | dict.fromkeys([*null_cases, None])
    assert read(spark, expected, parser) == expected


def test_parses_vo_group_and_role(spark):
    expected = {
        "/a/b/role=x": ("a", "/a/b", "role=x"),
        "/a//b/": ("a", "/a/b", "None"),
        "/a/Role=p/Capability=NULL;/z": ("a", "/a", "Role=p"),
        "/ROLE=p/b": ("ROLE=p", "", "ROLE=p"),
        "//a": ("", "/a", "None"),
        "plain;/a": ("plain", None, None),
        " /a": (" /a", None, None),
        None: (None, None, None),
    }
    assert (
        read(spark, expected, lambda c: struct(*identity.parse_vo_fields(c).values()))
        == expected
    )


def test_counts_nodes_and_cores(spark):
    expected = {
        "n/4+n/5+n/6+n/7": (1, 4),
        "n/0-1,5,11+m-2/3": (2, 5),
        "n/3-1": (1, None),
        "n": (None, None),
        "n/0+": (None, None),
    }
    counts = read(
        spark, expected, lambda c: struct(*resources.count_nodes_and_cores(c).values())
    )
    assert counts == expected


def test_division_rounds_ties_away_from_zero_at_any_magnitude(spark):
    expected = {"1800": 1, "1799": 0, "-1800": -1, str(3600 * 10**30 + 1799): 10**30}
    hours = read(
        spark, expected, lambda c: numbers.divide_half_up(c.cast("decimal(38,0)"), 3600)
    )
    assert hours == expected


def test_from_epoch_supports_years_1_to_9999(spark):
    boundaries = {
        "-62135596800": datetime.min,
        "253402300799": datetime.max.replace(microsecond=0),
    }
    expected = boundaries | {"-62135596801": None, "253402300800": None}
    formatted = read(
        spark,
        expected,
        lambda c: times.format_timestamp(times.from_epoch(c.cast("long"))),
    )
    assert formatted == {
        seconds: timestamp and str(timestamp) for seconds, timestamp in expected.items()
    }


def test_month_start_crosses_year_boundary():
    assert times.month_start(date(2024, 1, 31), months_back=1) == datetime(2023, 12, 1)
