"""Tests for matching events with submissions and ratings."""

import random
from datetime import datetime, timedelta

import pytest

from gridtally.model.tables import EVENTS, SUBMISSIONS
from gridtally.operators import matching
from gridtally.operators.dedup import first_received
from gridtally.operators.matching import GRID, LOCAL, PENDING, build_rating_periods
from gridtally.queries import site_sql
from tests.samples import make_events, ratings, make_submissions
from tests.support import assert_matches_sql, sample_folder, values


def test_match_window_spans_one_day_before_to_four_weeks_after_submission(spark):
    end_times = [
        "2024-01-08 23:59:59",
        "2024-01-09",
        "2024-02-06 23:59:59",
        "2024-02-07",
    ]
    jobs_df = matching.join_grid_jobs(
        make_events(spark, *({"end_time": end} for end in end_times)),
        make_submissions(spark, {"submitted_at": "2024-01-10"}),
        build_rating_periods(ratings(spark, {})),
    )
    assert values(jobs_df, "end_time") == [
        datetime.fromisoformat(end) for end in end_times[1:3]
    ]


def test_job_ending_on_period_boundary_uses_new_rating(spark):
    history_df = ratings(
        spark,
        {"stop_time": "2024-03-10"},
        {"start_time": "2024-03-10", "service_level": 12},
    )
    periods_df = build_rating_periods(history_df)
    jobs_df = matching.join_grid_jobs(
        make_events(spark, {}), make_submissions(spark, {}), periods_df
    )
    assert values(jobs_df, "service_level") == [12]


def test_matches_earlier_submission_when_later_one_has_unrated_gateway(spark):
    submissions_df = make_submissions(
        spark, {"submitted_at": "2024-03-01"}, {"ce": "unrated"}
    )
    jobs_df = matching.join_grid_jobs(
        make_events(spark, {}), submissions_df, build_rating_periods(ratings(spark, {}))
    )
    assert values(jobs_df, "submit_host", "vo", "global_user_name") == [
        ("ce1", "vo1", "None")
    ]


def test_grid_takes_precedence_over_local_and_pending_events_are_explained(spark):
    other_machine_rows = ({"job_name": name, "machine_name": "other"} for name in "34")
    events_df = make_events(
        spark, {}, {"job_name": "2", "local_user_group": "g"}, *other_machine_rows
    )
    submissions_df = make_submissions(spark, {}, {"lrms_id": "3", "ce": "new"})
    periods_df = build_rating_periods(ratings(spark, {}, {"ce": "batch"}))
    classified_df = matching.classify_events(events_df, submissions_df, periods_df)
    expected = [
        ("1", GRID, "vo1"),
        ("2", LOCAL, "g"),
        ("3", PENDING, None),
        ("4", PENDING, None),
    ]
    assert values(classified_df, "job_name", "status", "vo") == expected
    pending_df = matching.explain_pending_events(classified_df, submissions_df)
    assert values(pending_df, "unrated_gateway", "events") == [(None, 1), ("new", 1)]
    grid_only_df = matching.classify_events(
        events_df, submissions_df, periods_df, local_jobs=False
    )
    assert values(grid_only_df, "status") == [PENDING, PENDING, PENDING, GRID]


def test_reused_job_name_with_rating_gaps_matches_reference_sql(spark):
    rng = random.Random(3)

    def random_day():
        return datetime(2023, 1, 1) + timedelta(days=rng.randrange(300))

    def make_rating(ce, level_type):
        start = random_day()
        stop = rng.choice([start + timedelta(days=rng.randrange(-5, 40))] * 5 + [None])
        return {
            "ce": ce,
            "service_level_type": level_type,
            "start_time": start,
            "stop_time": stop,
        }

    rating_keys = [
        (ce, level_type) for ce in "abcd" for level_type in ("si2k", "Si2k", "HEPSPEC")
    ]
    history_df = ratings(
        spark,
        *(
            {**make_rating(*key), "service_level": i}
            for i, key in enumerate(rating_keys)
        ),
    )
    events_df = make_events(spark, *({"end_time": random_day()} for _ in range(600)))
    submission_rows = (
        {"submitted_at": random_day(), "ce": rng.choice("abcde")} for _ in range(200)
    )
    submissions_df = make_submissions(
        spark, *({**row, "fqan": f"/vo{i}"} for i, row in enumerate(submission_rows))
    )
    jobs_df = matching.join_grid_jobs(
        first_received(events_df, EVENTS),
        first_received(submissions_df, SUBMISSIONS),
        build_rating_periods(history_df),
    )
    input_tables = {
        "batch_events": events_df,
        "submissions": submissions_df,
        "spec_history": history_df,
    }
    columns = "end_time, submit_host, vo, service_level"
    assert_matches_sql(
        jobs_df.select(columns.split(", ")),
        sample_folder("sf0.001"),
        f"SELECT {columns} FROM ({site_sql.GRID_JOBS})",
        **{name: df.toArrow().to_pylist() for name, df in input_tables.items()},
    )


def test_period_count_scales_linearly_with_history(spark):
    def make_rating(gateway, period):
        start = datetime(2023, 1, 1) + timedelta(days=period * 10, hours=gateway)
        return {
            "ce": f"ce{gateway}",
            "start_time": start,
            "stop_time": start + timedelta(days=10),
        }

    history_df = ratings(
        spark,
        *(
            make_rating(gateway, period)
            for gateway in range(20)
            for period in range(10)
        ),
    )
    assert build_rating_periods(history_df).count() == 200


@pytest.mark.parametrize("gateways", [3, 40])
def test_breaks_ties_by_latest_rating_then_type_then_gateway(spark, gateways):
    names = [f"ce{i:02}" for i in range(gateways)]
    history_df = ratings(
        spark,
        *(
            {"ce": name, "start_time": "2024-01-01", "service_level_type": "Si2k"}
            for name in names
        ),
        {"ce": names[-2], "start_time": "2024-03-05", "service_level_type": "Si2k"},
        {"ce": names[-2], "start_time": "2024-03-08", "service_level_type": "Si2k"},
        {"ce": names[-1], "start_time": "2024-03-08", "service_level_type": "HEPSPEC"},
    )
    events_df = make_events(
        spark, *({"end_time": f"2024-03-0{day}"} for day in (4, 5, 8))
    )
    submissions_df = make_submissions(
        spark, *({"ce": name, "submitted_at": "2024-03-01"} for name in names)
    )
    jobs_df = matching.join_grid_jobs(
        events_df, submissions_df, build_rating_periods(history_df)
    )
    matched_hosts = [host for _, host in values(jobs_df, "end_time", "submit_host")]
    assert matched_hosts == [names[0], names[-2], names[-1]]


def test_events_stay_pending_without_ratings(spark):
    input_dfs = make_events(spark, {}), make_submissions(spark, {})
    classified_df = matching.classify_events(
        *input_dfs, build_rating_periods(ratings(spark))
    )
    assert values(classified_df, "status") == [PENDING]


def test_events_are_sorted_only_once(spark, capsys):
    periods_df = build_rating_periods(ratings(spark, {}, {"ce": "ce2"}))
    matching.classify_events(
        make_events(spark, {}), make_submissions(spark, {}), periods_df
    ).explain()
    assert capsys.readouterr().out.count("- Sort ") == 1
