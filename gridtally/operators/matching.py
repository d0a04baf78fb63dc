"""Match batch events to submissions and CPU ratings to build job records.

Events and submissions must be deduplicated by key; see ``dedup.first_received``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from gridtally.functions.identity import validity_window, parse_vo_fields
from gridtally.functions.text import MISSING
from gridtally.functions.times import EPOCH, timestamp_literal
from gridtally.model.tables import EVENT_KEY, SITE_MONTH
from gridtally.operators.as_of import join_intervals_by_slot, join_latest_intervals
from gridtally.operators.conform import IDENTITY_COLUMNS
from gridtally.operators.dedup import first_per_key
from gridtally.operators.summaries import with_usage_month
from gridtally.store.scratch import BROADCAST_LIMIT_BYTES, broadcast_if_small

# Event status codes.
PENDING, LOCAL, GRID = 0, 1, 2

_RATING_COLUMNS = ("service_level_type", "service_level")
_SUBMISSION_COLUMNS = ("ce", "global_user_name", "fqan", "arrival_seq")
_JOB_NAME_KEY = ("job_name", "site")
_EVENT_SLICE_KEY = (*EVENT_KEY, "site", "time_slice")

# Maximum rated hosts per site for slot-based matching, which uses one column per host.
_MAX_SLOTS = 16


def build_rating_periods(history: DataFrame) -> DataFrame:
    """Split each gateway's rating history into non-overlapping periods with one rating each.

    The rating is constant within a period, so matching does not need to search the history.
    Overlaps resolve to the latest rating, then the lowest type and level. The history grows with
    hardware changes, not job volume, and the result's size is checked before it is broadcast.

    ``lane`` is the zero-based index of a host within its site. ``host_periods`` lists all periods
    of a host and is populated only on its first period.
    """
    gateway_window = Window.partitionBy("site", "ce")
    ratings = history.filter("stop_time IS NULL OR stop_time > start_time").selectExpr(
        "site",
        "ce",
        "struct(start_time, upper(service_level_type) service_level_type, service_level) AS rating",
        "explode(array(start_time, stop_time)) AS cut",
    )
    # Number the boundaries, then explode each rating across the periods up to its end boundary.
    boundaries = ratings.withColumn(
        "first", dense_rank().over(gateway_window.orderBy(asc_nulls_last("cut")))
    )
    period_ratings = (
        boundaries.withColumn(
            "stop", F.max("first").over(Window.partitionBy("site", "ce", "rating"))
        )
        .withColumn("period", explode(sequence("first", "stop")))
        .withColumn("rating", expr("IF(period < stop, rating, NULL)"))
    )
    recency_key = _latest_first_sort_key(col("rating.start_time"))
    sort_key = when(isnotnull("rating"), struct(recency_key, "rating"))
    effective_ratings = (
        period_ratings.groupBy("site", "ce", "period")
        .agg(
            expr("max(IF(period = first, cut, NULL)) AS cut"),
            F.min(sort_key)["rating"].alias("rating"),
        )
        .withColumn("period_end", lead("cut").over(gateway_window.orderBy("period")))
        .filter("rating IS NOT NULL")
    )
    periods = effective_ratings.selectExpr(
        "site AS rated_site",
        "ce AS rated_host",
        "cut AS period_start",
        "period_end",
        "rating.start_time AS rated_since",
        *(f"rating.{name}" for name in _RATING_COLUMNS),
    )
    host_window = Window.partitionBy("rated_site", "rated_host")
    is_first_period = col("period_start") == F.min("period_start").over(host_window)
    period = struct("period_start", "period_end", "rated_since", *_RATING_COLUMNS)
    host_columns = {
        "lane": dense_rank().over(
            Window.partitionBy("rated_site").orderBy("rated_host")
        )
        - 1,
        "host_periods": when(is_first_period, collect_list(period).over(host_window)),
    }
    # Halve the limit: the size check excludes the arrays, which hold a second copy of each period.
    return broadcast_if_small(
        periods.withColumns(host_columns), BROADCAST_LIMIT_BYTES // 2
    )


def join_grid_jobs(
    events: DataFrame, submissions: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return events submitted through a rated gateway, enriched with user, VO and rating."""
    matched = _with_submission(events, submissions, periods).filter(
        "submission IS NOT NULL"
    )
    return _fill_missing_counts(matched.withColumns(_grid_fields()).drop("submission"))


def join_local_jobs(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Return events whose batch system has its own rating, attributed to their local group."""
    matched = _with_machine_rating(events, periods).filter("machine IS NOT NULL")
    return _fill_missing_counts(matched.withColumns(_local_fields()).drop("machine"))


def classify_events(
    events: DataFrame,
    submissions: DataFrame,
    periods: DataFrame,
    local_jobs: bool = True,
) -> DataFrame:
    """Add ``status`` to all events and job fields to matched ones, preferring grid over local."""
    matched = _with_machine_rating(
        _with_submission(events, submissions, periods), periods
    )
    is_grid = isnotnull("submission")
    is_local = isnotnull("machine") & lit(local_jobs)
    grid, local = _grid_fields(), _local_fields()
    fields = {
        name: when(is_grid, grid[name]).when(is_local, local[name]) for name in grid
    }
    status = when(is_grid, GRID).when(is_local, LOCAL).otherwise(PENDING)
    classified = matched.withColumns({**fields, "status": status})
    return _fill_missing_counts(classified.drop("submission", "machine"))


def explain_pending_events(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Aggregate pending events by machine, month and the reason they are unmatched.

    If ``unrated_gateway`` is set, only its rating is missing; otherwise the submission is missing.
    """
    pending = events.filter(col("status") == PENDING)
    intervals = submissions.withColumns(validity_window("submitted_at")).selectExpr(
        "site", "lrms_id AS job_name", "valid_from", "valid_until", "ce"
    )
    event_times = pending.select("site", *EVENT_KEY, "wall_duration")
    candidates = join_latest_intervals(
        event_times, intervals, _JOB_NAME_KEY, at="end_time", per="ce"
    )
    matched = first_per_key(
        candidates, _EVENT_SLICE_KEY, desc("match.valid_from"), "match.ce"
    )
    return (
        with_usage_month(matched)
        .groupBy(*SITE_MONTH, "machine_name", col("match.ce").alias("unrated_gateway"))
        .agg(
            count("*").alias("events"),
            F.sum(zeroifnull("wall_duration")).alias("wall_duration"),
        )
    )


def _with_submission(
    events: DataFrame, submissions: DataFrame, periods: DataFrame
) -> DataFrame:
    """Add ``submission``: the job's latest submission whose gateway is rated at ``end_time``.

    Schedulers reuse job names, so one name can have any number of events and submissions.
    The latest submission per gateway is a candidate, and only rated candidates can be selected.
    """
    intervals = submissions.withColumns(validity_window("submitted_at")).selectExpr(
        "site", "lrms_id AS job_name", "valid_from", "valid_until", *_SUBMISSION_COLUMNS
    )
    num_slots = (periods.agg(F.max("lane")).first()[0] or 0) + 1
    if num_slots > _MAX_SLOTS:
        return _match_submissions_by_row(events, intervals, periods)
    return _match_submissions_by_slot(events, intervals, periods, num_slots)


def _match_submissions_by_slot(
    events: DataFrame, intervals: DataFrame, periods: DataFrame, num_slots: int
) -> DataFrame:
    """Rank candidate submissions within each event's row, so events are sorted only once.

    Each submission includes its gateway's rating periods that overlap its validity window.
    """
    hosts = periods.filter("host_periods IS NOT NULL").selectExpr(
        "rated_site AS site", "rated_host AS ce", "lane", "host_periods"
    )
    overlap_condition = (
        "p.period_start < valid_until AND coalesce(valid_from < p.period_end, true)"
    )
    rated = intervals.join(hosts, ["site", "ce"]).withColumn(
        "host_periods", expr(f"filter(host_periods, p -> {overlap_condition})")
    )
    # Pack the payload into one struct so the sort does not handle each column separately.
    payload_columns = events.drop(*_JOB_NAME_KEY, "end_time").columns
    packed = events.select(
        *_JOB_NAME_KEY, "end_time", struct(payload_columns).alias("_event")
    )
    joined = join_intervals_by_slot(
        packed, rated, _JOB_NAME_KEY, at="end_time", lanes=num_slots
    )
    best_match = array_min(flatten(transform("matches", _rated_candidates)))[
        "submission"
    ]
    matched = joined.select(
        *_JOB_NAME_KEY, "end_time", "_event.*", best_match.alias("submission")
    )
    return matched.select(*events.columns, "submission")


def _rated_candidates(match: Column) -> Column:
    """Pair a submission with its rating at ``end_time``, if any, as an array of sortable structs."""

    def build_candidate(period: Column) -> Column:
        submission = struct(
            *(match[name].alias(name) for name in _SUBMISSION_COLUMNS),
            *(period[name].alias(name) for name in _RATING_COLUMNS),
        )
        sort_keys = (
            _latest_first_sort_key(match["valid_from"]),
            _latest_first_sort_key(period["rated_since"]),
            period["service_level_type"],
        )
        return struct(*sort_keys, submission.alias("submission"))

    def contains_end_time(period: Column) -> Column:
        return _ends_within(period["period_start"], period["period_end"])

    return transform(
        F.filter(match["host_periods"], contains_end_time), build_candidate
    )


def _match_submissions_by_row(
    events: DataFrame, intervals: DataFrame, periods: DataFrame
) -> DataFrame:
    """Rank candidates as separate rows. Needs three sorts but supports any number of gateways."""
    candidates = join_latest_intervals(
        events, intervals, _JOB_NAME_KEY, at="end_time", per="ce"
    )
    best_matches = first_per_key(
        _with_period(candidates, periods, "match.ce = rated_host"),
        _EVENT_SLICE_KEY,
        isnull("rated_host"),
        desc("match.valid_from"),
        desc("rated_since"),
        "service_level_type",
        "rated_host",
    )
    submission = when(isnotnull("rated_host"), struct("match.*", *_RATING_COLUMNS))
    return best_matches.select(*events.columns, submission.alias("submission"))


def _with_machine_rating(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``machine``: the batch system's own rating, looked up by ``machine_name``."""
    ratings = periods.withColumn("machine", struct(*_RATING_COLUMNS))
    rated = _with_period(events, ratings, "machine_name = rated_host")
    return rated.select(*events.columns, "machine")


def _with_period(
    events: DataFrame, periods: DataFrame, host_condition: str
) -> DataFrame:
    """Left join the period containing ``end_time``, on site and the SQL ``host_condition``."""
    join_condition = expr(f"site = rated_site AND {host_condition}")
    return events.join(
        periods,
        join_condition & _ends_within(col("period_start"), col("period_end")),
        "left",
    )


def _grid_fields() -> dict[str, Column]:
    identity_fields = {
        "global_user_name": "submission.global_user_name",
        **parse_vo_fields("submission.fqan"),
    }
    return {
        "infrastructure_type": lit("grid"),
        "submit_host": col("submission.ce"),
        "fqan": col("submission.fqan"),
        "submission_seq": col("submission.arrival_seq"),
        **{
            name: coalesce(value, lit(MISSING))
            for name, value in identity_fields.items()
        },
        **{name: col(f"submission.{name}") for name in _RATING_COLUMNS},
    }


def _local_fields() -> dict[str, Column]:
    return {
        "infrastructure_type": lit("local"),
        "fqan": lit(None).cast("string"),
        "submission_seq": lit(None).cast("long"),
        **dict.fromkeys(("submit_host", *IDENTITY_COLUMNS), lit(MISSING)),
        "vo": coalesce("local_user_group", lit(MISSING)),
        **{name: col(f"machine.{name}") for name in _RATING_COLUMNS},
    }


def _fill_missing_counts(jobs: DataFrame) -> DataFrame:
    return jobs.fillna(0, ["processors", "node_count"])


def _latest_first_sort_key(timestamp: Column) -> Column:
    """Return an ascending sort key that puts the latest timestamp first."""
    return timestamp_literal(EPOCH) - timestamp


def _ends_within(start: Column, end: Column) -> Column:
    """Check whether ``end_time`` is in ``[start, end)``. A null ``end`` is unbounded."""
    end_time = col("end_time")
    return (start <= end_time) & (end.isNull() | (end_time < end))
