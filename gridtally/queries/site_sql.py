"""DuckDB reference SQL for a site's jobs, written as plain joins."""

from gridtally.queries.stores_sql import (
    STORED_EVENTS,
    STORED_SUBMISSIONS,
    VO_FIELDS_FROM_FQAN,
)
from gridtally.queries.usage_sql import AGGREGATE_SUMMARY_HOURS, AGGREGATE_JOBS

_RATING_JOIN_CONDITION = """
rating.site = event.site AND rating.start_time <= event.end_time
AND (rating.stop_time IS NULL OR event.end_time < rating.stop_time)
"""

_RATING_AND_USAGE = """
upper(service_level_type) AS service_level_type, service_level, event.start_time, wall_duration,
cpu_duration, coalesce(processors, 0) AS processors, coalesce(node_count, 0) AS node_count
"""

FQAN_USES = f"""
SELECT fqan, vo, vo_group, vo_role, count(*) AS uses
FROM (
    SELECT fqan FROM submissions UNION ALL SELECT fqan FROM vm_records
    UNION ALL SELECT user_fqan FROM legacy_jobs
), {VO_FIELDS_FROM_FQAN}
WHERE fqan IS NOT NULL
GROUP BY ALL
"""

GRID_JOBS = f"""
SELECT machine_name, job_name, end_time, event.site, submission.ce AS submit_host, fqan,
       global_user_name, vo, vo_group, vo_role, 'grid' AS infrastructure_type, {_RATING_AND_USAGE}
FROM ({STORED_EVENTS}) AS event
JOIN ({STORED_SUBMISSIONS}) AS submission ON submission.site = event.site AND lrms_id = job_name
    AND valid_from <= end_time AND end_time < valid_until
JOIN spec_history AS rating ON rating.ce = submission.ce AND {_RATING_JOIN_CONDITION}
QUALIFY row_number() OVER (
    PARTITION BY machine_name, job_name, end_time
    ORDER BY submitted_at DESC, rating.start_time DESC, upper(rating.service_level_type),
             rating.ce, service_level
) = 1
"""

LOCAL_JOBS = f"""
SELECT machine_name, job_name, end_time, event.site, 'None' AS submit_host, NULL::VARCHAR AS fqan,
       'None' AS global_user_name, coalesce(local_user_group, 'None') AS vo, 'None' AS vo_group,
       'None' AS vo_role, 'local' AS infrastructure_type, {_RATING_AND_USAGE}
FROM ({STORED_EVENTS}) AS event
JOIN spec_history AS rating ON rating.ce = machine_name AND {_RATING_JOIN_CONDITION}
QUALIFY row_number() OVER (
    PARTITION BY machine_name, job_name, end_time
    ORDER BY rating.start_time DESC, upper(rating.service_level_type), service_level
) = 1
"""

SITE_JOBS = f"""
FROM (SELECT *, 2 AS status FROM ({GRID_JOBS}) UNION ALL SELECT *, 1 FROM ({LOCAL_JOBS}))
QUALIFY status = max(status) OVER (PARTITION BY machine_name, job_name, end_time)
"""

_EVENTS_WITH_JOBS = f"""
SELECT machine_name, job_name, end_time, event.site, event.wall_duration,
       coalesce(status, 0) AS status, submit_host, vo, service_level
FROM ({STORED_EVENTS}) AS event
LEFT JOIN ({SITE_JOBS}) USING (machine_name, job_name, end_time)
"""

EVENT_STATUSES = (
    f"SELECT * EXCLUDE (submit_host, vo, service_level) FROM ({_EVENTS_WITH_JOBS})"
)

GRID_CPU = f"WITH jobs AS ({GRID_JOBS}), summaries AS ({AGGREGATE_JOBS}) {AGGREGATE_SUMMARY_HOURS}"

PENDING_EVENTS = f"""
SELECT site, year(end_time)::INT AS usage_year, month(end_time)::INT AS usage_month, machine_name,
       ce AS unrated_gateway, count(*) AS events,
       coalesce(sum(wall_duration), 0)::BIGINT AS wall_duration
FROM (
    SELECT event.*, ce
    FROM ({EVENT_STATUSES}) AS event
    LEFT JOIN ({STORED_SUBMISSIONS}) AS submission ON submission.site = event.site
        AND lrms_id = job_name AND valid_from <= end_time AND end_time < valid_until
    WHERE status = 0
    QUALIFY row_number() OVER (
        PARTITION BY machine_name, job_name, end_time ORDER BY submitted_at DESC, ce
    ) = 1
)
GROUP BY ALL
"""

SITE_SUMMARIES = f"""
WITH jobs AS ({SITE_JOBS})
SELECT * EXCLUDE (normalised_wall_duration, normalised_cpu_duration) FROM ({AGGREGATE_JOBS})
"""

_FIRST_RUN_FILTER = "update_time < TIMESTAMP '2024-01-01'"
_IN_RUN_ORDER = f"* REPLACE (row_number() OVER (ORDER BY NOT {_FIRST_RUN_FILTER}, arrival_seq) AS arrival_seq)"

STATUSES_AFTER_TWO_RUNS = f"""
WITH all_events AS (SELECT {_IN_RUN_ORDER} FROM batch_events),
all_submissions AS (SELECT {_IN_RUN_ORDER} FROM submissions),
run_1 AS (
    WITH batch_events AS (FROM all_events WHERE {_FIRST_RUN_FILTER}),
         submissions AS (FROM all_submissions WHERE {_FIRST_RUN_FILTER})
    {_EVENTS_WITH_JOBS}
),
run_2 AS (
    WITH batch_events AS (FROM all_events), submissions AS (FROM all_submissions)
    {_EVENTS_WITH_JOBS}
)
SELECT machine_name, job_name, end_time, run_1.status AS first_status, run_2.status,
       if(run_1.status = 2, run_1.submit_host, run_2.submit_host) AS submit_host,
       if(run_1.status = 2, run_1.vo, run_2.vo) AS vo,
       if(run_1.status = 2, run_1.service_level, run_2.service_level) AS service_level
FROM run_2 LEFT JOIN run_1 USING (machine_name, job_name, end_time)
"""
