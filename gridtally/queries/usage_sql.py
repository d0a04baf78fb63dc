"""DuckDB SQL for the central summaries and reports."""

from gridtally.queries.stores_sql import (
    STORED_CLOUD_RECORDS,
    STORED_JOBS,
    STORED_STORAGE_RECORDS,
    STORED_SUMMARIES,
)

USER_KEY = "site, usage_year, usage_month, global_user_name, vo, vo_group, vo_role"
ROLLUP_GROUP_KEY = (
    f"{USER_KEY}, submit_host, infrastructure_type, node_count, processors"
)
SUMMARY_GROUP_KEY = f"{ROLLUP_GROUP_KEY}, service_level_type, service_level"
CLOUD_GROUP_KEY = """site, cloud_compute_service, usage_year, usage_month, global_user_name, vo, vo_group,
vo_role, status, cloud_type, image_id, cpu_count, benchmark_type, benchmark_value"""

_HEPSPEC = (
    "(service_level * if(service_level_type = 'HEPSPEC', 1.000, 0.004))::DECIMAL(13, 6)"
)
_JOB_COUNT = "sum(number_of_jobs)::BIGINT AS number_of_jobs"
_END_TIME_RANGE = "min(earliest_end_time) AS earliest_end_time, max(latest_end_time) AS latest_end_time"
_DATE_RANGE = "min(earliest_end_time)::DATE AS first_date, max(latest_end_time)::DATE AS last_date"
_COUNTER_COLUMNS = "wall_duration cpu_duration network_inbound network_outbound"


def _sum_columns(columns: str) -> str:
    return ", ".join(f"sum({column})::BIGINT AS {column}" for column in columns.split())


def _divide_half_up(dividend: str, divisor: object) -> str:
    """Return SQL for integer division, rounding to nearest with ties away from zero."""
    return (
        f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor})))"
    )


def _normalise_duration(seconds: str) -> str:
    return f"round(({seconds})::DECIMAL(20, 0) * {_HEPSPEC})::BIGINT"


_HOURS_AGGREGATES = f"""{_JOB_COUNT},
{_divide_half_up("sum(cpu_duration)", 3600)}::BIGINT AS cpu_hours,
{_divide_half_up("sum(wall_duration)", 3600)}::BIGINT AS wall_hours,
{_divide_half_up("sum(normalised_cpu_duration)", 14400)}::BIGINT AS normalised_cpu_hours,
{_divide_half_up("sum(normalised_wall_duration)", 14400)}::BIGINT AS normalised_wall_hours,
{_DATE_RANGE}"""

# Requires a table or CTE named jobs.
AGGREGATE_JOBS = f"""
SELECT {SUMMARY_GROUP_KEY}, min(end_time) AS earliest_end_time, max(end_time) AS latest_end_time,
       coalesce(sum(wall_duration), 0)::BIGINT AS wall_duration,
       coalesce(sum(cpu_duration), 0)::BIGINT AS cpu_duration,
       {_normalise_duration("sum(greatest(wall_duration, 0))")} AS normalised_wall_duration,
       {_normalise_duration("sum(greatest(cpu_duration, 0))")} AS normalised_cpu_duration,
       count(*) AS number_of_jobs
FROM (SELECT *, year(end_time)::INT AS usage_year, month(end_time)::INT AS usage_month FROM jobs)
GROUP BY {SUMMARY_GROUP_KEY}
"""

# Requires a table or CTE named summaries.
AGGREGATE_SUMMARY_HOURS = f"""
SELECT site, vo, usage_year, usage_month, {_HOURS_AGGREGATES}
FROM summaries WHERE number_of_jobs > 0 GROUP BY ALL
"""

JOB_SUMMARIES = f"WITH jobs AS ({STORED_JOBS}) {AGGREGATE_JOBS}"

_TOTAL_COLUMNS = """earliest_end_time, latest_end_time, wall_duration, cpu_duration,
normalised_wall_duration, normalised_cpu_duration, number_of_jobs"""

NORMALISED_RAW_SUMMARIES = f"""
SELECT * REPLACE (
    {_normalise_duration("greatest(wall_duration, 0)")} AS normalised_wall_duration,
    {_normalise_duration("greatest(cpu_duration, 0)")} AS normalised_cpu_duration
)
FROM (SELECT {SUMMARY_GROUP_KEY}, {_TOTAL_COLUMNS} FROM ({STORED_SUMMARIES}) WHERE record_kind = 'summary')
"""

CPU_SUMMARIES = f"""
SELECT {SUMMARY_GROUP_KEY}, source, {_TOTAL_COLUMNS}
FROM (
    SELECT *, 'jobs' AS source, 1 AS priority FROM ({JOB_SUMMARIES})
    UNION ALL BY NAME
    SELECT *, 'summary' AS source, 2 AS priority FROM ({NORMALISED_RAW_SUMMARIES})
    UNION ALL BY NAME
    SELECT * REPLACE ('' AS service_level_type, 0::DECIMAL(10, 3) AS service_level),
           record_kind AS source, 3 AS priority
    FROM ({STORED_SUMMARIES}) WHERE record_kind = 'normalised'
)
QUALIFY priority = max(priority) OVER (PARTITION BY {SUMMARY_GROUP_KEY})
"""

CHANGED_MONTHS = f"""
WITH early AS (SELECT * FROM job_records WHERE update_time < TIMESTAMP '2024-01-01'),
touched AS (
    SELECT site, year(end_time) AS usage_year, month(end_time) AS usage_month
    FROM job_records WHERE update_time >= TIMESTAMP '2024-01-01'
),
versions AS (
    SELECT *, 1 AS was, 0 AS now FROM (WITH job_records AS (FROM early) FROM ({JOB_SUMMARIES}))
    UNION ALL SELECT *, 0, 1 FROM ({JOB_SUMMARIES})
)
SELECT site, usage_year, usage_month, vo,
       sum(was * number_of_jobs)::BIGINT AS jobs_before,
       sum(now * number_of_jobs)::BIGINT AS jobs_after,
       sum(was * normalised_cpu_duration)::BIGINT AS normalised_cpu_before,
       sum(now * normalised_cpu_duration)::BIGINT AS normalised_cpu_after
FROM versions SEMI JOIN touched USING (site, usage_year, usage_month)
GROUP BY ALL
"""

NORMALISED_ROLLUP = f"""
SELECT {ROLLUP_GROUP_KEY}, {_END_TIME_RANGE},
       {_sum_columns("wall_duration cpu_duration normalised_wall_duration normalised_cpu_duration")},
       {_JOB_COUNT}
FROM ({CPU_SUMMARIES}) GROUP BY ALL
"""

SITE_VO_CPU = f"WITH summaries AS ({CPU_SUMMARIES}) {AGGREGATE_SUMMARY_HOURS}"

USER_CPU = f"SELECT {USER_KEY}, {_HOURS_AGGREGATES} FROM ({CPU_SUMMARIES}) WHERE number_of_jobs > 0 GROUP BY ALL"

USER_USAGE = f"""
SELECT {USER_KEY}, {_END_TIME_RANGE}, {_sum_columns("wall_duration cpu_duration")},
       ({_divide_half_up("sum(normalised_wall_duration)", 36)}::BIGINT * 0.01)::DECIMAL(20, 2)
           AS normalised_wall_hours,
       ({_divide_half_up("sum(normalised_cpu_duration)", 36)}::BIGINT * 0.01)::DECIMAL(20, 2)
           AS normalised_cpu_hours,
       {_JOB_COUNT}
FROM ({CPU_SUMMARIES}) GROUP BY ALL
"""

SI2K_HISTORY = f"""
SELECT site, usage_year, usage_month, round({_HEPSPEC} * 250)::BIGINT AS si2k, {_JOB_COUNT}, {_DATE_RANGE}
FROM ({CPU_SUMMARIES}) WHERE service_level_type != '' GROUP BY ALL
"""

HEPSPEC_HISTORY = f"""
SELECT site, usage_year, usage_month, {_HEPSPEC} AS hepspec, {_JOB_COUNT}, {_DATE_RANGE}
FROM ({CPU_SUMMARIES}) WHERE service_level_type != '' GROUP BY ALL
"""

SITE_SYNC = f"""
SELECT site, usage_year, usage_month,
       concat_ws('-', site, usage_year, usage_month) AS record_identity, {_JOB_COUNT},
       max(update_time)::DATE AS measurement_date,
       strftime(max(update_time), '%H:%M:%S') AS measurement_clock
FROM ({STORED_SUMMARIES}) WHERE record_kind = 'sync' GROUP BY ALL
"""

SYNC_RECONCILIATION = f"""
SELECT site, submit_host, usage_year, usage_month, claimed.number_of_jobs AS site_jobs,
       held.number_of_jobs AS central_jobs,
       coalesce(site_jobs, 0) - coalesce(central_jobs, 0) AS missing_jobs,
       CASE WHEN site_jobs IS NULL THEN 'no_sync' WHEN missing_jobs > 0 THEN 'missing'
            WHEN missing_jobs < 0 THEN 'surplus' ELSE 'ok' END AS state
FROM (FROM ({STORED_SUMMARIES}) WHERE record_kind = 'sync') AS claimed
FULL JOIN (
    SELECT site, submit_host, usage_year, usage_month, {_JOB_COUNT} FROM ({CPU_SUMMARIES}) GROUP BY ALL
) AS held USING (site, submit_host, usage_year, usage_month)
"""

CONFLICTING_SITES = """
WITH months AS (
    SELECT DISTINCT site, usage_year, usage_month FROM summary_records WHERE record_kind = 'summary'
)
SELECT job.site, count(DISTINCT (local_job_id, end_time)) AS stored_jobs,
       count(DISTINCT usage_year * 12 + usage_month) AS shared_months
FROM job_records AS job
LEFT JOIN months
    ON months.site = job.site AND usage_year = year(end_time) AND usage_month = month(end_time)
WHERE job.site IN (SELECT site FROM months)
GROUP BY ALL
"""

_COUNTER_DELTAS = ", ".join(
    f"this.{column} - coalesce(previous.{column}, 0) AS {column}"
    for column in _COUNTER_COLUMNS.split()
)

CLOUD_DELTAS = f"""
WITH records AS ({STORED_CLOUD_RECORDS})
SELECT this.* REPLACE ({_COUNTER_DELTAS})
FROM records AS this
LEFT JOIN records AS previous ON previous.vm_uuid = this.vm_uuid
    AND previous.measurement_time < this.measurement_time
QUALIFY row_number() OVER (
    PARTITION BY this.arrival_seq ORDER BY previous.measurement_time DESC
) = 1
"""

CLOUD_USAGE = f"""
SELECT vm_uuid, usage_year, usage_month, site, {", ".join(_COUNTER_COLUMNS.split())}, memory, disk
FROM ({CLOUD_DELTAS})
"""

CLOUD_SUMMARIES = f"""
SELECT {CLOUD_GROUP_KEY}, min(start_time) AS earliest_start_time, max(start_time) AS latest_start_time,
       {_sum_columns(_COUNTER_COLUMNS)}, {_sum_columns("memory disk")}, count(*) AS number_of_vms
FROM ({CLOUD_DELTAS}) GROUP BY ALL
"""

SITE_VO_CLOUD = f"""
SELECT site, vo, usage_year, usage_month, count(*) AS number_of_vms, {_sum_columns(_COUNTER_COLUMNS)}
FROM ({CLOUD_DELTAS}) GROUP BY ALL
"""

STORAGE_USAGE = f"""
WITH months AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', start_time)::TIMESTAMP, end_time, INTERVAL 1 MONTH
    )) AS opens
    FROM ({STORED_STORAGE_RECORDS}) WHERE end_time > start_time
),
pieces AS (
    SELECT *, opens + INTERVAL 1 MONTH AS closes, date_diff('second', opens, closes) AS whole,
           date_diff('second', greatest(opens, start_time), least(closes, end_time)) AS covered,
           resource_capacity_used::HUGEINT * covered AS held
    FROM months
)
SELECT coalesce(site, 'None') AS site, coalesce(group_name, 'None') AS group_name,
       coalesce(storage_media, 'None') AS storage_media, year(opens)::INT AS usage_year,
       month(opens)::INT AS usage_month, count(*) AS readings,
       sum(held)::DECIMAL(38, 0) AS byte_seconds,
       {_divide_half_up("sum(held)", "max(whole)")}::DECIMAL(38, 0) AS mean_bytes
FROM pieces WHERE covered > 0 GROUP BY ALL
"""

COMBINED_USAGE = f"""
WITH cpu AS (
    SELECT site, vo, usage_year, usage_month, {_sum_columns("number_of_jobs cpu_duration")}
    FROM ({CPU_SUMMARIES}) GROUP BY ALL
),
cloud AS (
    SELECT site, vo, usage_year, usage_month, {_sum_columns("number_of_vms cpu_duration")}
    FROM ({CLOUD_SUMMARIES}) WHERE usage_month != 0 GROUP BY ALL
),
space AS (
    SELECT site, group_name AS vo, usage_year, usage_month, sum(mean_bytes) AS mean_bytes
    FROM ({STORAGE_USAGE}) GROUP BY ALL
)
SELECT site, vo, usage_year, usage_month, coalesce(number_of_jobs, 0) AS batch_jobs,
       coalesce(cpu.cpu_duration, 0) AS batch_cpu_seconds, coalesce(number_of_vms, 0) AS cloud_vms,
       coalesce(cloud.cpu_duration, 0) AS cloud_cpu_seconds,
       coalesce(mean_bytes, 0)::DECIMAL(38, 0) AS storage_mean_bytes
FROM cpu
FULL JOIN cloud USING (site, vo, usage_year, usage_month)
FULL JOIN space USING (site, vo, usage_year, usage_month)
"""

CORE_OCCUPANCY = f"""
WITH held AS (
    SELECT site, greatest(processors, 1) AS cores,
           floor(epoch(start_time))::BIGINT AS started, floor(epoch(end_time))::BIGINT AS ended
    FROM ({STORED_JOBS})
),
daily AS (
    SELECT site, day_no, cores, greatest(started, day_no * 86400) AS since,
           least(ended, (day_no + 1) * 86400) AS till
    FROM (
        SELECT *, unnest(range(floor(started / 86400)::BIGINT, ceil(ended / 86400)::BIGINT)) day_no
        FROM held WHERE ended > started
    )
),
levels AS (
    SELECT site, day_no, instant,
           sum(change) OVER (PARTITION BY site, day_no ORDER BY instant)::BIGINT AS peak_cores
    FROM (
        SELECT site, day_no, since AS instant, cores AS change FROM daily
        UNION ALL SELECT site, day_no, till, -cores FROM daily
    )
),
peaks AS (
    SELECT * FROM levels
    QUALIFY row_number() OVER (PARTITION BY site, day_no ORDER BY peak_cores DESC, instant) = 1
)
SELECT site, DATE '1970-01-01' + day_no::INTEGER AS usage_date, count(*) AS running_jobs,
       sum(cores * (till - since))::BIGINT AS core_seconds, peak_cores,
       make_timestamp(instant * 1000000) AS peak_time
FROM daily JOIN peaks USING (site, day_no)
GROUP BY site, day_no, peak_cores, instant
"""
