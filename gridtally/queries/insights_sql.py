"""DuckDB SQL for the exact results used to validate approximate metrics and account linkage."""

from gridtally.queries.stores_sql import STORED_JOBS

EXACT_ACTIVE_USERS = """
SELECT coalesce(vo, 'None') AS vo, period, count(*) AS received_rows,
       count(DISTINCT global_user_name) AS users,
       count(DISTINCT (site, local_job_id, end_time)) AS jobs
FROM (SELECT *, unnest([strftime(end_time, '%Y-%m'), 'all']) AS period FROM job_records)
GROUP BY ALL
"""

SORTED_WALL_TIMES = f"""
SELECT site, queue, list(wall_duration ORDER BY wall_duration) AS wall_times
FROM ({STORED_JOBS}) WHERE wall_duration >= 0 GROUP BY ALL
"""

MEASURABLE_JOBS = f"FROM ({STORED_JOBS}) WHERE wall_duration > 0 AND cpu_duration >= 0"

USER_ACCOUNT_PAIRS = """
SELECT DISTINCT global_user_name, site, local_user_id
FROM job_records
WHERE global_user_name NOT IN ('None', 'withheld') AND local_user_id != 'None'
"""
