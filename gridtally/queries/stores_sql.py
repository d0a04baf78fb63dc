"""DuckDB SQL for the expected contents of the stored tables after loading a data directory."""

from gridtally.model.inputs import STORAGE_FIELDS

# Lateral subquery that derives the VO fields from a row's fqan column.
VO_FIELDS_FROM_FQAN = """
LATERAL (
    SELECT if(is_path, segments[1], path) AS vo,
           if(is_path, coalesce(array_to_string(
               ['/' || s FOR s IN segments[:coalesce(role_at - 1, len(segments))] IF s != ''], ''
           ), ''), NULL) AS vo_group,
           if(is_path, coalesce(segments[role_at], 'None'), NULL) AS vo_role
    FROM (
        SELECT split_part(fqan, ';', 1) AS path, starts_with(path, '/') AS is_path,
               string_split(path, '/')[2:] AS segments,
               list_position([lower(s) LIKE 'role=%' FOR s IN segments], true) AS role_at
    )
) AS derived
"""

DERIVED_IDENTITY = """
coalesce(global_user_name, 'None') AS global_user_name, coalesce(derived.vo, 'None') AS vo,
coalesce(derived.vo_group, 'None') AS vo_group, coalesce(derived.vo_role, 'None') AS vo_role
"""


def _coalesce_to_none(columns: str) -> str:
    return ", ".join(
        f"coalesce({column}, 'None') AS {column}" for column in columns.split()
    )


def _coalesce_to_zero(columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns.split())


STORED_EVENTS = """
SELECT machine_name, job_name, end_time, arrival_seq, site, local_user_id, local_user_group, queue,
       infrastructure, wall_duration, cpu_duration, start_time, memory_real, memory_virtual,
       processors, node_count
FROM batch_events
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY machine_name, job_name, end_time)
"""

STORED_SUBMISSIONS = f"""
SELECT site, ce, lrms_id, submitted_at, arrival_seq, global_job_id, fqan, {DERIVED_IDENTITY},
       submitted_at - INTERVAL 1 DAY AS valid_from, submitted_at + INTERVAL 28 DAY AS valid_until
FROM submissions, {VO_FIELDS_FROM_FQAN}
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY site, ce, lrms_id, submitted_at)
"""

STORED_JOBS = f"""
SELECT site, local_job_id, end_time, arrival_seq, update_time,
       {_coalesce_to_none("submit_host machine_name queue local_user_id global_user_name fqan")},
       {_coalesce_to_none("vo vo_group vo_role")}, wall_duration, cpu_duration,
       {_coalesce_to_zero("processors node_count")}, start_time, {_coalesce_to_none("infrastructure_description")},
       coalesce(lower(infrastructure_type), 'None') AS infrastructure_type,
       memory_real, memory_virtual, upper(service_level_type) AS service_level_type, service_level,
       publisher_dn, year(end_time)::INT AS end_year, month(end_time)::INT AS end_month
FROM job_records
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY site, local_job_id, end_time)
"""

STORED_SUMMARIES = f"""
SELECT * FROM (
    SELECT arrival_seq, update_time, record_kind, site, usage_year, usage_month,
           {_coalesce_to_none("global_user_name vo vo_group vo_role submit_host")},
           coalesce(lower(infrastructure_type), 'None') AS infrastructure_type,
           {_coalesce_to_zero("node_count processors")},
           coalesce(upper(service_level_type), 'None') AS service_level_type,
           coalesce(service_level, 0)::DECIMAL(10, 3) AS service_level,
           earliest_end_time, latest_end_time, {_coalesce_to_zero("wall_duration cpu_duration")},
           {_coalesce_to_zero("normalised_wall_duration normalised_cpu_duration")},
           number_of_jobs, publisher_dn
    FROM summary_records
    WHERE record_kind IN ('summary', 'normalised', 'sync')
)
QUALIFY arrival_seq = max(arrival_seq) OVER (
    PARTITION BY record_kind, site, usage_year, usage_month, submit_host,
        if(record_kind = 'sync', NULL, [global_user_name, vo, vo_group, vo_role]),
        if(record_kind = 'sync', NULL, [node_count, processors]),
        if(record_kind = 'summary', service_level_type, NULL),
        if(record_kind = 'summary', service_level, NULL)
)
"""

STORED_CLOUD_RECORDS = f"""
SELECT vm_uuid, coalesce(year(measured), 0)::INT AS usage_year,
       coalesce(month(measured), 0)::INT AS usage_month, arrival_seq, measured AS measurement_time,
       coalesce(record_create_time, measured) AS record_create_time, site,
       {_coalesce_to_none("cloud_compute_service machine_name local_user_id local_group_id fqan")},
       {DERIVED_IDENTITY}, coalesce(lower(status), 'None') AS status, start_time, end_time,
       suspend_duration, wall_duration, cpu_duration, network_inbound, network_outbound,
       {_coalesce_to_zero("cpu_count")}, {_coalesce_to_none("network_type")}, public_ip_count, memory, disk,
       {_coalesce_to_none("benchmark_type")},
       coalesce(benchmark_value, 0)::DECIMAL(10, 3) AS benchmark_value,
       {_coalesce_to_none("storage_record_id image_id cloud_type")}, publisher_dn
FROM (
    SELECT *, if(lower(status) = 'completed', end_time, coalesce(
        record_create_time,
        start_time + to_seconds(coalesce(suspend_duration, 0) + coalesce(wall_duration, 0))
    )) AS measured
    FROM vm_records
), {VO_FIELDS_FROM_FQAN}
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY vm_uuid, usage_year, usage_month)
"""

STORED_STORAGE_RECORDS = f"""
SELECT {", ".join(STORAGE_FIELDS)}, arrival_seq, update_time
FROM storage_records
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY record_id)
"""

STORED_STORAGE_ATTRIBUTES = """
SELECT record_id, coalesce(entry.attribute_type, 'None') AS attribute_type, entry.attribute_value,
       arrival_seq
FROM (
    SELECT record_id, arrival_seq, unnest(group_attributes) AS entry,
           generate_subscripts(group_attributes, 1) AS place
    FROM storage_records
)
WHERE entry IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id, coalesce(entry.attribute_type, 'None')
    ORDER BY arrival_seq DESC, place DESC
) = 1
"""

RETAINED_JOBS = f"""
SELECT site, local_job_id, end_time, arrival_seq
FROM ({STORED_JOBS})
WHERE end_time >= TIMESTAMP '2023-12-01'
"""

FILTERED_JOBS = f"""
SELECT site, local_job_id, end_time, vo, queue, wall_duration, cpu_duration, processors
FROM ({STORED_JOBS})
WHERE infrastructure_type = 'grid' AND lower(vo) IN ('aurvix', 'borqen', 'probe')
  AND queue NOT IN ('express', 'short') AND wall_duration > 0 AND processors <= 8
  AND end_time >= TIMESTAMP '2023-04-01' AND end_time < TIMESTAMP '2024-04-01'
"""

MIGRATED_JOBS = rf"""
WITH native AS ({STORED_JOBS}),
legacy AS (
    SELECT row_id, executing_site AS site, local_job_id,
           try_strptime(stop_time_utc, '%Y-%m-%dT%H:%M:%SZ') AS end_time,
           try_strptime(start_time_utc, '%Y-%m-%dT%H:%M:%SZ') AS start_time,
           coalesce(executing_ce, 'None') AS submit_host, 'MachineName' AS machine_name,
           {DERIVED_IDENTITY}, elapsed_time_seconds AS wall_duration,
           base_cpu_time_seconds AS cpu_duration, 0 AS processors, 'grid' AS infrastructure_type,
           'SI2K' AS service_level_type, spec_int_2000 AS service_level, 'Import' AS publisher_dn
    FROM (SELECT *, user_fqan AS fqan, user_dn AS global_user_name FROM legacy_jobs),
         {VO_FIELDS_FROM_FQAN}
    WHERE event_date >= DATE '2023-06-01'
      AND regexp_full_match(start_time_utc, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
      AND regexp_full_match(stop_time_utc, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
),
imported AS (
    SELECT * EXCLUDE (row_id)
    FROM legacy ANTI JOIN native USING (site, local_job_id, end_time)
    WHERE site IS NOT NULL AND local_job_id IS NOT NULL AND service_level IS NOT NULL
      AND year(start_time) > 0 AND year(end_time) > 0
    QUALIFY row_number() OVER (PARTITION BY site, local_job_id, end_time ORDER BY row_id) = 1
),
kept AS (
    SELECT * FROM (
        SELECT site, local_job_id, end_time, start_time, submit_host, machine_name,
               global_user_name, vo, vo_group, vo_role, wall_duration, cpu_duration, processors,
               infrastructure_type, service_level_type, service_level, publisher_dn
        FROM native
        UNION ALL BY NAME SELECT * FROM imported
    )
    WHERE end_time >= TIMESTAMP '2023-06-01'
)
SELECT * FROM kept AS job
WHERE machine_name != 'MachineName' OR NOT EXISTS (
    SELECT 1 FROM kept AS other
    WHERE other.machine_name != 'MachineName'
      AND other.local_job_id = job.local_job_id AND other.end_time = job.end_time
)
"""

DATABASE_JOBS = f"SELECT * EXCLUDE (end_year, end_month) FROM ({STORED_JOBS})"

_NAME_COLUMNS = {
    "job_records": "site submit_host machine_name queue global_user_name vo vo_group vo_role",
    "vm_records": "cloud_compute_service",
    "storage_records": (
        "storage_system storage_share storage_media storage_class "
        "user_identity group_name sub_group role_name"
    ),
}
_ALL_NAMES = " UNION ALL ".join(
    f"SELECT '{column}' AS dimension, coalesce({column}, 'None') AS name, update_time FROM {table}"
    for table, columns in _NAME_COLUMNS.items()
    for column in columns.split()
)

DIMENSION_NAMES = f"""
SELECT dimension, name, min(if(update_time < TIMESTAMP '2024-01-01', 1, 2)) AS first_batch,
       count(*) AS uses
FROM ({_ALL_NAMES})
GROUP BY ALL
"""

_NAMES = (
    "site submit_host machine_name queue global_user_name vo vo_group vo_role".split()
)
_FIRST_SPELLINGS = ", ".join(
    f"arg_min(coalesce({column}, 'None'), arrival_seq)"
    f" OVER (PARTITION BY lower(coalesce({column}, 'None'))) AS {column}"
    for column in _NAMES
)

CASE_INSENSITIVE_JOBS = f"""
SELECT * FROM (
    SELECT local_job_id, end_time, arrival_seq, wall_duration, cpu_duration, {_FIRST_SPELLINGS}
    FROM job_records
)
QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY site, lower(local_job_id), end_time)
"""
