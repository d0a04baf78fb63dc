"""DuckDB SQL for the exported records. Batching of records into messages is not specified."""

from gridtally.queries.site_sql import GRID_JOBS, SITE_SUMMARIES
from gridtally.queries.stores_sql import (
    STORED_CLOUD_RECORDS,
    STORED_JOBS,
    STORED_STORAGE_RECORDS,
)
from gridtally.queries.usage_sql import (
    CLOUD_GROUP_KEY,
    CLOUD_SUMMARIES,
    CPU_SUMMARIES,
    NORMALISED_ROLLUP,
    ROLLUP_GROUP_KEY,
    SUMMARY_GROUP_KEY,
)


def _is_present(column: str) -> str:
    return f"coalesce(lower(({column})::VARCHAR) NOT IN ('', 'none', 'null'), false)"


def _count_present(columns: str) -> str:
    return " + ".join(f"{_is_present(column)}::INT" for column in columns.split())


def _record_text(**field_exprs: str) -> str:
    """Build SQL that serialises a record as "Name: value" lines, given each field's expression."""
    lines = (
        (
            f"'{name}: ' || floor(epoch({expr}))::BIGINT || chr(10)"
            if name.endswith("Time")
            else f"'{name}: ' || if({_is_present(expr)}, ({expr})::VARCHAR, 'None') || chr(10)"
        )
        for name, expr in field_exprs.items()
    )
    return f"concat({', '.join(lines)}) AS record_text"


def _format_iso_utc(column: str) -> str:
    return f"strftime({column}, '%Y-%m-%dT%H:%M:%SZ')"


# Fields of each text record type, in output order.
_JOB_TEXT = _record_text(
    Site="site",
    SubmitHost="submit_host",
    MachineName="machine_name",
    Queue="queue",
    LocalJobId="local_job_id",
    LocalUserId="local_user_id",
    GlobalUserName="global_user_name",
    FQAN="fqan",
    VO="vo",
    VOGroup="vo_group",
    VORole="vo_role",
    WallDuration="wall_duration",
    CpuDuration="cpu_duration",
    Processors="processors",
    NodeCount="node_count",
    StartTime="start_time",
    EndTime="end_time",
    InfrastructureDescription="infrastructure_description",
    InfrastructureType="infrastructure_type",
    MemoryReal="memory_real",
    MemoryVirtual="memory_virtual",
    ServiceLevelType="service_level_type",
    ServiceLevel="service_level::DOUBLE",
)
_SUMMARY_TEXT = _record_text(
    Site="site",
    Month="usage_month",
    Year="usage_year",
    GlobalUserName="global_user_name",
    VO="vo",
    VOGroup="vo_group",
    VORole="vo_role",
    SubmitHost="submit_host",
    InfrastructureType="infrastructure_type",
    ServiceLevelType="service_level_type",
    ServiceLevel="service_level",
    NodeCount="node_count",
    Processors="processors",
    EarliestEndTime="earliest_end_time",
    LatestEndTime="latest_end_time",
    WallDuration="wall_duration",
    CpuDuration="cpu_duration",
    NumberOfJobs="number_of_jobs",
)
_NORMALISED_TEXT = _record_text(
    Site="site",
    Month="usage_month",
    Year="usage_year",
    GlobalUserName="global_user_name",
    VO="vo",
    VOGroup="vo_group",
    VORole="vo_role",
    SubmitHost="submit_host",
    Infrastructure="infrastructure_type",
    NodeCount="node_count",
    Processors="processors",
    EarliestEndTime="earliest_end_time",
    LatestEndTime="latest_end_time",
    WallDuration="wall_duration",
    CpuDuration="cpu_duration",
    NormalisedWallDuration="normalised_wall_duration",
    NormalisedCpuDuration="normalised_cpu_duration",
    NumberOfJobs="number_of_jobs",
)
_SYNC_TEXT = _record_text(
    Site="site",
    SubmitHost="submit_host",
    NumberOfJobs="number_of_jobs",
    Month="usage_month",
    Year="usage_year",
)
_CLOUD_TEXT = _record_text(
    RecordCreateTime="record_create_time",
    VMUUID="vm_uuid",
    SiteName="site",
    CloudComputeService="cloud_compute_service",
    MachineName="machine_name",
    LocalUserId="local_user_id",
    LocalGroupId="local_group_id",
    GlobalUserName="'withheld'",
    FQAN="fqan",
    Status="status",
    StartTime="start_time",
    EndTime="end_time",
    SuspendDuration="suspend_duration",
    WallDuration="wall_duration",
    CpuDuration="cpu_duration",
    CpuCount="cpu_count",
    NetworkType="network_type",
    NetworkInbound="network_inbound",
    NetworkOutbound="network_outbound",
    PublicIPCount="public_ip_count",
    Memory="memory",
    Disk="disk",
    BenchmarkType="benchmark_type",
    Benchmark="benchmark_value::DOUBLE",
    StorageRecordId="storage_record_id",
    ImageId="image_id",
    CloudType="cloud_type",
)
_CLOUD_SUMMARY_TEXT = _record_text(
    SiteName="site",
    CloudComputeService="cloud_compute_service",
    Month="usage_month",
    Year="usage_year",
    GlobalUserName="global_user_name",
    VO="vo",
    VOGroup="vo_group",
    VORole="vo_role",
    Status="status",
    CloudType="cloud_type",
    ImageId="image_id",
    EarliestStartTime="earliest_start_time",
    LatestStartTime="latest_start_time",
    WallDuration="wall_duration",
    CpuDuration="cpu_duration",
    CpuCount="cpu_count",
    NetworkInbound="network_inbound",
    NetworkOutbound="network_outbound",
    Memory="memory",
    Disk="disk",
    BenchmarkType="benchmark_type",
    Benchmark="benchmark_value::DOUBLE",
    NumberOfVMs="number_of_vms",
)

JOB_TEXTS = f"SELECT *, {_JOB_TEXT} FROM ({STORED_JOBS})"

_PUBLISHABLE_FILTER = "infrastructure_type = 'grid' AND lower(vo) != 'probe'"
_PUBLISHABLE_JOBS = f"FROM ({JOB_TEXTS}) WHERE {_PUBLISHABLE_FILTER}"

JOBS_AFTER_TWO_EXPORTS = f"""
WITH early AS (FROM job_records WHERE update_time < TIMESTAMP '2024-01-01'),
run_1 AS (WITH job_records AS (FROM early) {_PUBLISHABLE_JOBS}),
run_2 AS ({_PUBLISHABLE_JOBS})
SELECT 1 AS run_no, site, local_job_id, end_time, record_text FROM run_1
UNION ALL
SELECT 2, site, local_job_id, end_time, record_text FROM run_2
WHERE coalesce(update_time > (SELECT max(update_time) FROM run_1), true)
"""

RECENT_SUMMARY_TEXTS = f"""
SELECT {SUMMARY_GROUP_KEY}, {_SUMMARY_TEXT}
FROM ({CPU_SUMMARIES}) WHERE earliest_end_time >= TIMESTAMP '2024-05-01'
"""

PORTAL_SUMMARY_TEXTS = f"""
SELECT {ROLLUP_GROUP_KEY}, {_NORMALISED_TEXT}
FROM ({NORMALISED_ROLLUP}) WHERE lower(vo) IN ('aurvix', 'borqen', 'probe')
"""

SITE_SUMMARY_TEXTS = f"""
SELECT {SUMMARY_GROUP_KEY}, {_SUMMARY_TEXT} FROM ({SITE_SUMMARIES}) WHERE {_PUBLISHABLE_FILTER}
"""

SYNC_TEXTS = f"""
SELECT *, {_SYNC_TEXT}
FROM (
    SELECT site, submit_host, year(end_time)::INT AS usage_year,
           month(end_time)::INT AS usage_month, count(*) AS number_of_jobs
    FROM ({GRID_JOBS}) WHERE lower(vo) != 'probe' GROUP BY ALL
)
"""

CLOUD_TEXTS = f"""
SELECT vm_uuid, usage_year, usage_month, {_CLOUD_TEXT} FROM ({STORED_CLOUD_RECORDS})
"""

CLOUD_SUMMARY_TEXTS = (
    f"SELECT {CLOUD_GROUP_KEY}, {_CLOUD_SUMMARY_TEXT} FROM ({CLOUD_SUMMARIES})"
)

MARCH_JOB_XML_VALUES = f"""
SELECT site, local_job_id, end_time,
       concat_ws(' ', machine_name, local_job_id, strftime(end_time, '%Y-%m-%d %H:%M:%S'))
           AS record_id,
       if({_is_present("global_user_name")}, 'withheld', NULL) AS user_text,
       'PT' || wall_duration || 'S' AS wall_text, 'PT' || cpu_duration || 'S' AS cpu_text,
       {_format_iso_utc("end_time")} AS end_text,
       if(memory_real > 0, 1, 0) + if(memory_virtual > 0, 1, 0) AS memory_elements
FROM ({STORED_JOBS})
WHERE end_time > TIMESTAMP '2024-03-01' AND end_time <= TIMESTAMP '2024-04-01'
"""

STORAGE_XML_VALUES = f"""
SELECT record_id, {_format_iso_utc("start_time")} AS start_text, {_format_iso_utc("end_time")} AS end_text,
       resource_capacity_used::VARCHAR AS used_text,
       {_count_present("site storage_share storage_media storage_class file_count directory_path")}
       + {_count_present("local_user local_group user_identity group_name sub_group role_name")}
       + {_count_present("logical_capacity_used resource_capacity_allocated")} AS optional_values
FROM ({STORED_STORAGE_RECORDS})
"""

SUMMARY_XML_VALUES = f"""
SELECT {ROLLUP_GROUP_KEY}, {_format_iso_utc("earliest_end_time")} AS earliest_text,
       'PT' || wall_duration || 'S' AS wall_text,
       'PT' || normalised_cpu_duration || 'S' AS normalised_cpu_text,
       {_count_present("vo_group vo_role")} AS attribute_elements
FROM ({NORMALISED_ROLLUP})
"""
