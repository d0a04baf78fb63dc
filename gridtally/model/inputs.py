"""Declared schemas of the library's input tables. All timestamps are UTC."""

from gridtally.model.columns import INT, SERVICE_LEVEL_TYPE, LONG, STRING, TIMESTAMP

PARSER_OPTIONS_TYPE = "struct<mpi:boolean,scale_host_factor:boolean,ms_timestamps:boolean,time_zone:string>"
GROUP_ATTRIBUTES_TYPE = "array<struct<attribute_type:string,attribute_value:string>>"

# arrival_seq increases with arrival order; update_time is when the row was received.
ARRIVAL_FIELDS = {"arrival_seq": LONG, "update_time": TIMESTAMP}

# A log's source and parser configuration.
LOG_ORIGIN_FIELDS = {
    "site": STRING,
    "machine_name": STRING,
    "log_format": STRING,
    "parser_options": PARSER_OPTIONS_TYPE,
}

LOG_LINES = {
    "line_id": LONG,
    "read_at": TIMESTAMP,
    **LOG_ORIGIN_FIELDS,
    "file_path": STRING,
    "line_text": STRING,
}

LOG_FOLDERS = {
    "source_id": LONG,
    **LOG_ORIGIN_FIELDS,
    "folder": STRING,
    "recursive": "boolean",
    "name_prefix": STRING,
    "name_pattern": STRING,
}

QUEUE_MESSAGES = {
    "message_id": LONG,
    "received_at": TIMESTAMP,
    "signer": STRING,
    "body": STRING,
}

SITE_FEEDS = {
    "feed_id": LONG,
    "fetched_at": TIMESTAMP,
    "feed_kind": STRING,
    "site": STRING,
    "body": STRING,
}

# Fields parsed from a scheduler log for one completed job.
EVENT_FIELDS = {
    "job_name": STRING,
    "local_user_id": STRING,
    "local_user_group": STRING,
    "queue": STRING,
    "wall_duration": LONG,
    "cpu_duration": LONG,
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "memory_real": LONG,
    "memory_virtual": LONG,
    "processors": INT,
    "node_count": INT,
}

BATCH_EVENTS = {
    **ARRIVAL_FIELDS,
    "site": STRING,
    "machine_name": STRING,
    "infrastructure": STRING,
    **EVENT_FIELDS,
}

# Fields parsed from a gateway log for one submitted job.
SUBMISSION_FIELDS = {
    "ce": STRING,
    "lrms_id": STRING,
    "submitted_at": TIMESTAMP,
    "global_job_id": STRING,
    "fqan": STRING,
    "global_user_name": STRING,
}

SUBMISSIONS = {**ARRIVAL_FIELDS, "site": STRING, **SUBMISSION_FIELDS}

VO_FIELDS = {"vo": STRING, "vo_group": STRING, "vo_role": STRING}

MATCH_WINDOW_FIELDS = {"valid_from": TIMESTAMP, "valid_until": TIMESTAMP}

SPEC_HISTORY = {
    "site": STRING,
    "ce": STRING,
    "service_level_type": STRING,
    "start_time": TIMESTAMP,
    "stop_time": TIMESTAMP,
    "service_level": SERVICE_LEVEL_TYPE,
}

JOB_RECORDS = {
    **ARRIVAL_FIELDS,
    "site": STRING,
    "submit_host": STRING,
    "machine_name": STRING,
    "queue": STRING,
    "local_job_id": STRING,
    "local_user_id": STRING,
    "global_user_name": STRING,
    "fqan": STRING,
    **VO_FIELDS,
    "wall_duration": LONG,
    "cpu_duration": LONG,
    "processors": INT,
    "node_count": INT,
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "infrastructure_description": STRING,
    "infrastructure_type": STRING,
    "memory_real": LONG,
    "memory_virtual": LONG,
    "service_level_type": STRING,
    "service_level": SERVICE_LEVEL_TYPE,
    "publisher_dn": STRING,
}

SUMMARY_RECORDS = {
    **ARRIVAL_FIELDS,
    "record_kind": STRING,
    "site": STRING,
    "usage_year": INT,
    "usage_month": INT,
    "global_user_name": STRING,
    **VO_FIELDS,
    "submit_host": STRING,
    "infrastructure_type": STRING,
    "node_count": INT,
    "processors": INT,
    "service_level_type": STRING,
    "service_level": SERVICE_LEVEL_TYPE,
    "earliest_end_time": TIMESTAMP,
    "latest_end_time": TIMESTAMP,
    "wall_duration": LONG,
    "cpu_duration": LONG,
    "normalised_wall_duration": LONG,
    "normalised_cpu_duration": LONG,
    "number_of_jobs": LONG,
    "publisher_dn": STRING,
}

VM_RECORDS = {
    **ARRIVAL_FIELDS,
    "vm_uuid": STRING,
    "record_create_time": TIMESTAMP,
    "site": STRING,
    "cloud_compute_service": STRING,
    "machine_name": STRING,
    "local_user_id": STRING,
    "local_group_id": STRING,
    "global_user_name": STRING,
    "fqan": STRING,
    "status": STRING,
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "suspend_duration": LONG,
    "wall_duration": LONG,
    "cpu_duration": LONG,
    "cpu_count": INT,
    "network_type": STRING,
    "network_inbound": LONG,
    "network_outbound": LONG,
    "public_ip_count": INT,
    "memory": LONG,
    "disk": LONG,
    "benchmark_type": STRING,
    "benchmark_value": SERVICE_LEVEL_TYPE,
    "storage_record_id": STRING,
    "image_id": STRING,
    "cloud_type": STRING,
    "publisher_dn": STRING,
}

STORAGE_FIELDS = {
    "record_id": STRING,
    "create_time": TIMESTAMP,
    "storage_system": STRING,
    "site": STRING,
    "storage_share": STRING,
    "storage_media": STRING,
    "storage_class": STRING,
    "file_count": LONG,
    "directory_path": STRING,
    "local_user": STRING,
    "local_group": STRING,
    "user_identity": STRING,
    "group_name": STRING,
    "sub_group": STRING,
    "role_name": STRING,
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "resource_capacity_used": LONG,
    "logical_capacity_used": LONG,
    "resource_capacity_allocated": LONG,
}

STORAGE_RECORDS = {
    **ARRIVAL_FIELDS,
    **STORAGE_FIELDS,
    "group_attributes": GROUP_ATTRIBUTES_TYPE,
}

LEGACY_JOBS = {
    "row_id": LONG,
    "executing_site": STRING,
    "local_job_id": STRING,
    "local_user_id": STRING,
    "user_fqan": STRING,
    "user_dn": STRING,
    "elapsed_time_seconds": LONG,
    "base_cpu_time_seconds": LONG,
    "start_time_utc": STRING,
    "stop_time_utc": STRING,
    "executing_ce": STRING,
    "memory_real": LONG,
    "memory_virtual": LONG,
    "spec_int_2000": SERVICE_LEVEL_TYPE,
    "event_date": "date",
}

SCHEMAS_BY_NAME = {
    "log_lines": LOG_LINES,
    "queue_messages": QUEUE_MESSAGES,
    "site_feeds": SITE_FEEDS,
    "batch_events": BATCH_EVENTS,
    "submissions": SUBMISSIONS,
    "spec_history": SPEC_HISTORY,
    "job_records": JOB_RECORDS,
    "summary_records": SUMMARY_RECORDS,
    "vm_records": VM_RECORDS,
    "storage_records": STORAGE_RECORDS,
    "legacy_jobs": LEGACY_JOBS,
}
