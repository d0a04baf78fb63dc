"""Reference implementation of message routing, decoding and validation."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from tests.plain import notations as n

NOW = datetime(2024, 6, 15)

_NAMESPACE_ROOT = "{http://schemas.example/namespaces/"
NAMESPACES = {
    "job_xml": _NAMESPACE_ROOT + "2012/11/computerecord}",
    "storage_xml": _NAMESPACE_ROOT + "2011/02/storagerecord}",
    "summary_xml": _NAMESPACE_ROOT + "2012/11/aggregatedcomputerecord}",
}
_RECORD_ELEMENTS = {
    "job_xml": "UsageRecord",
    "storage_xml": "StorageUsageRecord",
    "summary_xml": "SummaryRecord",
}

# Fields for each message kind. A "*" suffix marks a required field and "-" an ignored field.
_FIELDS = {
    "job": """Site* SubmitHost MachineName Queue LocalJobId* LocalUserId GlobalUserName FQAN VO
        VOGroup VORole WallDuration* CpuDuration* Processors NodeCount StartTime* EndTime*
        InfrastructureDescription InfrastructureType MemoryReal MemoryVirtual ServiceLevelType
        ServiceLevel SubmitHostType- UpdateTime-""",
    "summary": """Site* Month* Year* GlobalUserName VO VOGroup VORole SubmitHost InfrastructureType
        ServiceLevelType ServiceLevel NodeCount Processors EarliestEndTime LatestEndTime
        WallDuration* CpuDuration* NumberOfJobs* UpdateTime-""",
    "normalised": """Site* Month* Year* GlobalUserName VO VOGroup VORole SubmitHost Infrastructure
        NodeCount Processors EarliestEndTime LatestEndTime WallDuration* CpuDuration*
        NormalisedWallDuration* NormalisedCpuDuration* NumberOfJobs* UpdateTime-""",
    "sync": "Site* SubmitHost NumberOfJobs* Month* Year*",
    "cloud": """RecordCreateTime VMUUID* SiteName* CloudComputeService MachineName LocalUserId
        LocalGroupId GlobalUserName FQAN Status StartTime EndTime SuspendDuration WallDuration
        CpuDuration CpuCount NetworkType NetworkInbound NetworkOutbound PublicIPCount Memory Disk
        BenchmarkType Benchmark StorageRecordId ImageId CloudType VO- VOGroup- VORole- UpdateTime-
        MeasurementTime- MeasurementMonth- MeasurementYear-""",
    "cloud_summary": """SiteName* CloudComputeService Month* Year* GlobalUserName VO VOGroup VORole
        Status CloudType ImageId EarliestStartTime LatestStartTime WallDuration CpuDuration CpuCount
        NetworkInbound NetworkOutbound Memory Disk BenchmarkType Benchmark NumberOfVMs*
        UpdateTime-""",
    "storage_xml": """RecordId* CreateTime* StorageSystem* Site StorageShare StorageMedia
        StorageClass FileCount DirectoryPath LocalUser LocalGroup UserIdentity GroupName SubGroup
        RoleName StartTime* EndTime* ResourceCapacityUsed* LogicalCapacityUsed
        ResourceCapacityAllocated""",
}
_FIELDS |= {"job_xml": _FIELDS["job"], "summary_xml": _FIELDS["normalised"]}

_COLUMN_BY_FIELD = {
    "Month": "usage_month",
    "Year": "usage_year",
    "SiteName": "site",
    "Infrastructure": "infrastructure_type",
    "VMUUID": "vm_uuid",
    "Benchmark": "benchmark_value",
    "VOGroup": "vo_group",
    "VORole": "vo_role",
    "PublicIPCount": "public_ip_count",
}


def route(body):
    text = n.strip(body)
    if text.startswith("<"):
        try:
            root_tag = ElementTree.fromstring(text).tag
        except ElementTree.ParseError:
            return "unknown"
        return next(
            (kind for kind, uri in NAMESPACES.items() if root_tag.startswith(uri)),
            "unknown",
        )
    header = n.strip(re.split("[\r\n]", text)[0])
    header_prefix = n.strip(header.split(":")[0]) + ":" if ":" in header else None
    kind_by_header = {
        "ACCT-summary-job-message: v0.2": "summary",
        "ACCT-summary-job-message: v0.3": "normalised",
        "ACCT-individual-job-message:": "job",
        "ACCT-sync-message:": "sync",
        "ACCT-cloud-message:": "cloud",
        "ACCT-cloud-summary-message:": "cloud_summary",
    }
    return kind_by_header.get(header) or kind_by_header.get(header_prefix, "unknown")


def decode(message):
    """Decode a message into records, each with a verdict and, if "ok", its parsed fields."""
    kind = route(message["body"])
    text = n.strip(message["body"])
    if kind == "unknown":
        records = []
    elif kind in NAMESPACES:
        elements = ElementTree.fromstring(text).iter(
            NAMESPACES[kind] + _RECORD_ELEMENTS[kind]
        )
        records = [
            _cast_fields(kind, _extract_xml_fields(kind, element))
            for element in elements
        ]
    else:
        blocks = map(n.strip, re.sub("^[^\r\n]*", "", text).split("%%"))
        records = [_parse_text_record(kind, block) for block in blocks if block]
    metadata = {"message_id": message["message_id"], "kind": kind}
    return [
        {**metadata, "record_no": i, **record} for i, record in enumerate(records, 1)
    ]


def validate(record):
    if record["verdict"] != "ok":
        return record
    if record["kind"] in ("job", "job_xml"):
        record = _fill_job_defaults(record)
        verdict = _validate_job(record)
    else:
        verdict = (
            _validate_summary(record)
            if record["kind"] in ("summary", "normalised")
            else "ok"
        )
    metadata = {name: record[name] for name in ("message_id", "kind", "record_no")}
    return record if verdict == "ok" else {**metadata, "verdict": verdict}


def load(queue):
    """Return deduplicated messages with kind and outcome, and the accepted records in order."""
    messages, accepted = [], []
    for _, message in sorted(
        {message["message_id"]: message for message in queue}.items()
    ):
        kind, records = route(message["body"]), [
            validate(record) for record in decode(message)
        ]
        is_rejected = kind in ("unknown", "summary_xml") or (
            kind in NAMESPACES and not records
        )
        is_valid = not is_rejected and all(
            record["verdict"] == "ok" for record in records
        )
        outcome = {"outcome": "accepted" if is_valid else "rejected", "kind": kind}
        messages.append(
            {**message, **outcome, "records_loaded": len(records) * is_valid}
        )
        metadata = {
            "publisher_dn": message["signer"],
            "update_time": message["received_at"],
        }
        accepted += [{**record, **metadata} for record in records if is_valid]
    return messages, [{**record, "arrival_seq": i} for i, record in enumerate(accepted)]


def get_upsert_key(record):
    """Return the target table and key values used to upsert an accepted record."""
    kind = record["kind"].replace("job_xml", "job")
    if kind == "cloud":
        measured_at = _measurement_time(record)
        return (
            kind,
            record["vm_uuid"],
            measured_at and (measured_at.year, measured_at.month),
        )
    common_columns = "site usage_year usage_month global_user_name vo vo_group vo_role"
    key_columns = {
        "job": "site local_job_id end_time",
        "storage_xml": "record_id",
        "sync": "site usage_year usage_month submit_host",
        "normalised": f"{common_columns} submit_host node_count processors",
        "summary": f"{common_columns} submit_host node_count processors service_level_type service_level",
        "cloud_summary": f"""{common_columns} cloud_compute_service status cloud_type image_id cpu_count
            benchmark_type benchmark_value""",
    }[kind].split()
    lowercased = {
        name: (record.get(name) or "").lower()
        for name in ("status", "service_level_type")
    }
    return kind, *((record | lowercased)[name] or None for name in key_columns)


def _measurement_time(record):
    if (record["status"] or "").lower() == "completed":
        return record["end_time"]
    elapsed = timedelta(
        seconds=(record["suspend_duration"] or 0) + (record["wall_duration"] or 0)
    )
    return record["record_create_time"] or (
        record["start_time"] and record["start_time"] + elapsed
    )


def _parse_text_record(kind, block):
    lines = re.split("\r\n|\r|\n", block)
    if not all(":" in line for line in lines):
        return {"verdict": "bad_line"}
    raw_fields = dict(map(n.strip, line.split(":", 1)) for line in lines)
    if raw_fields.keys() - {field.rstrip("*-") for field in _FIELDS[kind].split()}:
        return {"verdict": "unknown_field"}
    return _cast_fields(kind, raw_fields)


def _extract_xml_fields(kind, record):
    namespaces = [
        NAMESPACES[kind],
        *([NAMESPACES["job_xml"]] if kind == "summary_xml" else []),
    ]

    def find_elements(name):
        return [
            element
            for namespace in namespaces
            for element in record.iter(namespace + name)
        ]

    def get_text(name, attribute=None, *values):
        matches = (
            e
            for e in find_elements(name)
            if not values or e.get(namespaces[-1] + attribute) in values
        )
        return next((element.text or "" for element in matches), None)

    def get_attribute(name, attribute):
        return next(
            (
                element.get(namespaces[-1] + attribute)
                for element in find_elements(name)
            ),
            None,
        )

    raw_fields = {name: get_text(name) for name in re.findall(r"\w+", _FIELDS[kind])}
    if (
        kind == "job_xml"
        and (total_cpu := get_text("CpuDuration", "usageType", "all")) is not None
    ):
        raw_fields["CpuDuration"] = total_cpu
    return raw_fields | {
        "VO": get_text("Group"),
        "FQAN": get_text("GroupAttribute", "type", "FQAN"),
        "VOGroup": get_text("GroupAttribute", "type", "group", "vo-group"),
        "VORole": get_text("GroupAttribute", "type", "role", "vo-role"),
        "Infrastructure": get_attribute("Infrastructure", "type"),
        "InfrastructureType": get_attribute("Infrastructure", "type"),
        "InfrastructureDescription": get_attribute("Infrastructure", "description"),
        "ServiceLevelType": get_attribute("ServiceLevel", "type"),
        "RecordId": get_attribute("RecordIdentity", "recordId"),
        "CreateTime": get_attribute("RecordIdentity", "createTime"),
        "GroupName": get_text("Group"),
        "SubGroup": get_text("GroupAttribute", "attributeType", "subgroup"),
        "RoleName": get_text("GroupAttribute", "attributeType", "role"),
    }


def _get_field_parser(kind, name):
    def parse_text_timestamp(text):
        return (
            n.parse_naive_timestamp(text[:-1])
            if text.endswith("Z")
            else n.from_epoch(n.integer(text))
        )

    parsers = {
        "Time$": n.iso_time if kind in NAMESPACES else parse_text_timestamp,
        "Duration$": n.iso_duration if kind in NAMESPACES else n.integer,
        "^(ServiceLevel|Benchmark)$": n.level,
        "FileCount|Capacity|NumberOf|Memory|Disk|bound$": n.integer,
        "Count$|Month|Year|Processors": n.small_integer,
    }
    return next(
        (parser for pattern, parser in parsers.items() if re.search(pattern, name)), str
    )


def _cast_fields(kind, raw_fields):
    fields = [field for field in _FIELDS[kind].split() if not field.endswith("-")]
    field_values = {
        field.rstrip("*"): n.value(raw_fields.get(field.rstrip("*")))
        for field in fields
    }
    if any(field_values[field[:-1]] is None for field in fields if field.endswith("*")):
        return {"verdict": "missing_field"}
    record = {
        "verdict": "ok",
        "filled_fields": sum(text is not None for text in field_values.values()),
    }
    for name, text in field_values.items():
        column = (
            _COLUMN_BY_FIELD.get(name)
            or re.sub("([a-z])([A-Z])", r"\1_\2", name).lower()
        )
        try:
            record[column] = (
                None if text is None else _get_field_parser(kind, name)(text)
            )
        except n.PARSE_ERRORS:
            return {"verdict": "bad_value"}
    return record


def _fill_job_defaults(job):
    if job["service_level_type"] is None and job["service_level"] is None:
        job = job | {"service_level_type": "custom", "service_level": Decimal(1)}
    if job["fqan"] is not None:
        job = job | n.parse_vo_fields(job["fqan"])
    columns = ("global_user_name", "vo", "vo_group", "vo_role", "submit_host")
    level_type = job["service_level_type"] and job["service_level_type"].upper()
    defaults = {name: "None" for name in columns if job[name] is None}
    return job | defaults | {"service_level_type": level_type}


def _validate_job(job):
    level_type = job["service_level_type"]
    level = job["service_level"]
    is_supported = level_type in ("SI2K", "HEPSPEC") or (level_type, level) == (
        "CUSTOM",
        1,
    )
    if level is None or not is_supported:
        return "bad_level"
    return (
        "ok"
        if job["start_time"] <= job["end_time"] <= NOW + timedelta(days=2)
        else "bad_times"
    )


def _validate_summary(summary):
    year = summary["usage_year"]
    month = summary["usage_month"]
    if year < 1 or not 1 <= month <= 12 or (year, month) > (NOW.year, NOW.month):
        return "bad_month"
    month_start = datetime(year, month, 1)
    next_month_start = datetime(year + month // 12, month % 12 + 1, 1)
    earliest = summary["earliest_end_time"]
    latest = summary["latest_end_time"]
    if (
        earliest
        and not month_start <= earliest <= (latest or earliest) <= next_month_start
    ):
        return "bad_times"
    durations = (
        seconds for name, seconds in summary.items() if name.endswith("_duration")
    )
    return "negative" if min(durations) < 0 else "ok"
