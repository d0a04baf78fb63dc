"""XML serialisation of job, storage and summary records."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, when

from gridtally.functions.text import has_value
from gridtally.functions.times import format_timestamp, format_iso_utc
from gridtally.functions.xml_writer import (
    container_element,
    element,
    escaped_column,
    with_xml_column,
)
from gridtally.model.columns import STRING
from gridtally.model.wire import JOB_XML, STORAGE_XML, SUMMARY_XML, Dialect, XmlKind
from gridtally.sinks.outbox import Frame


@dataclass(frozen=True)
class _ElementBuilder:
    """Builds XML elements, with separate namespace prefixes for tags and attributes."""

    elements: XmlKind
    attributes: XmlKind

    def __call__(
        self, name: str, content: Column | str = "", **attributes: Column | str
    ) -> Column:
        prefixed_attrs = {
            self.attributes.tag(key): value for key, value in attributes.items()
        }
        return element(self.elements.tag(name), content, prefixed_attrs)

    def around(self, name: str, *children: Column) -> Column:
        return container_element(self.elements.tag(name), *children)


_JOB = _ElementBuilder(JOB_XML, JOB_XML)
_STORAGE = _ElementBuilder(STORAGE_XML, STORAGE_XML)
_SUMMARY = _ElementBuilder(SUMMARY_XML, JOB_XML)


def with_job_xml(jobs: DataFrame, created_at: datetime) -> DataFrame:
    """Add each job's ``UsageRecord`` XML as ``record`` and its identifier as ``record_id``."""
    record_id = concat_ws(
        " ", "machine_name", "local_job_id", format_timestamp(col("end_time"))
    )
    record = _JOB.around(
        JOB_XML.element,
        _JOB(
            "RecordIdentity",
            createTime=_to_iso_seconds(created_at),
            recordId=escaped_column("record_id"),
        ),
        _JOB.around("JobIdentity", _JOB("LocalJobId", escaped_column("local_job_id"))),
        _JOB.around(
            "UserIdentity",
            *_user_and_vo_elements(),
            _JOB("GroupAttribute", _format_optional("fqan"), type="FQAN"),
            *_group_and_role_elements(),
            _JOB("LocalUserId", _format_optional("local_user_id")),
        ),
        _JOB("Status", "completed"),
        _JOB("Infrastructure", type=escaped_column("infrastructure_type")),
        _JOB("WallDuration", _duration("wall_duration")),
        _JOB("CpuDuration", _duration("cpu_duration"), usageType="all"),
        _JOB(
            "ServiceLevel",
            _format_number("service_level"),
            type=escaped_column("service_level_type"),
        ),
        _JOB(
            "Memory",
            _format_if_positive("memory_real"),
            type="Physical",
            storageUnit="KB",
        ),
        _JOB(
            "Memory",
            _format_if_positive("memory_virtual"),
            type="Shared",
            storageUnit="KB",
        ),
        _JOB("NodeCount", _format_if_positive("node_count")),
        _JOB("Processors", _format_if_positive("processors")),
        _JOB("EndTime", _format_timestamp("end_time")),
        _JOB("StartTime", _format_timestamp("start_time")),
        _JOB("MachineName", escaped_column("machine_name")),
        _JOB("SubmitHost", _format_optional("submit_host")),
        _JOB("Queue", escaped_column("queue")),
        _JOB("Site", escaped_column("site")),
    )
    return with_xml_column(jobs.withColumn("record_id", record_id), "record", record)


def with_storage_xml(storage_records: DataFrame, created_at: datetime) -> DataFrame:
    """Add each row's ``StorageUsageRecord`` XML as ``record``, omitting custom group attributes."""
    record = _STORAGE.around(
        STORAGE_XML.element,
        _STORAGE(
            "RecordIdentity",
            createTime=_to_iso_seconds(created_at),
            recordId=escaped_column("record_id"),
        ),
        _STORAGE("StorageSystem", escaped_column("storage_system")),
        _STORAGE("Site", _format_optional("site")),
        _STORAGE("StorageShare", _format_optional("storage_share")),
        _STORAGE("StorageMedia", _format_optional("storage_media")),
        _STORAGE("StorageClass", _format_optional("storage_class")),
        _STORAGE("FileCount", _format_number("file_count")),
        _STORAGE("DirectoryPath", _format_optional("directory_path")),
        _STORAGE.around(
            "SubjectIdentity",
            _STORAGE("LocalUser", _format_optional("local_user")),
            _STORAGE("LocalGroup", _format_optional("local_group")),
            _STORAGE("UserIdentity", _format_optional("user_identity")),
            _STORAGE("Group", _format_optional("group_name")),
            _STORAGE(
                "GroupAttribute",
                _format_optional("sub_group"),
                attributeType="subgroup",
            ),
            _STORAGE(
                "GroupAttribute", _format_optional("role_name"), attributeType="role"
            ),
        ),
        _STORAGE("StartTime", _format_timestamp("start_time")),
        _STORAGE("EndTime", _format_timestamp("end_time")),
        _STORAGE("ResourceCapacityUsed", _format_number("resource_capacity_used")),
        _STORAGE("LogicalCapacityUsed", _format_number("logical_capacity_used")),
        _STORAGE(
            "ResourceCapacityAllocated", _format_number("resource_capacity_allocated")
        ),
    )
    return with_xml_column(storage_records, "record", record)


def with_summary_xml(
    summaries: DataFrame, normalised: bool, include_identity: bool = False
) -> DataFrame:
    """Add each row's ``SummaryRecord`` XML as ``record``, omitting the user and VO by default."""
    if normalised:
        normalisation_elements = [
            _SUMMARY("NormalisedWallDuration", _duration("normalised_wall_duration")),
            _SUMMARY("NormalisedCpuDuration", _duration("normalised_cpu_duration")),
        ]
    else:
        level_type = escaped_column("service_level_type")
        normalisation_elements = [
            _SUMMARY("ServiceLevel", _format_number("service_level"), type=level_type)
        ]
    identity_elements = _user_and_vo_elements() if include_identity else []
    record = _SUMMARY.around(
        SUMMARY_XML.element,
        _SUMMARY("Site", escaped_column("site")),
        _SUMMARY("Month", _format_number("usage_month")),
        _SUMMARY("Year", _format_number("usage_year")),
        _SUMMARY.around(
            "UserIdentity", *identity_elements, *_group_and_role_elements()
        ),
        _SUMMARY("SubmitHost", escaped_column("submit_host")),
        _SUMMARY("Infrastructure", type=escaped_column("infrastructure_type")),
        _SUMMARY("EarliestEndTime", _format_timestamp("earliest_end_time")),
        _SUMMARY("LatestEndTime", _format_timestamp("latest_end_time")),
        _SUMMARY("WallDuration", _duration("wall_duration")),
        _SUMMARY("CpuDuration", _duration("cpu_duration")),
        *normalisation_elements,
        _SUMMARY("NumberOfJobs", _format_number("number_of_jobs")),
        _SUMMARY("NodeCount", _format_if_positive("node_count")),
        _SUMMARY("Processors", _format_if_positive("processors")),
    )
    return with_xml_column(summaries, "record", record)


def message_frame(kind: XmlKind, dialect: Dialect) -> Frame:
    """Return a message's header, record separator and footer, without the trailing newline."""
    root = kind.tag(f"{kind.element}s")
    header = f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}{_namespace_declarations(kind, dialect)}>\n'
    return header, "\n", f"\n</{root}>"


def to_xml_document(record: Column | str, kind: XmlKind, dialect: Dialect) -> Column:
    """Add the message's namespace declarations to a record to make it a standalone document."""
    tag = kind.tag(kind.element)
    return replace(
        record, lit(f"<{tag}>"), lit(f"<{tag}{_namespace_declarations(kind, dialect)}>")
    )


def _namespace_declarations(kind: XmlKind, dialect: Dialect) -> str:
    return "".join(
        f' xmlns:{k.prefix}="{dialect.namespace(k)}"' for k in kind.vocabularies
    )


def _user_and_vo_elements() -> list[Column]:
    return [
        _JOB(
            "GlobalUserName", _format_optional("global_user_name"), type="opensslCompat"
        ),
        _JOB("Group", _format_optional("vo")),
    ]


def _group_and_role_elements() -> list[Column]:
    return [
        _JOB("GroupAttribute", _format_optional("vo_group"), type="vo-group"),
        _JOB("GroupAttribute", _format_optional("vo_role"), type="vo-role"),
    ]


def _format_optional(column: str) -> Column:
    return when(has_value(col(column)), escaped_column(column))


def _format_number(column: str) -> Column:
    return col(column).cast(STRING)


def _format_if_positive(column: str) -> Column:
    return when(col(column) > 0, _format_number(column))


def _duration(column: str) -> Column:
    return concat(lit("PT"), _format_number(column), lit("S"))


def _format_timestamp(column: str) -> Column:
    return format_iso_utc(col(column))


def _to_iso_seconds(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="seconds")
