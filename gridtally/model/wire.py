"""The message formats in which sites and servers exchange records."""

import re
from dataclasses import dataclass

from gridtally.model.columns import INT, SERVICE_LEVEL_TYPE, LONG, STRING, TIMESTAMP

MAX_RECORDS_PER_MESSAGE = 1000
RECORD_SEPARATOR = "%%"
WITHHELD = "withheld"
UNKNOWN_KIND = "unknown"

# Overrides for fields whose column name is not the snake_case form of the field name.
_COLUMN_NAMES = {
    "Month": "usage_month",
    "Year": "usage_year",
    "SiteName": "site",
    "Infrastructure": "infrastructure_type",
    "VMUUID": "vm_uuid",
    "Benchmark": "benchmark_value",
    "Group": "group_name",
    "Role": "role_name",
}
_WORD_BREAK = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]{2})")


@dataclass(frozen=True)
class Field:
    """A record field, named as it appears in messages."""

    name: str
    type: str = STRING
    mandatory: bool = False

    @property
    def column(self) -> str:
        return _COLUMN_NAMES.get(self.name) or _WORD_BREAK.sub("_", self.name).lower()

    @property
    def is_duration(self) -> bool:
        return self.name.endswith("Duration")


@dataclass(frozen=True)
class TextKind:
    """A text message format: a header line followed by records of ``Name: value`` lines.

    ``fields`` are in serialisation order. Fields listed in ``ignored`` are accepted but not
    parsed. The version only matters when it distinguishes two formats.
    """

    name: str
    title: str
    version: str
    fields: tuple[Field, ...]
    ignored: tuple[str, ...] = ()
    version_matters: bool = False


@dataclass(frozen=True)
class XmlKind:
    """An XML message format: one record element, or several under a pluralised root element.

    ``borrows`` is an optional second format whose namespace supplies some of the XML names.
    """

    name: str
    namespace_path: str
    prefix: str
    element: str
    fields: tuple[Field, ...]
    borrows: "XmlKind | None" = None

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def vocabularies(self) -> "tuple[XmlKind, ...]":
        return (self, self.borrows) if self.borrows else (self,)

    def tag(self, name: str) -> str:
        return f"{self.prefix}:{name}"


MessageKind = TextKind | XmlKind


@dataclass(frozen=True)
class Dialect:
    """The header prefix and XML namespace root shared by the members of a grid."""

    header_prefix: str = "ACCT"
    namespace_root: str = "http://schemas.example/namespaces/"

    def title(self, kind: TextKind) -> str:
        return f"{self.header_prefix}-{kind.title}"

    def header(self, kind: TextKind) -> str:
        return f"{self.title(kind)}: {kind.version}"

    def namespace(self, kind: XmlKind) -> str:
        return self.namespace_root + kind.namespace_path


DEFAULT_DIALECT = Dialect()

# Message format definitions. Fields are listed in serialisation order.

JOB = TextKind(
    "job",
    "individual-job-message",
    "v0.3",
    (
        Field("Site", mandatory=True),
        Field("SubmitHost"),
        Field("MachineName"),
        Field("Queue"),
        Field("LocalJobId", mandatory=True),
        Field("LocalUserId"),
        Field("GlobalUserName"),
        Field("FQAN"),
        Field("VO"),
        Field("VOGroup"),
        Field("VORole"),
        Field("WallDuration", LONG, mandatory=True),
        Field("CpuDuration", LONG, mandatory=True),
        Field("Processors", INT),
        Field("NodeCount", INT),
        Field("StartTime", TIMESTAMP, mandatory=True),
        Field("EndTime", TIMESTAMP, mandatory=True),
        Field("InfrastructureDescription"),
        Field("InfrastructureType"),
        Field("MemoryReal", LONG),
        Field("MemoryVirtual", LONG),
        Field("ServiceLevelType"),
        Field("ServiceLevel", SERVICE_LEVEL_TYPE),
    ),
    ignored=("SubmitHostType", "UpdateTime"),
)

SUMMARY = TextKind(
    "summary",
    "summary-job-message",
    "v0.2",
    (
        Field("Site", mandatory=True),
        Field("Month", INT, mandatory=True),
        Field("Year", INT, mandatory=True),
        Field("GlobalUserName"),
        Field("VO"),
        Field("VOGroup"),
        Field("VORole"),
        Field("SubmitHost"),
        Field("InfrastructureType"),
        Field("ServiceLevelType"),
        Field("ServiceLevel", SERVICE_LEVEL_TYPE),
        Field("NodeCount", INT),
        Field("Processors", INT),
        Field("EarliestEndTime", TIMESTAMP),
        Field("LatestEndTime", TIMESTAMP),
        Field("WallDuration", LONG, mandatory=True),
        Field("CpuDuration", LONG, mandatory=True),
        Field("NumberOfJobs", LONG, mandatory=True),
    ),
    ignored=("UpdateTime",),
    version_matters=True,
)

NORMALISED = TextKind(
    "normalised",
    "summary-job-message",
    "v0.3",
    (
        Field("Site", mandatory=True),
        Field("Month", INT, mandatory=True),
        Field("Year", INT, mandatory=True),
        Field("GlobalUserName"),
        Field("VO"),
        Field("VOGroup"),
        Field("VORole"),
        Field("SubmitHost"),
        Field("Infrastructure"),
        Field("NodeCount", INT),
        Field("Processors", INT),
        Field("EarliestEndTime", TIMESTAMP),
        Field("LatestEndTime", TIMESTAMP),
        Field("WallDuration", LONG, mandatory=True),
        Field("CpuDuration", LONG, mandatory=True),
        Field("NormalisedWallDuration", LONG, mandatory=True),
        Field("NormalisedCpuDuration", LONG, mandatory=True),
        Field("NumberOfJobs", LONG, mandatory=True),
    ),
    ignored=("UpdateTime",),
    version_matters=True,
)

SYNC = TextKind(
    "sync",
    "sync-message",
    "v0.1",
    (
        Field("Site", mandatory=True),
        Field("SubmitHost"),
        Field("NumberOfJobs", LONG, mandatory=True),
        Field("Month", INT, mandatory=True),
        Field("Year", INT, mandatory=True),
    ),
)

CLOUD = TextKind(
    "cloud",
    "cloud-message",
    "v0.4",
    (
        Field("RecordCreateTime", TIMESTAMP),
        Field("VMUUID", mandatory=True),
        Field("SiteName", mandatory=True),
        Field("CloudComputeService"),
        Field("MachineName"),
        Field("LocalUserId"),
        Field("LocalGroupId"),
        Field("GlobalUserName"),
        Field("FQAN"),
        Field("Status"),
        Field("StartTime", TIMESTAMP),
        Field("EndTime", TIMESTAMP),
        Field("SuspendDuration", LONG),
        Field("WallDuration", LONG),
        Field("CpuDuration", LONG),
        Field("CpuCount", INT),
        Field("NetworkType"),
        Field("NetworkInbound", LONG),
        Field("NetworkOutbound", LONG),
        Field("PublicIPCount", INT),
        Field("Memory", LONG),
        Field("Disk", LONG),
        Field("BenchmarkType"),
        Field("Benchmark", SERVICE_LEVEL_TYPE),
        Field("StorageRecordId"),
        Field("ImageId"),
        Field("CloudType"),
    ),
    ignored=(
        "VO",
        "VOGroup",
        "VORole",
        "UpdateTime",
        "MeasurementTime",
        "MeasurementMonth",
        "MeasurementYear",
    ),
)

CLOUD_SUMMARY = TextKind(
    "cloud_summary",
    "cloud-summary-message",
    "v0.4",
    (
        Field("SiteName", mandatory=True),
        Field("CloudComputeService"),
        Field("Month", INT, mandatory=True),
        Field("Year", INT, mandatory=True),
        Field("GlobalUserName"),
        Field("VO"),
        Field("VOGroup"),
        Field("VORole"),
        Field("Status"),
        Field("CloudType"),
        Field("ImageId"),
        Field("EarliestStartTime", TIMESTAMP),
        Field("LatestStartTime", TIMESTAMP),
        Field("WallDuration", LONG),
        Field("CpuDuration", LONG),
        Field("CpuCount", INT),
        Field("NetworkInbound", LONG),
        Field("NetworkOutbound", LONG),
        Field("Memory", LONG),
        Field("Disk", LONG),
        Field("BenchmarkType"),
        Field("Benchmark", SERVICE_LEVEL_TYPE),
        Field("NumberOfVMs", LONG, mandatory=True),
    ),
    ignored=("UpdateTime",),
)

JOB_XML = XmlKind("job_xml", "2012/11/computerecord", "urf", "UsageRecord", JOB.fields)

SUMMARY_XML = XmlKind(
    "summary_xml",
    "2012/11/aggregatedcomputerecord",
    "aur",
    "SummaryRecord",
    NORMALISED.fields,
    borrows=JOB_XML,
)

STORAGE_XML = XmlKind(
    "storage_xml",
    "2011/02/storagerecord",
    "sr",
    "StorageUsageRecord",
    (
        Field("RecordId", mandatory=True),
        Field("CreateTime", TIMESTAMP, mandatory=True),
        Field("StorageSystem", mandatory=True),
        Field("Site"),
        Field("StorageShare"),
        Field("StorageMedia"),
        Field("StorageClass"),
        Field("FileCount", LONG),
        Field("DirectoryPath"),
        Field("LocalUser"),
        Field("LocalGroup"),
        Field("UserIdentity"),
        Field("Group"),
        Field("SubGroup"),
        Field("Role"),
        Field("StartTime", TIMESTAMP, mandatory=True),
        Field("EndTime", TIMESTAMP, mandatory=True),
        Field("ResourceCapacityUsed", LONG, mandatory=True),
        Field("LogicalCapacityUsed", LONG),
        Field("ResourceCapacityAllocated", LONG),
    ),
)

TEXT_KINDS = (JOB, SUMMARY, NORMALISED, SYNC, CLOUD, CLOUD_SUMMARY)
XML_KINDS = (JOB_XML, STORAGE_XML, SUMMARY_XML)
