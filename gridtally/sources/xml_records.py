"""XML field mappings for job, storage and summary records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, transform, when

from gridtally.functions.text import null_if_token
from gridtally.functions.xml_reader import FieldSelector, XmlRecordSpec
from gridtally.model.wire import JOB_XML, STORAGE_XML, SUMMARY_XML, Dialect, XmlKind
from gridtally.sources.fields import raw_record

# Storage record group attributes that map to dedicated columns.
_SUBGROUP, _ROLE = "subgroup", "role"

# Senders use both spellings of the group and role attribute types.
_VO_PICKS = {
    "VO": FieldSelector("Group"),
    "VOGroup": FieldSelector(
        "GroupAttribute", where="type", among=("group", "vo-group")
    ),
    "VORole": FieldSelector("GroupAttribute", where="type", among=("role", "vo-role")),
}

# Overrides for the default selector, which reads the first element with the field's name.
_PICK_OVERRIDES = {
    JOB_XML: {
        **_VO_PICKS,
        "FQAN": FieldSelector("GroupAttribute", where="type", among=("FQAN",)),
        "CpuDuration": FieldSelector(
            "CpuDuration", where="usageType", among=("all",), or_any=True
        ),
        "InfrastructureDescription": FieldSelector("Infrastructure", "description"),
        "InfrastructureType": FieldSelector("Infrastructure", "type"),
        "ServiceLevelType": FieldSelector("ServiceLevel", "type"),
    },
    SUMMARY_XML: {
        **_VO_PICKS,
        "Infrastructure": FieldSelector("Infrastructure", "type"),
    },
    STORAGE_XML: {
        "RecordId": FieldSelector("RecordIdentity", "recordId"),
        "CreateTime": FieldSelector("RecordIdentity", "createTime"),
        "SubGroup": FieldSelector(
            "GroupAttribute", where="attributeType", among=(_SUBGROUP,)
        ),
        "Role": FieldSelector("GroupAttribute", where="attributeType", among=(_ROLE,)),
    },
}

# Memory fields are ignored because their meaning varies between senders.
_IGNORED_FIELDS = ("MemoryReal", "MemoryVirtual")


def build_record_shape(kind: XmlKind, dialect: Dialect) -> XmlRecordSpec:
    """Build the spec that ``read_xml`` uses to extract records of this kind."""
    entry_selector = (
        FieldSelector("GroupAttribute", "attributeType")
        if kind is STORAGE_XML
        else None
    )
    namespaces = tuple(
        dialect.namespace(vocabulary) for vocabulary in kind.vocabularies
    )
    return XmlRecordSpec(
        kind.element, list(_build_picks(kind).values()), entry_selector, namespaces
    )


def extract_xml_records(kind: XmlKind) -> Column:
    """Return a routed message's ``raw_record`` structs, or null for other message kinds."""
    field_names = expr(f"array{tuple(_build_picks(kind))}")

    def to_raw_record(record: Column) -> Column:
        attributes = (
            _extract_custom_attributes(record["entries"])
            if kind is STORAGE_XML
            else None
        )
        return raw_record(field_names, record["values"], group_attributes=attributes)

    return when(col("kind") == kind.name, transform("xml_records", to_raw_record))


def _build_picks(kind: XmlKind) -> dict[str, FieldSelector]:
    field_names = (
        field.name for field in kind.fields if field.name not in _IGNORED_FIELDS
    )
    return {
        name: _PICK_OVERRIDES[kind].get(name, FieldSelector(name))
        for name in field_names
    }


def _extract_custom_attributes(entries: Column) -> Column:
    custom_entries = F.filter(
        entries, lambda entry: ~entry["label"].isin(_SUBGROUP, _ROLE).eqNullSafe(True)
    )
    return transform(
        custom_entries,
        lambda entry: struct(
            null_if_token(entry["label"]), null_if_token(entry["text"])
        ),
    )
