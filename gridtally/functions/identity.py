"""Who did the work: attribute paths (FQANs), certificate names (DNs) and submission windows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    regexp_substr,
    substring_index,
    timestamp_add,
    when,
)

from gridtally.functions.text import MISSING

# A submission can match jobs that end from a day before it until four weeks after it.
DAYS_VALID_BEFORE = 1
DAYS_VALID_AFTER = 28


def parse_vo_fields(fqan: Column | str) -> dict[str, Column]:
    """Parse the VO, group and role from the first FQAN in a list like ``/vo/group/Role=r;/other``.

    The group is the full path before the role. A value that is not a path is used as the VO
    name, with a null group and role.
    """
    path = substring_index(fqan, ";", 1)
    is_path = path.startswith("/")
    first_segment = substring_index(substring_index(path, "/", 2), "/", -1)
    role = regexp_substr(path, lit("(?i)(?<=/)role=[^/]*"))
    group = regexp_replace(path, r"(?is)/role=.*|/(?=/|\z)", "")
    return {
        "vo": when(is_path, first_segment).otherwise(path),
        "vo_group": when(is_path, group),
        "vo_role": when(is_path, coalesce(role, lit(MISSING))),
    }


def is_valid_dn(name: Column) -> Column:
    """Whether a certificate name is in the slash form ``/a/b``, and not in the comma form."""
    return name.like("/%/%") & ~name.contains(", ")


def validity_window(
    submitted_at: Column | str,
    days_before: int = DAYS_VALID_BEFORE,
    days_after: int = DAYS_VALID_AFTER,
) -> dict[str, Column]:
    """Return the half-open interval in which a job must end to match a submission."""
    return {
        "valid_from": timestamp_add("DAY", lit(-days_before), submitted_at),
        "valid_until": timestamp_add("DAY", lit(days_after), submitted_at),
    }
