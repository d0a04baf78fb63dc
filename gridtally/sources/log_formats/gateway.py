"""Parse gateway logs: quoted ``key=value`` pairs that link a grid user to a scheduler job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    isnull,
    lit,
    regexp_extract,
    when,
)

from gridtally.functions.identity import validity_window, parse_vo_fields
from gridtally.functions.text import null_if_token
from gridtally.functions.times import from_epoch, iso_epoch
from gridtally.model import inputs
from gridtally.model.columns import STRING
from gridtally.sources.log_formats import base
from gridtally.sources.log_formats.base import LogFormat

_FIELDS = {**inputs.SUBMISSION_FIELDS, **inputs.VO_FIELDS, **inputs.MATCH_WINDOW_FIELDS}

# Maps each column to its log key. Every line must contain all of these keys.
_LOG_KEY_BY_COLUMN = {
    "time_text": "timestamp",
    "global_user_name": "userDN",
    "fqan": "userFQAN",
    "ce": "ceID",
    "global_job_id": "jobID",
    "lrms_id": "lrmsID",
}


def _parse(lines: DataFrame) -> DataFrame:
    string_columns = (name for name, dtype in _FIELDS.items() if dtype == STRING)
    submissions = (
        lines.withColumn("pieces", concat(lit('"'), "line_text"))
        .withColumns(
            {name: _first_value(key) for name, key in _LOG_KEY_BY_COLUMN.items()}
        )
        .withColumns(
            {
                "lacks_key": isnull(concat(*_LOG_KEY_BY_COLUMN)),
                "submitted": iso_epoch("time_text"),
                **parse_vo_fields("fqan"),
            }
        )
        .withColumns(
            {
                "submitted_at": from_epoch(col("submitted")),
                **{name: null_if_token(col(name)) for name in string_columns},
            }
        )
        .withColumns(validity_window("submitted_at"))
    )
    failures = {
        "a piece has no '='": col("pieces").rlike('"[^"=]{2,}+(?!=)'),
        "a key is missing": col("lacks_key"),
        **base.check_required_columns(("submitted_at", "ce", "lrms_id")),
    }
    return base.judge(submissions, failures)


def _first_value(key: str) -> Column:
    """Extract the first value for ``key``, since a job is charged to the user's first FQAN."""
    key_prefix = f'"{key}='
    value = regexp_extract("pieces", f'{key_prefix}([^"]*)', 1)
    return when(contains("pieces", lit(key_prefix)), value)


GATEWAY = LogFormat(
    "gateway",
    _parse,
    _FIELDS,
    required=("ce", "lrms_id", "submitted_at"),
    marker=_LOG_KEY_BY_COLUMN["lrms_id"],
)
