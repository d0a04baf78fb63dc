"""Apply log parsers to a DataFrame of log lines.

Every row is preserved and assigned an ``outcome``, so a malformed line never fails a job. The
input must have ``line_text``; the built-in formats also read ``site`` and ``parser_options``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    upper,
    when,
)

from gridtally.model import inputs
from gridtally.model.columns import STRING, Columns
from gridtally.sources.log_formats import (
    FAILED,
    GATEWAY,
    PARSED,
    LogFormat,
    built_in_formats,
)

# An event's scheduler label is this prefix plus the uppercase format name.
INFRASTRUCTURE_PREFIX = "ACCT-GATE-"


def ingest_logs(
    lines: DataFrame, format_name: str, formats: Sequence[LogFormat] | None = None
) -> DataFrame:
    """Parse all lines with the named format, looked up in ``formats`` or the built-in formats.

    Replaces ``line_text`` with ``outcome``, ``reason`` and the format's fields. The fields are
    null unless the line was parsed. Raises ``ValueError`` if the format is unknown or the
    parser's output does not match its declared schema.
    """
    formats_by_name = {fmt.name: fmt for fmt in formats or built_in_formats()}
    if format_name not in formats_by_name:
        raise ValueError(
            f"Unknown log format {format_name!r}; known are {sorted(formats_by_name)}."
        )
    log_format = formats_by_name[format_name]
    parsed, parse_result = _parse(lines, log_format)
    # The generator blocks predicate pushdown. With a plain projection, a downstream filter on
    # the outcome would be pushed down and duplicate the entire parser expression.
    return parsed.select(
        *lines.drop("line_text", *log_format.fields).columns,
        inline(array(parse_result)),
    )


def ingest_mixed_logs(lines: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    """Parse lines like ``ingest_logs``, using the format named in each row's ``log_format``.

    Lines with an unknown format are marked as failed. The output always includes both event and
    submission fields, regardless of ``formats``.
    """
    fields = {**inputs.EVENT_FIELDS, **GATEWAY.fields}
    for fmt in formats:
        fields.update(fmt.fields)
    results = apply_parsers(
        lines.drop(*fields), formats, lambda fmt: col("log_format") == fmt.name
    )
    is_known_format = (
        col("log_format").isin([fmt.name for fmt in formats]).eqNullSafe(True)
    )
    fallbacks = {
        "outcome": lit(FAILED),
        "reason": when(~is_known_format, "unknown log format"),
        **{name: lit(None).cast(dtype) for name, dtype in fields.items()},
    }

    def coalesce_field(name: str) -> Column:
        formats_with_field = (
            fmt for fmt in formats if name in fmt.fields or name not in fields
        )
        return coalesce(
            *(get_parse_result(fmt)[name] for fmt in formats_with_field),
            fallbacks[name],
        ).alias(name)

    return results.select(
        *lines.drop("line_text", *fields).columns, *map(coalesce_field, fallbacks)
    )


def apply_parsers(
    lines: DataFrame,
    formats: Sequence[LogFormat],
    predicate: Callable[[LogFormat], Column],
) -> DataFrame:
    """Add a result column per format (see ``get_parse_result``), null where it does not apply.

    The parsers are chained in a single scan. Each sees a null ``line_text`` on rows that do not
    match ``predicate``, which can read the original text from ``whole_line``.
    """
    results = lines.withColumnRenamed("line_text", "whole_line")
    for fmt in formats:
        masked_lines = results.withColumn(
            "line_text", when(predicate(fmt), col("whole_line"))
        )
        parsed, parse_result = _parse(masked_lines, fmt)
        masked_result = explode(array(when(predicate(fmt), parse_result)))
        results = parsed.select(
            *map(_quote_identifier, results.columns),
            masked_result.alias(f"as {fmt.name}"),
        )
    return results


def get_parse_result(log_format: LogFormat) -> Column:
    """Return the struct of outcome, reason and fields that ``apply_parsers`` adds for a format."""
    return col(_quote_identifier(f"as {log_format.name}"))


def select_events(ingested: DataFrame) -> DataFrame:
    """Select the successfully parsed scheduler events from mixed logs."""
    infrastructure = concat(lit(INFRASTRUCTURE_PREFIX), upper("log_format"))
    parsed = ingested.filter(
        (col("outcome") == PARSED) & (col("log_format") != GATEWAY.name)
    )
    return parsed.withColumn("infrastructure", infrastructure).drop(
        "outcome", "reason", *GATEWAY.fields
    )


def select_submissions(ingested: DataFrame) -> DataFrame:
    """Select the successfully parsed gateway submissions from mixed logs."""
    parsed = ingested.filter(
        (col("outcome") == PARSED) & (col("log_format") == GATEWAY.name)
    )
    return parsed.drop("outcome", "reason", *inputs.EVENT_FIELDS)


def _parse(lines: DataFrame, log_format: LogFormat) -> tuple[DataFrame, Column]:
    """Run the parser and return its output with a struct of outcome, reason and declared fields."""
    parsed = log_format.parse(lines)
    actual_schema = dict(parsed.dtypes)
    _check_schema(log_format, lines.columns, actual_schema)
    fields_sql = ", ".join(
        (
            f"IF(outcome = '{PARSED}', {name}, NULL) AS {name}"
            if name in actual_schema
            else f"CAST(NULL AS {dtype}) AS {name}"
        )
        for name, dtype in log_format.fields.items()
    )
    return parsed, expr(f"struct(outcome, reason, {fields_sql})")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _check_schema(
    log_format: LogFormat, input_columns: Sequence[str], actual_schema: Columns
) -> None:
    expected_schema = {"outcome": STRING, "reason": STRING, **log_format.fields}
    required_columns = (*input_columns, "outcome", "reason", *log_format.required)
    errors = [
        f"{name} is absent" for name in required_columns if name not in actual_schema
    ]
    errors += [
        f"{name} is {actual_schema[name]}, not {dtype}"
        for name, dtype in expected_schema.items()
        if actual_schema.get(name, dtype) != dtype
    ]
    if errors:
        raise ValueError(
            f"Format {log_format.name!r} breaks the schema: {'; '.join(errors)}."
        )
