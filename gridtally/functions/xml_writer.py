"""Column expressions for building escaped XML fragments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)

# Whitespace is escaped too, because parsers would otherwise normalise it.
_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_INVALID_XML_CHARS = r"\x00-\x1F\uFFFE\uFFFF"


def with_xml_column(df: DataFrame, name: str, fragment: Column) -> DataFrame:
    """Add an XML column from a fragment built with ``escaped_column``.

    All string columns are escaped in a single array transform. With a separate expression per
    column, the generated code would grow too large for the JVM to compile.
    """
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    fields = ", ".join(
        f"_safe[{index}] AS `{column}`" for index, column in enumerate(string_columns)
    )
    return (
        df.withColumn("_safe", transform(array(*string_columns), _escape))
        .withColumn("_escaped", expr(f"struct({fields})"))
        .withColumn(name, fragment)
        .drop("_safe", "_escaped")
    )


def escaped_column(column: str) -> Column:
    """Return a column's XML-escaped value. Invalid XML characters are replaced with U+FFFD."""
    return col(f"_escaped.`{column}`")


def element(
    name: str,
    content: Column | str = "",
    attributes: Mapping[str, Column | str] | None = None,
) -> Column:
    """Build an element from escaped parts. It is null, and so omitted, if any part is null."""
    parts: list[Column | str] = []
    prefix = f"<{name}"
    for attribute, value in (attributes or {}).items():
        parts += [f'{prefix} {attribute}="', value]
        prefix = '"'
    return concat(*map(lit, [*parts, f"{prefix}>", content, f"</{name}>"]))


def container_element(name: str, *children: Column) -> Column:
    """Build an element that wraps the non-null ``children``."""
    return element(name, concat_ws("", *children))


def _escape(text: Column) -> Column:
    escaped = text
    for character, entity in _ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    escaped = regexp_replace(escaped, f"[{_INVALID_XML_CHARS}]", "\ufffd")
    return when(
        text.rlike(f"[{''.join(_ENTITIES)}{_INVALID_XML_CHARS}]"), escaped
    ).otherwise(text)
