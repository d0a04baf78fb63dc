"""Small test corpora and pure-Python reference implementations for computing expected results."""

import os
import random
import re
import string
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "\t Ünï ÉÈ\u00a0x\x0by\r\n",
    "日本語 😀",
    "a\x00b c",
    "x" * 3000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to two partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars if only one), sorted by the first column of ``df``."""
    rows = sorted(df.select(df.columns[0], *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that clash with an operator's internal names, plus one needing quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], lit("clutter")))


def prose(chance: random.Random, words: int) -> str:
    """Generate synthetic text made of random pseudo-words."""
    syllables = "the ing an er on re at en nd ti es or".split()
    return " ".join(
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(words)
    )


def reference_tokenise(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
