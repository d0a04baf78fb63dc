"""Test helpers for building DataFrames, reading sample datasets and comparing results."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.model import inputs
from gridtally.model.columns import SERVICE_LEVEL_TYPE, TIMESTAMP, Columns, to_ddl
from gridtally.model.tables import TableSpec
from gridtally.store.table import Table

Row = Mapping[str, object]

TEXT_TABLES = ("documents", "benchmark")

_PARSER_BY_TYPE = {
    TIMESTAMP: datetime.fromisoformat,
    "date": date.fromisoformat,
    SERVICE_LEVEL_TYPE: Decimal,
}


@dataclass(frozen=True)
class DataFolder:
    """A directory of Parquet input tables, readable as Python dicts or as DuckDB views."""

    path: str

    def rows(self, table_name: str) -> list[dict]:
        return _read_rows(f"{self.path}/{table_name}.parquet")

    def sql(self, query: str, **overrides: Iterable[Row]) -> list[dict]:
        """Run a DuckDB query over the tables, replacing the rows of any named in ``overrides``."""
        with duckdb.connect() as connection:
            for name in (*inputs.SCHEMAS_BY_NAME, *TEXT_TABLES):
                arrow_table = pq.read_table(f"{self.path}/{name}.parquet")
                if name in overrides:
                    arrow_table = pa.Table.from_pylist(
                        list(overrides[name]), arrow_table.schema
                    )
                connection.register(name, arrow_table)
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def sample_folder(name: str) -> DataFolder:
    return DataFolder(str(Path(os.environ["TEST_DATA_DIR"], name)))


def table(
    spark: SparkSession, columns: Columns, rows: Iterable[Row], **defaults
) -> DataFrame:
    """Build a DataFrame from partial rows. Timestamps, dates and decimals may be strings."""

    def coerce_value(name: str, value: object) -> object:
        parser = _PARSER_BY_TYPE.get(columns[name])
        return parser(value) if parser and isinstance(value, str | int) else value

    records = [
        {k: coerce_value(k, v) for k, v in {**defaults, **row}.items()} for row in rows
    ]
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*(columns or df.columns))
    rows = selected_df.orderBy(*selected_df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def assert_same_rows(actual: DataFrame, expected: Iterable[Row]) -> None:
    """Assert rows match on the columns of ``actual``, ignoring order. Omitted values are null."""
    columns = actual.columns
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(
        tuple(row.get(name) for name in columns) for row in expected
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{columns}\n{len(extra)} unexpected: {sorted(extra, key=str)[:3]}"
        f"\n{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame, folder: DataFolder, query: str, **overrides
) -> None:
    expected = folder.sql(query, **overrides)
    if expected:
        assert sorted(actual.columns) == sorted(expected[0])
    assert_same_rows(actual, expected)


def make_corrupted_copies(texts: Sequence[str], count: int) -> list[str]:
    """Return fuzzed copies of the texts with one or two deletions, duplications or insertions."""
    rng = random.Random(7)
    noise = [
        *' \t\r\n:;|="/+-.,%<&0TZé\u00a0\u0663',
        "%%",
        "null",
        "1e3",
        "9" * 11,
        "9" * 25,
    ]

    def corrupt(text: str) -> str:
        offset = rng.randrange(len(text) + 1)
        fragment = text[offset : offset + rng.randrange(1, 12)]
        replacement = rng.choice(
            ["", fragment * 2, rng.choice(noise), rng.choice(noise) + fragment]
        )
        return text[:offset] + replacement + text[offset + len(fragment) :]

    corrupted_texts = (corrupt(rng.choice(texts)) for _ in range(count))
    return [corrupt(text) if rng.random() < 0.3 else text for text in corrupted_texts]


def read_outgoing_messages(outgoing_dir: Path) -> list[str]:
    """Return the bodies of all messages under an outgoing directory."""
    return [
        path.read_bytes().decode() for path in sorted(outgoing_dir.rglob("part-*.txt"))
    ]


def list_data_files(target: Table) -> set[str]:
    """Return the paths of a table's data files, relative to the table directory."""
    return {
        str(path.relative_to(target.path)) for path in Path(target.path).rglob("part-*")
    }


@contextmanager
def stopped_before_writing(layout: TableSpec) -> Iterator[None]:
    """Inject a failure just before the given table is written, and assert the block raises it."""
    original_write = Table._write

    def write_or_fail(target: Table, *args) -> None:
        if target.layout is layout:
            raise InterruptedError("stopped by the test")
        original_write(target, *args)

    with mock.patch.object(Table, "_write", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@cache
def _read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()
