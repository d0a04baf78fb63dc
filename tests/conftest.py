import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtally.model import inputs
from gridtally.session import build_session
from gridtally.store.warehouse import Warehouse
from tests.support import TEXT_TABLES, DataFolder, sample_folder

# Natural key columns of each typed table.
_TABLE_KEYS = {
    "batch_events": ("site", "machine_name", "job_name"),
    "submissions": ("site", "lrms_id"),
    "job_records": ("site", "end_time", "local_job_id"),
    "summary_records": ("site", "usage_year", "usage_month", "submit_host"),
    "vm_records": ("vm_uuid",),
    "storage_records": ("record_id",),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, with DST, to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_FOLDERS", "roughened").split()
)
def folder(request, tmp_path_factory):
    """Provide sample data plus skewed, dirty rows. Set ``TEST_FOLDERS`` to use other datasets."""
    if request.param != "roughened":
        return sample_folder(request.param)
    source = sample_folder("sf0.01")
    target = tmp_path_factory.mktemp("roughened")
    hot_event = source.rows("batch_events")[0]
    hot_submission = {**hot_event, "lrms_id": hot_event["job_name"]}
    for name in (*inputs.SCHEMAS_BY_NAME, "log_files", *TEXT_TABLES):
        rows = source.rows(name)
        if name in _TABLE_KEYS:
            hot_row = hot_submission if name == "submissions" else rows[0]
            rows = rows + _make_skewed_copies(
                rows, {column: hot_row[column] for column in _TABLE_KEYS[name]}
            )
        schema = pq.read_schema(f"{source.path}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{name}.parquet")
    return DataFolder(str(target))


def _make_skewed_copies(rows, hot_key):
    """Generate copies with a third on one hot key, extra nulls and randomised arrival times.

    The last key column gets a suffix so that the copies never replace the original sample rows.
    """
    rng = random.Random(1)
    nullable_cols = [name for name in rows[0] if any(row[name] is None for row in rows)]
    last_key_col = list(hot_key)[-1]
    copies = []
    for index, row in enumerate(rows[: len(rows) // 5], start=1):
        copy = {**row, **hot_key} if rng.random() < 1 / 3 else dict(row)
        copy.update({name: None for name in nullable_cols if rng.random() < 0.1})
        copy.update(
            arrival_seq=10**9 + index, update_time=rng.choice(rows)["update_time"]
        )
        copies.append({**copy, last_key_col: f"{copy[last_key_col]}~"})
    return copies
