"""Tests for table merges and recovery from interrupted writes."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import length, xxhash64

from gridtally.model.tables import EVENTS, JOBS, STORAGE_RECORDS, SYNC_COUNTS
from gridtally.operators.conform import conform_summaries
from gridtally.store.partitions import OTHER_MONTHS, Month, with_adjacent_months
from gridtally.store.table import Table, IncompleteWriteError
from gridtally.store.warehouse import Warehouse
from tests.samples import make_events, make_jobs, make_storage_records, summaries
from tests.support import stopped_before_writing, list_data_files, values

JANUARY = {"end_time": "2024-01-31 23:59:59"}


def test_new_table_is_empty_with_expected_schema(warehouse):
    jobs_df = warehouse[JOBS].read()
    assert jobs_df.dtypes == list(JOBS.columns.items()) and jobs_df.isEmpty()


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_merge_keeps_entire_latest_row_regardless_of_batch_order(
    spark, warehouse, order
):
    batches = make_jobs(spark, {"queue": "old"}, JANUARY), make_jobs(
        spark, {"arrival_seq": 3}
    )
    for i in order:
        warehouse[JOBS].merge(batches[i])
    actual = values(warehouse[JOBS].read(), "end_month", "arrival_seq", "queue")
    assert actual == [(1, 2, None), (3, 3, None)]


def test_replayed_row_keeps_original_update_time(spark, warehouse):
    for day in ("2024-04-01", "2024-05-01"):
        warehouse[JOBS].merge(make_jobs(spark, {"update_time": day}))
    assert values(warehouse[JOBS].read(), "update_time") == [datetime(2024, 4, 1)]


def test_merge_rewrites_only_affected_months_and_cleans_up_staging(spark, warehouse):
    target = warehouse[JOBS]
    target.merge(make_jobs(spark, {}, JANUARY))
    initial_files = list_data_files(target)
    assert target.merge(make_jobs(spark, {"arrival_seq": 3})) == {Month(2024, 3)}
    (unchanged_file,) = initial_files & list_data_files(target)
    assert unchanged_file.startswith("end_year=2024/end_month=1/")
    assert not list(Path(warehouse.root, "_staging", "jobs").iterdir())


def test_merge_appends_new_keys_and_rewrites_only_updated_partition(spark, warehouse):
    target = warehouse[JOBS]
    late_in_march = {"end_time": "2024-03-30"}
    target.merge(make_jobs(spark, {}, late_in_march))
    initial_files = list_data_files(target)
    for _ in range(2):
        target.merge(make_jobs(spark, {}, {"local_job_id": "2"}))
    files_after_append = list_data_files(target)
    assert initial_files < files_after_append and len(files_after_append) == 3
    target.merge(
        make_jobs(spark, {**late_in_march, "arrival_seq": 9}, {"local_job_id": "3"})
    )
    (rewritten_file,) = files_after_append - list_data_files(target)
    assert rewritten_file.startswith("end_year=2024/end_month=3/part=2/")
    assert values(target.read(), "local_job_id", "arrival_seq") == [
        ("1", 1),
        ("1", 9),
        ("2", 2),
        ("3", 2),
    ]


@pytest.mark.parametrize("write", [Table.merge, Table.put])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, capsys, write
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    target = Warehouse(session, str(tmp_path))[JOBS]
    original_stage = Table._stage
    target.merge(make_jobs(session, *({"local_job_id": str(i)} for i in range(50))))

    def explain_and_stage(table, rows, stale):
        rows.collect()
        rows.explain("formatted")
        return original_stage(table, rows, stale)

    monkeypatch.setattr(Table, "_stage", explain_and_stage)
    write(target, make_jobs(session, {"arrival_seq": 99}))
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out
    )
    assert max(map(int, shuffle_row_counts)) == 1
    assert values(target.read(), "arrival_seq") == [1, *range(3, 51), 99]


# NOTE: The patch target `_MOST_HASHES` is now named `_MOST_HASHES` in gridtally.store.table.
@pytest.mark.parametrize(
    "name, value",
    [("_MOST_HASHES", 0), ("F.xxhash64", lambda *key_cols: length(key_cols[0]))],
)
def test_upsert_is_correct_when_hashes_exceed_limit_or_collide(
    spark, warehouse, monkeypatch, name, value
):
    monkeypatch.setattr(f"gridtally.store.table.{name}", value)
    target = warehouse[JOBS]
    target.merge(make_jobs(spark, {}, {"local_job_id": "2"}))
    target.merge(make_jobs(spark, {"arrival_seq": 9}))
    assert values(target.read(), "local_job_id", "arrival_seq") == [("1", 9), ("2", 2)]


def test_upsert_scans_existing_rows_once(spark, warehouse, monkeypatch, capsys):
    target = warehouse[JOBS]
    original_stage = Table._stage
    target.put(make_jobs(spark, {}, {"local_job_id": "2"}))

    def explain_and_stage(table, rows, stale):
        rows.explain("formatted")
        return original_stage(table, rows, stale)

    monkeypatch.setattr(Table, "_stage", explain_and_stage)
    target.put(make_jobs(spark, {"arrival_seq": 9}))
    assert len(re.findall(r"Location: .*/jobs/end_year=", capsys.readouterr().out)) == 1
    assert values(target.read(), "local_job_id", "arrival_seq") == [("1", 9), ("2", 2)]


@pytest.mark.parametrize("arrival, kept, joins", [(8, 8, 1), (0, 2, 2)])
def test_upsert_anti_joins_outdated_rows_only_when_present(
    spark, warehouse, monkeypatch, capsys, arrival, kept, joins
):
    target = warehouse[JOBS]
    original_stage = Table._stage
    target.merge(make_jobs(spark, {}, {"local_job_id": "2"}))

    def explain_and_stage(table, rows, stale):
        rows.explain("formatted")
        return original_stage(table, rows, stale)

    monkeypatch.setattr(Table, "_stage", explain_and_stage)
    target.merge(
        make_jobs(
            spark, {"arrival_seq": 9}, {"local_job_id": "2", "arrival_seq": arrival}
        )
    )
    assert capsys.readouterr().out.count("Join type: LeftAnti") == joins
    assert values(target.read(), "local_job_id", "arrival_seq") == [
        ("1", 9),
        ("2", kept),
    ]


@pytest.mark.parametrize("digest", [xxhash64, lambda *key_cols: length(key_cols[0])])
def test_upsert_is_correct_with_keys_too_large_to_broadcast(
    spark, warehouse, monkeypatch, digest
):
    monkeypatch.setattr("gridtally.store.table._MOST_KEY_BYTES", 0)
    monkeypatch.setattr("gridtally.store.table.F.xxhash64", digest)
    target = warehouse[JOBS]
    target.merge(make_jobs(spark, {}, {"local_job_id": "2"}))
    target.merge(make_jobs(spark, {"arrival_seq": 9}))
    assert values(target.read(), "local_job_id", "arrival_seq") == [("1", 9), ("2", 2)]


def test_upsert_compacts_fragmented_partition(spark, warehouse, monkeypatch):
    monkeypatch.setattr("gridtally.store.partitions._SPARE_FILES", 1)
    target = warehouse[JOBS]
    for job_id in "121":
        target.put(make_jobs(spark, {"local_job_id": job_id}))
    assert len(list_data_files(target)) == 1
    assert values(target.read(), "local_job_id") == ["1", "2"]


def test_storage_record_merge_reads_only_affected_partitions(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path), parts=8)[STORAGE_RECORDS]
    target.merge(make_storage_records(spark, {}))
    (partition_dir,) = (Path(name).parent for name in list_data_files(target))
    target.merge(
        make_storage_records(spark, *({"record_id": str(i)} for i in range(40)))
    )
    other_files = [
        name for name in list_data_files(target) if Path(name).parent != partition_dir
    ]
    for name in other_files:
        Path(target.path, name).write_bytes(b"made unreadable by the test")
    target.merge(make_storage_records(spark, {"arrival_seq": 99}))
    assert len(other_files) == 7
    assert 99 in values(
        spark.read.parquet(f"{target.path}/{partition_dir}"), "arrival_seq"
    )
    with pytest.raises(ValueError, match="created with 8 parts"):
        Warehouse(spark, str(tmp_path), parts=3)


def test_out_of_range_months_share_one_partition_and_keep_their_values(
    spark, warehouse
):
    months = [(-5, 1), (0, 0), (1970, 1), (2024, 3), (2024, 13), (9999, 12)]
    rows = [{"usage_year": year, "usage_month": month} for year, month in months]
    target = warehouse[SYNC_COUNTS]
    for batch in (rows, [{**rows[2], "arrival_seq": 9}]):
        target.merge(conform_summaries(summaries(spark, *batch)))
    assert len({Path(name).parent for name in list_data_files(target)}) == 2
    assert values(target.read(), "usage_year", "usage_month") == months
    assert values(target.read().filter("usage_year = 1970"), "arrival_seq") == [9]


def test_out_of_range_partition_is_adjacent_to_first_and_last_in_range_months():
    assert with_adjacent_months({Month(2000, 1)}) == {
        OTHER_MONTHS,
        (2000, 1),
        (2000, 2),
    }
    assert with_adjacent_months({OTHER_MONTHS}) == {OTHER_MONTHS, (2000, 1), (2049, 12)}


def test_insert_new_preserves_existing_rows_and_files(spark, warehouse):
    target = warehouse[EVENTS]
    target.insert_new(make_events(spark, {"arrival_seq": 8}, {"arrival_seq": 7}))
    initial_files = list_data_files(target)
    for _ in range(2):
        target.insert_new(make_events(spark, {"site": "B"}, {"job_name": "2"}))
    assert values(target.read(), "job_name", "arrival_seq") == [("1", 7), ("2", 2)]
    assert initial_files < list_data_files(target)


def test_rebuild_clears_months_with_no_remaining_rows(spark, warehouse):
    target = warehouse[JOBS]
    target.rebuild(make_jobs(spark, {}, JANUARY, {"end_time": "2024-02-01"}))
    target.rebuild(make_jobs(spark), months={Month(2024, 2)})
    assert values(target.read(), "end_month") == [1, 3]
    target.rebuild(make_jobs(spark, {}))
    assert values(target.read(), "end_month") == [3]


def test_recovers_month_lost_in_interrupted_overwrite(spark, warehouse):
    target = warehouse[JOBS]
    target.merge(make_jobs(spark, {}))
    with stopped_before_writing(JOBS):
        target.merge(make_jobs(spark, {"local_job_id": "2"}, {"queue": "corrected"}))
    for name in list_data_files(target):
        Path(target.path, name).unlink()
    with pytest.raises(IncompleteWriteError):
        target.read()
    target.merge(make_jobs(spark, {"local_job_id": "3"}))
    assert values(target.read_for_update(), "local_job_id") == ["1", "2", "3"]


def test_interrupted_upsert_does_not_duplicate_storage_record(spark, warehouse):
    target = warehouse[STORAGE_RECORDS]
    target.merge(make_storage_records(spark, {}))
    with stopped_before_writing(STORAGE_RECORDS):
        target.merge(
            make_storage_records(spark, {"arrival_seq": 2, "update_time": "2024-05-01"})
        )
    assert values(target.read_for_update(), "arrival_seq", "update_time") == [
        (2, datetime(2024, 5, 1))
    ]


def test_task_output_from_killed_write_is_never_committed(spark, warehouse):
    target = warehouse[EVENTS]
    orphaned_path = (
        f"{target.path}/_temporary/0/task_1_0001_m_000000/end_year=2024/end_month=3"
    )
    make_events(spark, {}).write.parquet(orphaned_path)
    target.insert_new(make_events(spark, {}))
    assert target.read().count() == 1


def test_merge_rejects_rows_missing_key_columns(spark, warehouse):
    with pytest.raises(ValueError, match="local_job_id"):
        warehouse[JOBS].merge(make_events(spark, {}))


def test_merge_rejects_rows_with_null_partition_month(spark, warehouse):
    with pytest.raises(SparkRuntimeException, match="belongs to no month"):
        warehouse[JOBS].merge(make_jobs(spark, {}, {"end_time": None}))
    assert warehouse[JOBS].read().isEmpty()


def test_warehouse_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="holds other files"):
        Warehouse(spark, str(tmp_path))
