"""Tests for retention, legacy migration, stable dimension IDs and schema upgrades."""

from datetime import datetime

import pytest

from gridtally.model import inputs
from gridtally.model.tables import DIMENSIONS, JOBS
from gridtally.operators import dimensions, migration
from gridtally.operators.conform import conform_jobs
from gridtally.plans import maintenance
from gridtally.plans.maintenance import MigrationReport
from tests.samples import NOW, make_jobs, make_storage_records, make_vm_records
from tests.support import list_data_files, table, values


def test_expired_jobs_are_deleted_from_data_files(spark, warehouse):
    jobs_table = warehouse[JOBS]
    jobs_table.merge(
        make_jobs(
            spark, {"end_time": "2023-11-30 23:59:59"}, {"end_time": "2023-12-01"}
        )
    )
    assert maintenance.expire_jobs(warehouse, 6, NOW) == {(2023, 11)}
    assert values(spark.read.parquet(jobs_table.path), "end_time") == [
        datetime(2023, 12, 1)
    ]
    files = list_data_files(jobs_table)
    assert (
        not maintenance.expire_jobs(warehouse, 6, NOW)
        and list_data_files(jobs_table) == files
    )
    with pytest.raises(ValueError, match="negative"):
        maintenance.expire_jobs(warehouse, -1, NOW)


def test_migration_reports_counts_and_prefers_native_jobs(spark, warehouse, tmp_path):
    times = dict.fromkeys(("start_time_utc", "stop_time_utc"), "2024-03-10T00:00:00Z")
    defaults = {
        "executing_site": "old name",
        "spec_int_2000": 1000,
        "event_date": "2024-03-11",
    }
    legacy_rows = [
        {"row_id": 1, "local_job_id": "1"},
        {"row_id": 2, "local_job_id": "2", "user_fqan": "/first"},
        {"row_id": 3, "local_job_id": "2", "user_fqan": "/second"},
        {"row_id": 4, "local_job_id": "3", "stop_time_utc": "0000-00-00T00:00:00Z"},
        {"row_id": 5, "local_job_id": "4", "event_date": "2023-05-31"},
        {"row_id": 6},
    ]
    source_path = str(tmp_path / "dump")
    table(spark, inputs.LEGACY_JOBS, legacy_rows, **defaults, **times).write.parquet(
        source_path
    )
    rejected = {"no valid end_time": 1, "no valid local_job_id": 1}

    def upsert_and_migrate(native_job):
        warehouse[JOBS].merge(conform_jobs(make_jobs(spark, native_job)))
        report = maintenance.migrate_legacy_jobs(source_path, warehouse, 12, NOW)
        return report, values(warehouse[JOBS].read(), "local_job_id", "vo")

    imported = [("1", "vo1"), ("2", "first")]
    assert upsert_and_migrate({}) == (MigrationReport(1, 1, rejected), imported)
    assert upsert_and_migrate({}) == (MigrationReport(0, 1, rejected), imported)
    replaced = [("1", "vo1"), ("2", "vo1")]
    assert upsert_and_migrate({"local_job_id": "2"}) == (
        MigrationReport(0, 2, rejected),
        replaced,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_dimension_ids_are_stable_and_round_trip(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(dimensions, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    dim_table = warehouse[DIMENSIONS]
    columns = ["site", "vo"]
    jobs_df = make_jobs(
        spark, {"site": "M"}, {"site": "A", "vo": None}, {"site": "m", "vo": "M"}
    )
    maintenance.register_names(
        dim_table, dimensions.count_names(jobs_df.limit(1), columns)
    )
    initial_ids = values(dim_table.read())
    maintenance.register_names(dim_table, dimensions.count_names(jobs_df, columns))
    assert set(initial_ids) < set(values(dim_table.read()))
    facts_df = dimensions.encode_dimensions(jobs_df, dim_table.read(), columns)
    assert dict(facts_df.dtypes)["site"] == "bigint"
    decoded_df = dimensions.decode_dimensions(facts_df, dim_table.read(), columns)
    assert values(decoded_df, *columns) == [("A", "None"), ("M", "vo1"), ("m", "M")]


def test_upgrade_derives_vm_measurement_time_from_duration(spark, tmp_path):
    completed = {
        "status": "completed",
        "start_time": "2024-01-31",
        "end_time": "2024-05-01",
    }
    vms_df = make_vm_records(
        spark, {**completed, "wall_duration": 86_400, "update_time": None}
    )
    vms_df.select(*migration.OLD_VM_RECORDS).write.parquet(
        f"{tmp_path}/vm_records.parquet"
    )
    old_storage_df = make_storage_records(spark, {}).select(
        *migration.OLD_STORAGE_RECORDS
    )
    old_storage_df.write.parquet(f"{tmp_path}/storage_records.parquet")
    cloud_df, storage_df = maintenance.upgrade_tables(
        spark, str(tmp_path), f"{tmp_path}/new"
    )
    expected_times = datetime(2024, 2, 1), datetime(1970, 1, 1)
    assert values(cloud_df, "measurement_time", "update_time", "cpu_count") == [
        (*expected_times, 0)
    ]
    assert values(storage_df, "role_name", "site", "record_id") == [
        ("None", None, "r1")
    ]
