"""Table maintenance jobs: retention, legacy data migration and schema upgrades."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from gridtally.functions.times import timestamp_literal, month_start
from gridtally.model import inputs, tables
from gridtally.operators import dimensions, migration
from gridtally.operators.dedup import first_per_key
from gridtally.operators.selection import before_month
from gridtally.plans.summarise import summarise_unfrozen_jobs
from gridtally.session import run_concurrently
from gridtally.sources.tables import input_path, read_parquet
from gridtally.store.partitions import OTHER_MONTHS, Month
from gridtally.store.scratch import materialise
from gridtally.store.table import Table
from gridtally.store.warehouse import Warehouse

log = logging.getLogger(__name__)

# Table name -> (old columns, function that backfills the new columns).
_UPGRADES = {
    "vm_records": (migration.OLD_VM_RECORDS, migration.upgrade_cloud_records),
    "storage_records": (
        migration.OLD_STORAGE_RECORDS,
        migration.upgrade_storage_records,
    ),
}


@dataclass(frozen=True)
class MigrationReport:
    """Migration counts. ``duplicates`` are imports skipped or deleted in favour of a native job."""

    copied: int
    duplicates: int
    rejected: dict[str, int]


def expire_jobs(
    warehouse: Warehouse, months_to_keep: int, as_of: datetime
) -> set[Month]:
    """Delete jobs older than the retention period and return the expired months.

    Partitions for the current month and the previous ``months_to_keep`` are neither read nor
    rewritten. Expired jobs are first summarised into a separate table to preserve their totals.
    """
    if months_to_keep < 0:
        raise ValueError("The number of months to keep cannot be negative.")
    cutoff = month_start(as_of, months_to_keep)
    jobs = warehouse[tables.JOBS]
    expired_summaries = warehouse[tables.EXPIRED_SUMMARIES]
    is_expired = before_month(jobs.layout.monthly, cutoff)
    expired_jobs = jobs.read_for_update().filter(is_expired)
    expired_months = jobs.months_of(expired_jobs.select(*jobs.layout.partition_columns))
    if expired_months:
        expired_summaries.insert_new(
            summarise_unfrozen_jobs(
                expired_jobs, expired_summaries.read_for_update(expired_months)
            )
        )
    jobs.clear(expired_months - {OTHER_MONTHS})
    if OTHER_MONTHS in expired_months:
        jobs.delete(jobs.read({OTHER_MONTHS}).filter(is_expired))
    log.info(
        "Expired the jobs of %d months before %s.", len(expired_months), cutoff.date()
    )
    return expired_months


def migrate_legacy_jobs(
    source_path: str, target: Warehouse, months_to_keep: int, as_of: datetime
) -> MigrationReport:
    """Import legacy jobs from the Parquet dump at ``source_path`` and apply the retention period.

    Imports never overwrite existing jobs. An import is dropped if a native job has the same local
    id and end time. This check ignores the site name because sites can be renamed.
    """
    jobs = target[tables.JOBS]
    cutoff = month_start(as_of, months_to_keep)
    expire_jobs(target, months_to_keep, as_of)
    existing = jobs.read()
    legacy = read_parquet(target.spark, source_path, inputs.LEGACY_JOBS)
    incoming = migration.import_legacy_jobs(legacy, cutoff)
    eligible = incoming.filter(
        isnull("reject_reason") & (col("end_time") >= timestamp_literal(cutoff))
    )
    key = list(tables.JOB_KEY)
    new_imports = first_per_key(eligible, key, "row_id").join(
        existing, key, "left_anti"
    )
    previous_imports = existing.filter(
        col("machine_name") == migration.IMPORTED_MACHINE
    ).select(key)
    imports = new_imports.unionByName(previous_imports, allowMissingColumns=True)
    flagged = materialise(migration.flag_imported_duplicates(imports, existing))
    is_new = isnotnull("row_id")
    is_duplicate = col("is_duplicate")
    jobs.delete(flagged.filter(~is_new & is_duplicate))
    jobs.insert_new(
        flagged.filter(is_new & ~is_duplicate).withColumn(
            "update_time", timestamp_literal(as_of)
        )
    )
    counts = flagged.agg(
        count_if(is_new & ~is_duplicate), count_if(is_duplicate)
    ).first()
    reject_counts = (
        incoming.filter("reject_reason IS NOT NULL").groupBy("reject_reason").count()
    )
    report = MigrationReport(
        *counts, rejected=dict(map(tuple, reject_counts.collect()))
    )
    log.info("Migrated legacy jobs: %s", report)
    return report


def register_names(
    id_table: Table, names: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Assign ids to any of the distinct ``(dimension, name)`` rows that are not yet registered.

    The table is append-only, so existing ids are stable. New rows are tagged with ``batch_id``.
    Returns the materialised ``names``.
    """
    materialised_names = materialise(names)
    new_ids = dimensions.assign_dimension_ids(materialised_names, id_table.read())
    id_table.insert_new(new_ids.withColumn("first_batch", lit(batch_id)))
    return materialised_names


def anonymise_cloud_records(id_table: Table, cloud_records: DataFrame) -> DataFrame:
    """Anonymise cloud records for sharing. User ids are persisted to stay stable across exports."""
    register_names(
        id_table, dimensions.count_names(cloud_records, ["global_user_name"])
    )
    return dimensions.anonymise_cloud(cloud_records, id_table.read())


def upgrade_tables(
    spark: SparkSession, old_dir: str, new_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Copy ``vm_records`` and ``storage_records``, upgrading them to the current schema.

    Both paths are data folders. The target tables must not exist yet. Returns the written tables.
    """

    def upgrade_table(name: str) -> DataFrame:
        old_columns, backfill = _UPGRADES[name]
        upgraded = backfill(read_parquet(spark, input_path(old_dir, name), old_columns))
        upgraded.write.parquet(input_path(new_dir, name))
        return spark.read.schema(upgraded.schema).parquet(input_path(new_dir, name))

    cloud, storage = run_concurrently(
        spark, (partial(upgrade_table, name) for name in _UPGRADES)
    )
    return cloud, storage
