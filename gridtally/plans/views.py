"""Expose warehouse tables and reports by name to the CLI and Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gridtally.model import tables
from gridtally.model.tables import CPU_SUMMARIES, TableSpec
from gridtally.operators import audits, matching, occupancy, reports, storage, summaries
from gridtally.operators.selection import Condition, filter_records
from gridtally.store.warehouse import Warehouse

TABLES = {
    spec.name: spec for spec in vars(tables).values() if isinstance(spec, TableSpec)
}


def _combined_usage(cpu: DataFrame, cloud: DataFrame, readings: DataFrame) -> DataFrame:
    return reports.combine_usage(cpu, cloud, storage.storage_monthly_usage(readings))


# Report name -> (report function, *source tables).
REPORTS = {
    "site_vo_cpu": (reports.report_site_vo_cpu, CPU_SUMMARIES),
    "user_cpu": (reports.report_user_cpu, CPU_SUMMARIES),
    "user_usage": (reports.report_user_usage, CPU_SUMMARIES),
    "si2k_history": (reports.report_si2k_history, CPU_SUMMARIES),
    "hepspec_history": (reports.report_hepspec_history, CPU_SUMMARIES),
    "normalised_cpu_summaries": (summaries.rollup_normalised_summaries, CPU_SUMMARIES),
    "raw_cpu_summaries": (summaries.project_raw_summaries, CPU_SUMMARIES),
    "late_jobs": (summaries.late_jobs, tables.JOBS, tables.EXPIRED_SUMMARIES),
    "core_occupancy": (occupancy.core_occupancy, tables.JOBS),
    "pending_events": (
        matching.explain_pending_events,
        tables.EVENTS,
        tables.SUBMISSIONS,
    ),
    "site_sync": (audits.report_site_sync, tables.SYNC_COUNTS),
    "sync_reconciliation": (
        audits.reconcile_sync_counts,
        tables.SYNC_COUNTS,
        CPU_SUMMARIES,
    ),
    "conflicting_sites": (audits.find_conflicting_sites, tables.JOBS, tables.SUMMARIES),
    "storage_usage": (storage.storage_monthly_usage, tables.STORAGE_RECORDS),
    "combined_usage": (
        _combined_usage,
        CPU_SUMMARIES,
        tables.CLOUD_SUMMARIES,
        tables.STORAGE_RECORDS,
    ),
}


def read_records(
    warehouse: Warehouse, name: str, conditions: Iterable[Condition] = ()
) -> DataFrame:
    """Read a table or report by name, filtered by ``conditions``."""
    if name in TABLES:
        df = warehouse[TABLES[name]].read()
    elif name in REPORTS:
        build_report, *source_specs = REPORTS[name]
        df = build_report(*(warehouse[spec].read() for spec in source_specs))
    else:
        raise ValueError(
            f"No table or report {name!r}; known are {[*TABLES, *REPORTS]}."
        )
    return filter_records(df, conditions)


def register_views(warehouse: Warehouse) -> None:
    """Register every table and report as a temporary view over the currently stored files."""
    for name in (*TABLES, *REPORTS):
        read_records(warehouse, name).createOrReplaceTempView(name)
