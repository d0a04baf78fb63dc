"""Central summariser: aggregate stored records into the monthly CPU and cloud summary tables."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from gridtally.model import tables
from gridtally.model.tables import TableSpec
from gridtally.operators import cloud, summaries
from gridtally.operators.conform import conform_cloud, conform_jobs
from gridtally.store.partitions import Months
from gridtally.store.scratch import materialise, staging
from gridtally.store.warehouse import Warehouse

log = logging.getLogger(__name__)

CPU, CLOUD = "cpu", "cloud"

_CPU_SOURCES = (tables.JOBS, tables.SUMMARIES, tables.NORMALISED_SUMMARIES)

# Loads the merged records for a table spec.
RecordLoader = Callable[[TableSpec], DataFrame]


def summarise(
    warehouse: Warehouse, what: str, changed_after: datetime | None = None
) -> DataFrame:
    """Rebuild the CPU or cloud summaries from the stored records and return the table.

    ``changed_after`` limits the CPU rebuild to months with records stored since then.
    Cloud summaries are always fully rebuilt because each month depends on earlier months.
    """
    if what == CLOUD:
        return store_cloud_summaries(warehouse, lambda spec: warehouse[spec].read())
    if what != CPU:
        raise ValueError(f"Can summarise {CPU!r} or {CLOUD!r}, not {what!r}.")
    months = None
    if changed_after and warehouse[tables.CPU_SUMMARIES].exists():
        sources = (warehouse[spec] for spec in _CPU_SOURCES)
        months = set().union(
            *(source.months_changed_after(changed_after) for source in sources)
        )
    return store_cpu_summaries(
        warehouse, lambda spec: warehouse[spec].read(months), months
    )


def store_cpu_summaries(
    warehouse: Warehouse, records: RecordLoader, months: Months = None
) -> DataFrame:
    """Overwrite whole months of CPU summaries so that groups emptied by corrections are removed."""
    table = warehouse[tables.CPU_SUMMARIES]
    jobs, raw, normalised = map(records, _CPU_SOURCES)
    job_summaries = _build_job_summaries(warehouse, jobs, months)
    table.rebuild(summaries.combine_summaries(job_summaries, raw, normalised), months)
    return table.read()


def store_cloud_summaries(warehouse: Warehouse, records: RecordLoader) -> DataFrame:
    """Overwrite all cloud summaries so that groups emptied by a status change are removed."""
    table = warehouse[tables.CLOUD_SUMMARIES]
    table.rebuild(cloud_summaries(records))
    return table.read()


def cpu_summaries(records: RecordLoader) -> DataFrame:
    """Summarise all jobs and combine the result with the raw and normalised summaries from sites."""
    jobs, raw, normalised = map(records, _CPU_SOURCES)
    return summaries.combine_summaries(
        summaries.summarise_jobs_normalised(jobs), raw, normalised
    )


def cloud_summaries(records: RecordLoader) -> DataFrame:
    """Summarise the monthly usage of all virtual machines."""
    return cloud.summarise_cloud(
        cloud.cloud_monthly_usage(records(tables.CLOUD_RECORDS))
    )


def apply_job_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Merge job records and rebuild the job summaries for the affected months only."""
    jobs = warehouse[tables.JOBS]
    job_summaries = warehouse[tables.JOB_SUMMARIES]
    affected_months = jobs.merge(conform_jobs(records))
    months = affected_months if job_summaries.exists() else None
    job_summaries.rebuild(
        _build_job_summaries(warehouse, jobs.read(months), months), months
    )


def refresh_changed_months(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Run ``apply_job_records`` and return before and after totals for each affected site-month."""
    key = list(tables.SITE_MONTH)
    affected_keys = materialise(
        summaries.with_usage_month(records).select(key).distinct()
    )

    def read_affected_summaries() -> DataFrame:
        existing = warehouse[tables.JOB_SUMMARIES].read_months_of(affected_keys)
        totals = existing.select(
            *key, "vo", "number_of_jobs", "normalised_cpu_duration"
        )
        return totals.join(affected_keys, key, "left_semi")

    previous_totals = materialise(read_affected_summaries())
    apply_job_records(warehouse, records)
    return summaries.compare_totals(previous_totals, read_affected_summaries())


def apply_vm_reports(warehouse: Warehouse, reports: DataFrame) -> None:
    """Merge VM reports and upsert only the affected monthly usage.

    Gaps between a VM's reports are unbounded, so all months are scanned for adjacent records,
    using only the id column. Counters are read only from the months containing those records.
    """
    records = warehouse[tables.CLOUD_RECORDS]
    usage = warehouse[tables.CLOUD_USAGE]
    conformed = conform_cloud(reports)
    records.merge(conformed)
    months = records.months_of(cloud.get_adjacent_month_keys(records.read(), conformed))
    affected_usage = cloud.compute_affected_usage(records.read(months), conformed)
    with staging(warehouse.spark) as stage:
        usage.put(stage(affected_usage.select(*usage.layout.fields)))


def summarise_unfrozen_jobs(jobs: DataFrame, frozen_summaries: DataFrame) -> DataFrame:
    """Summarise ``jobs``, excluding expired groups that are already in ``frozen_summaries``.

    A late-arriving job in a frozen group is indistinguishable from a resend of a job already
    counted. It is excluded with a warning and listed in the ``late_jobs`` report.
    """
    job_summaries = materialise(summaries.summarise_jobs_normalised(jobs))
    key = list(tables.SUMMARY_KEY)
    if (
        late_count := job_summaries.join(frozen_summaries, key, "left_semi")
        .groupBy()
        .sum("number_of_jobs")
        .first()[0]
    ):
        log.warning(
            "%d stored jobs are in groups that have expired, and are not counted again.",
            late_count,
        )
    return job_summaries.join(frozen_summaries, key, "left_anti")


def _build_job_summaries(
    warehouse: Warehouse, jobs: DataFrame, months: Months
) -> DataFrame:
    """Summarise the stored ``jobs`` and append the summaries of jobs expired from ``months``."""
    expired_table = warehouse[tables.EXPIRED_SUMMARIES]
    if not expired_table.exists():
        return summaries.summarise_jobs_normalised(jobs)
    frozen_summaries = expired_table.read(months)
    return summarise_unfrozen_jobs(jobs, frozen_summaries).unionByName(frozen_summaries)
