"""Tests for queries whose full result can be checked against reference SQL."""

import pytest

from gridtally.queries import site, site_sql, stores, stores_sql, usage, usage_sql
from tests.support import assert_matches_sql, assert_same_rows

REFERENCE_SQL = {
    site.split_vo_fields: site_sql.FQAN_USES,
    site.join_grid_jobs: site_sql.GRID_JOBS,
    site.join_local_jobs: site_sql.LOCAL_JOBS,
    site.classify_events: site_sql.EVENT_STATUSES,
    site.report_pending_events: site_sql.PENDING_EVENTS,
    site.summarise_site_jobs: site_sql.SITE_SUMMARIES,
    site.report_grid_cpu: site_sql.GRID_CPU,
    site.refresh_site_accounting: site_sql.STATUSES_AFTER_TWO_RUNS,
    stores.insert_new_events: stores_sql.STORED_EVENTS,
    stores.insert_new_submissions: stores_sql.STORED_SUBMISSIONS,
    stores.upsert_job_records: stores_sql.STORED_JOBS,
    stores.unify_name_case: stores_sql.CASE_INSENSITIVE_JOBS,
    stores.upsert_summary_records: stores_sql.STORED_SUMMARIES,
    stores.upsert_vm_records: stores_sql.STORED_CLOUD_RECORDS,
    stores.upsert_storage_records: stores_sql.STORED_STORAGE_RECORDS,
    stores.upsert_storage_attributes: stores_sql.STORED_STORAGE_ATTRIBUTES,
    stores.expire_old_jobs: stores_sql.RETAINED_JOBS,
    stores.read_filtered_jobs: stores_sql.FILTERED_JOBS,
    stores.migrate_legacy_jobs: stores_sql.MIGRATED_JOBS,
    stores.merge_jobs_into_database: stores_sql.DATABASE_JOBS,
    usage.summarise_jobs_normalised: usage_sql.JOB_SUMMARIES,
    usage.normalise_received_summaries: usage_sql.NORMALISED_RAW_SUMMARIES,
    usage.summarise_central_cpu: usage_sql.CPU_SUMMARIES,
    usage.refresh_changed_months: usage_sql.CHANGED_MONTHS,
    usage.rollup_normalised_summaries: usage_sql.NORMALISED_ROLLUP,
    usage.report_site_vo_cpu: usage_sql.SITE_VO_CPU,
    usage.report_user_cpu: usage_sql.USER_CPU,
    usage.report_user_usage: usage_sql.USER_USAGE,
    usage.report_core_occupancy: usage_sql.CORE_OCCUPANCY,
    usage.report_si2k_history: usage_sql.SI2K_HISTORY,
    usage.report_hepspec_history: usage_sql.HEPSPEC_HISTORY,
    usage.report_site_sync: usage_sql.SITE_SYNC,
    usage.reconcile_sync_counts: usage_sql.SYNC_RECONCILIATION,
    usage.find_conflicting_sites: usage_sql.CONFLICTING_SITES,
    usage.cloud_monthly_usage: usage_sql.CLOUD_USAGE,
    usage.summarise_cloud: usage_sql.CLOUD_SUMMARIES,
    usage.storage_monthly_usage: usage_sql.STORAGE_USAGE,
    usage.combined_usage_by_vo: usage_sql.COMBINED_USAGE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder.path), folder, REFERENCE_SQL[query])


def test_dimension_ids_are_unique_and_increase_across_batches(spark, folder):
    encoded_df = stores.encode_dimensions(spark, folder.path)
    assert_matches_sql(encoded_df.drop("name_id"), folder, stores_sql.DIMENSION_NAMES)
    for _, names_pdf in encoded_df.toPandas().groupby("dimension"):
        assert names_pdf.name_id.is_unique and names_pdf.name_id.min() > 0
        assert names_pdf.sort_values("name_id").first_batch.is_monotonic_increasing


def test_anonymised_records_have_one_id_per_user(spark, folder):
    anonymised_df = usage.anonymise_cloud_records(spark, folder.path)
    records = folder.sql(stores_sql.STORED_CLOUD_RECORDS)
    assert_same_rows(anonymised_df.drop("user_id"), records)
    assert not {"global_user_name", "publisher_dn", "vo_role"} & set(
        anonymised_df.columns
    )
    user_ids = dict(anonymised_df.select("arrival_seq", "user_id").collect())
    pairs = {
        (record["global_user_name"], user_ids[record["arrival_seq"]])
        for record in records
    }
    assert len(pairs) == len(dict(pairs)) == len(set(user_ids.values()))
    assert min(user_ids.values()) > 0
