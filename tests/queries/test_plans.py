"""Tests for the physical plan properties that queries need to scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridtally.model.tables import JOBS
from gridtally.operators.selection import select_gap
from gridtally.operators.skew import aggregate_for_skew_join
from gridtally.queries import logs, messages, site, usage
from tests.samples import make_jobs
from tests.support import sample_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        df = query(spark, sample_folder("sf0.001").path) if callable(query) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        logs.logs_to_cpu_report,
        messages.validate_summary_records,
        site.report_pending_events,
        usage.combined_usage_by_vo,
        usage.reconcile_sync_counts,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan_of(query))


@pytest.mark.parametrize(
    "query", [messages.report_message_status, messages.validate_job_records]
)
def test_xml_is_parsed_once(plan_of, query):
    assert len(re.findall(r"\(\d+\) \w*Python", plan_of(query))) == 1


def test_partial_deduplication_and_aggregation_run_before_shuffles(plan_of):
    plan = plan_of(usage.summarise_jobs_normalised)
    assert "row_number(), 1, Partial" in plan and "partial_sum" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(logs.parse_pbs_log)
    assert "EqualTo(log_format,pbs)" in plan and "file_path" not in plan


@pytest.mark.parametrize(
    "query", [logs.profile_log_formats, logs.report_parse_failures]
)
def test_mixed_logs_are_scanned_once(plan_of, query):
    assert len(re.findall(r"\(\d+\) Scan parquet", plan_of(query))) == 1


def test_routing_does_not_shuffle_message_bodies(plan_of):
    (exchange,) = re.findall(
        r"\(\d+\) Exchange\nInput.*", plan_of(messages.route_messages)
    )
    assert "body" not in exchange


def test_grid_job_join_adds_one_shuffle_after_deduplication(plan_of):
    plan = plan_of(site.join_grid_jobs)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 3
    assert "keys [1]" not in plan


def test_date_range_filter_prunes_month_partitions(spark, warehouse, plan_of):
    warehouse[JOBS].merge(make_jobs(spark, {}))
    plan = plan_of(
        select_gap(warehouse[JOBS].read(), date(2024, 3, 1), date(2024, 3, 9))
    )
    assert re.search(r"PartitionFilters: .*end_month.* >= .*end_month.* <= ", plan)


def test_skewed_partition_is_split_when_joining_aggregates(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id, 0) AS key"
    )
    joined_df = df.join(
        aggregate_for_skew_join(df, ["key"], F.max("id").alias("highest")), "key"
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)
