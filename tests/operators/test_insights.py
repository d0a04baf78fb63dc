"""Tests for account linking and job models on small inputs and edge cases."""

import math
import random

import pytest

from gridtally.operators import job_models
from gridtally.operators.accounts import link_user_accounts
from gridtally.operators.components import connected_components
from tests.samples import make_jobs
from tests.support import values


def test_connected_components_labels_long_shuffled_chains_with_min_node(spark):
    nodes = random.Random(5).sample(range(600), 600)
    chains = nodes[:500], nodes[500:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert values(components_df) == sorted(expected)


def test_links_users_only_through_valid_accounts_at_same_site(spark):
    rows = [
        "a A x",
        "b A x",
        "b A y",
        "c A y",
        "d B x",
        "d B None",
        "e B None",
        "withheld B x",
    ]
    columns = ("global_user_name", "site", "local_user_id")
    linked_df = link_user_accounts(
        make_jobs(spark, {}, *(dict(zip(columns, row.split())) for row in rows))
    )
    expected_linked = [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)]
    assert values(linked_df) == [*expected_linked, ("d", "d", 1, 1)]


def test_cpu_prediction_depends_on_vo_and_is_robust_to_stalled_jobs(spark):
    def make_rows(vo, cpu, count):
        return [{"vo": vo, "wall_duration": 1000, "cpu_duration": cpu}] * count

    train_df = make_jobs(
        spark,
        *make_rows("busy", 900, 300),
        *make_rows("busy", 0, 30),
        *make_rows("idle", 100, 300)
    )
    test_df = make_jobs(
        spark,
        *make_rows("busy", 1, 1),
        *make_rows("idle", 1, 1),
        {"vo": None, "site": "new"}
    )
    predictions_df = job_models.fit_cpu_model(train_df).predict(test_df)
    cpu_by_vo = dict(values(predictions_df, "vo", "expected_cpu"))
    assert 0 <= cpu_by_vo.pop(None) < math.inf
    assert cpu_by_vo == pytest.approx({"busy": 900, "idle": 100}, rel=0.05)


@pytest.mark.parametrize(("history", "baseline"), [([], 0), ([{}], 5)])
def test_cpu_model_handles_empty_or_single_row_training_data(spark, history, baseline):
    model = job_models.fit_cpu_model(make_jobs(spark, *history))
    (job,) = model.predict(make_jobs(spark, {})).collect()
    assert job.baseline_cpu == baseline and 0 <= job.expected_cpu <= 10


def test_centroids_equal_jobs_when_fewer_distinct_jobs_than_clusters(spark):
    clustered_df = job_models.cluster_job_shapes(
        make_jobs(spark, {}, {}, {"wall_duration": 9000})
    )
    for job in clustered_df.collect():
        assert job.centre_wall == pytest.approx(math.log1p(job.wall_duration))
