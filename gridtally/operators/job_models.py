"""Models for predicting a job's CPU time and clustering jobs by resource usage.

Both pre-aggregate all jobs into weighted cells in one pass and train on those, so the training
cost is independent of the number of jobs.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    concat_ws,
    count,
    desc,
    expm1,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    row_number,
    struct,
)

from gridtally.session import run_concurrently
from gridtally.store.scratch import materialise

_FACTORS = ("site_factor", "vo_factor", "length_factor", "request_factor")
# Regularisation: shrink each coefficient towards zero, as if this many jobs had shown no effect.
_PRIOR_JOBS = 3.0
_MEDIAN_ACCURACY = 100
# Senders control the names, so cap the cardinality: only the most frequent get a coefficient.
_NAMES_PER_FACTOR = 10_000

_CENTROID_COLUMNS = ("centre_wall", "centre_cpu", "centre_cores")
_CELL_WIDTH = 0.25
_SEEDS = (1, 2, 3, 4)


def filter_valid_durations(jobs: DataFrame) -> DataFrame:
    """Keep jobs with a positive wall duration and a non-negative CPU duration."""
    return jobs.filter("wall_duration > 0 AND cpu_duration >= 0")


@dataclass(frozen=True)
class CpuModel:
    """Models CPU time as core-seconds scaled by factors for site, VO, duration and request."""

    mean_efficiency: float
    effects: PipelineModel | None

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add the predicted ``expected_cpu`` and a ``baseline_cpu`` based on mean efficiency."""
        with_baseline = jobs.withColumn(
            "baseline_cpu", _core_seconds() * self.mean_efficiency
        )
        if self.effects is None:
            return with_baseline.withColumn("expected_cpu", _core_seconds())
        expected_cpu = greatest(
            expm1(log1p(_core_seconds()) + col("prediction")), lit(0.0)
        )
        predictions = self.effects.transform(_with_factors(with_baseline))
        return predictions.select(
            *with_baseline.columns, expected_cpu.alias("expected_cpu")
        )


def fit_cpu_model(jobs: DataFrame) -> CpuModel:
    """Fit a ridge regression to the median log-efficiency of each combination of factors.

    Medians make the fit robust to stalled jobs, which are the outliers the model should detect.
    """
    log_efficiency = log1p("cpu_duration") - log1p(_core_seconds())
    cells = materialise(
        _with_factors(jobs)
        .groupBy(*_FACTORS)
        .agg(
            percentile_approx(log_efficiency, 0.5, _MEDIAN_ACCURACY).alias("label"),
            count("*").alias("jobs"),
            F.sum(col("cpu_duration").cast("double")).alias("cpu"),
            F.sum(_core_seconds()).alias("core_seconds"),
        )
    )
    job_count, mean_efficiency = cells.selectExpr(
        "sum(jobs)", "sum(cpu) / sum(core_seconds)"
    ).first()
    if job_count is None:
        return CpuModel(0.0, None)
    index_cols = [f"{name}_index" for name in _FACTORS]
    vector_cols = [f"{name}_vector" for name in _FACTORS]
    stages = [
        *(
            StringIndexerModel.from_labels(
                labels, factor, index_col, handleInvalid="keep"
            )
            for labels, factor, index_col in zip(
                _most_frequent_names(cells), _FACTORS, index_cols
            )
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        LinearRegression(
            weightCol="jobs", regParam=_PRIOR_JOBS / job_count, standardization=False
        ),
    ]
    return CpuModel(mean_efficiency, Pipeline(stages=stages).fit(cells))


def cluster_job_shapes(jobs: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Add each job's k-means cluster id as ``shape``, along with its centroid's coordinates.

    The features are the logarithms of wall time, CPU time and core count.
    """
    features = (log1p("wall_duration"), log1p("cpu_duration"), log(_cores()))
    centroids = _fit_centroids(jobs, features, num_clusters)
    candidates = (
        struct(
            sum(
                (feature - coord) ** 2 for feature, coord in zip(features, centroid)
            ).alias("distance"),
            lit(cluster_id).alias("shape"),
            *(
                lit(coord).alias(name)
                for name, coord in zip(_CENTROID_COLUMNS, centroid)
            ),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    clustered = jobs.withColumn("nearest", array_min(array(*candidates)))
    return clustered.select(*jobs.columns, "nearest.*").drop("distance")


def _most_frequent_names(cells: DataFrame) -> list[list[str]]:
    grouped = cells.unpivot("jobs", list(_FACTORS), "factor", "name").groupBy(
        "factor", "name"
    )
    rank = row_number().over(Window.partitionBy("factor").orderBy(desc("jobs"), "name"))
    ranked = grouped.agg(F.sum("jobs").alias("jobs")).withColumn("rank", rank)
    top_rows = sorted(ranked.filter(col("rank") <= _NAMES_PER_FACTOR).collect())
    return [
        [row.name for row in top_rows if row.factor == factor] for factor in _FACTORS
    ]


def _fit_centroids(
    jobs: DataFrame, features: tuple[Column, ...], num_clusters: int
) -> list[list[float]]:
    """Fit weighted k-means to grid cell means for each seed; return the lowest-cost centroids."""
    cells = jobs.groupBy(*(floor(feature / _CELL_WIDTH) for feature in features)).agg(
        *(
            avg(feature).alias(name)
            for name, feature in zip(_CENTROID_COLUMNS, features)
        ),
        count("*").alias("jobs"),
    )
    vectors = VectorAssembler(
        inputCols=list(_CENTROID_COLUMNS), outputCol="features"
    ).transform(cells)
    training_data = materialise(vectors.select("features", "jobs"))
    if training_data.isEmpty():
        return [[0.0] * len(_CENTROID_COLUMNS)]
    # The default solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=num_clusters, seed=seed, weightCol="jobs", solver="row")
        for seed in _SEEDS
    )
    fit_tasks = (partial(estimator.fit, training_data) for estimator in estimators)
    best_model = min(
        run_concurrently(jobs.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _with_factors(jobs: DataFrame) -> DataFrame:
    """Add the categorical factor columns.

    The request factor combines the queue with flags for a known core count and multiple nodes.
    """
    request_cols = (
        "queue",
        expr("processors > 0 IS TRUE"),
        expr("node_count > 1 IS TRUE"),
    )
    factor_inputs = (["site"], ["vo"], [floor(log1p("wall_duration"))], request_cols)
    labels = (concat_ws("/", lit(""), *cols) for cols in factor_inputs)
    return jobs.withColumns(dict(zip(_FACTORS, labels)))


def _cores() -> Column:
    return greatest("processors", lit(1))


def _core_seconds() -> Column:
    return col("wall_duration").cast("double") * _cores()
