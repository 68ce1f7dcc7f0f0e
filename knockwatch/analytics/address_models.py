"""IP address behaviour models: unsupervised clustering and supervised hostility scoring."""

import math
import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.instants import (
    DAY_MS,
    HOUR_MS,
    floor_to,
    parse_instant,
    utc_date,
)
from knockwatch.operators.events import filter_has_address
from knockwatch.operators.joins import skew_join
from knockwatch.operators.windows import Tumbling
from knockwatch.session import materialize

_COUNT_COLUMNS = ("event_count", "user_count", "window_count")
# Stop retrying once the k-means cost is at most this fraction of the total sum of squares.
_TARGET_COST_RATIO = 0.25
_MAX_COST_RATIO = 1 / 3
_MAX_FIT_ATTEMPTS = 8


class PoorClusterFit(UserWarning):
    """Issued when the best clustering found leaves more than a third of the variance unexplained."""


def cluster_addresses(
    events: DataFrame, clusters: int = 5, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Assign each address a ``cluster_id`` using k-means on its log-scaled event, username and window counts.

    Many addresses have identical feature vectors, so the model is trained on distinct points
    weighted by address count. A poor fit is still returned, with a :class:`PoorClusterFit` warning.
    """
    address_stats = materialize(
        filter_has_address(events)
        .groupBy("ipadress")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("username").alias("user_count"),
            F.count_distinct(windows.start()).alias("window_count"),
        )
    )
    points = materialize(
        address_stats.groupBy(*_COUNT_COLUMNS)
        .count()
        .sortWithinPartitions(*_COUNT_COLUMNS)
    )
    point_count = points.count()
    if point_count < 2:
        return address_stats.withColumn("cluster_id", F.lit(0))
    model = _fit_clusters(_assemble_log_features(points), min(clusters, point_count))
    return model.transform(_assemble_log_features(address_stats)).select(
        *address_stats.columns, "cluster_id"
    )


def build_address_features(
    events: DataFrame, windows: Tumbling = Tumbling()
) -> DataFrame:
    """Build one row per address with volume, rate, timing and target account features."""
    counts = materialize(
        windows.assign(filter_has_address(events))
        .groupBy("ipadress", "username", "window_start_ms")
        .count()
    )
    return materialize(
        _timing_features(counts).join(_target_features(counts), "ipadress")
    )


def build_training_labels(labels: DataFrame, cutoff: str) -> DataFrame:
    """Label each address with a conclusive review before ``cutoff``: 1 if any such review marks it hostile, else 0."""
    reviews = labels.where(
        F.col("hostile").isNotNull()
        & (F.unix_millis("reviewed_at") < parse_instant(cutoff))
    )
    return reviews.groupBy("ipadress").agg(
        F.max("hostile").cast("double").alias("label")
    )


def train_hostility_model(features: DataFrame, known: DataFrame, location: str) -> None:
    """Fit a logistic regression on the ``known`` labels and save it to ``location``, which must not exist.

    If the training data does not contain both classes, no classifier can be fitted, so the saved
    model scores every address with the smoothed positive rate.
    """
    training_data = materialize(features.join(known, "ipadress"))
    row_count, hostile_count = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < hostile_count < row_count:
        stages = [
            VectorAssembler(
                inputCols=features.drop("ipadress").columns, outputCol="features"
            ),
            GeneralizedLinearRegression(
                family="binomial", regParam=0.01, tol=1e-3, predictionCol="score"
            ),
        ]
    else:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, DOUBLE({(hostile_count + 1) / (row_count + 2)}) AS score FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(training_data).save(location)


def score_addresses(features: DataFrame, location: str) -> DataFrame:
    """Score each address with the saved model. ``score`` ranges from 0 to 1; higher means more likely hostile."""
    return PipelineModel.load(location).transform(features).select("ipadress", "score")


def _assemble_log_features(df: DataFrame) -> DataFrame:
    log_cols = {f"log_{name}": F.log(name) for name in _COUNT_COLUMNS}
    return VectorAssembler(inputCols=list(log_cols), outputCol="features").transform(
        df.withColumns(log_cols)
    )


def _fit_clusters(points: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means, retrying poor fits: Spark's initialisation ignores weights and may waste centroids on outliers."""
    weight = F.col("count")
    feature_cols = [F.col(f"log_{name}") for name in _COUNT_COLUMNS]
    total_ss = sum(
        points.agg(
            *[
                F.sum(weight * x * x) - F.sum(weight * x) ** 2 / F.sum(weight)
                for x in feature_cols
            ]
        ).first()
    )
    kmeans = KMeans(
        k=clusters, weightCol="count", predictionCol="cluster_id", maxIter=100, tol=1e-3
    )
    models = []
    for seed in range(1, _MAX_FIT_ATTEMPTS + 1):
        models.append(kmeans.setSeed(seed).fit(points))
        if models[-1].summary.trainingCost <= _TARGET_COST_RATIO * total_ss:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.trainingCost > _MAX_COST_RATIO * total_ss:
        cost_ratio = best_model.summary.trainingCost / total_ss
        warnings.warn(
            f"The clusters leave {cost_ratio:.0%} of the scatter unexplained",
            PoorClusterFit,
            stacklevel=3,
        )
    return best_model


def _timing_features(counts: DataFrame) -> DataFrame:
    window_start = F.col("window_start_ms")
    event_count = F.col("events")
    per_window = counts.groupBy("ipadress", "window_start_ms").agg(
        F.sum("count").alias("events")
    )
    time_of_day = window_start % DAY_MS * (2 * math.pi / DAY_MS)
    return per_window.groupBy("ipadress").agg(
        F.log(F.sum(event_count)).alias("log_events"),
        F.log(F.count("*")).alias("log_windows"),
        F.log(F.max(event_count)).alias("log_peak"),
        F.log(F.count_distinct(floor_to(window_start, HOUR_MS))).alias("log_hours"),
        F.log1p((F.max(window_start) - F.min(window_start)) / HOUR_MS).alias(
            "log_lifetime"
        ),
        F.avg((event_count == 1).cast("int")).alias("lone_share"),
        F.avg(F.sin(time_of_day)).alias("morning"),
        F.avg(F.cos(time_of_day)).alias("night"),
        F.avg((F.weekday(utc_date(window_start)) >= 5).cast("int")).alias(
            "weekend_share"
        ),
    )


def _target_features(counts: DataFrame) -> DataFrame:
    pair_counts = counts.groupBy("ipadress", "username").agg(
        F.sum("count").alias("events")
    )
    user_stats = pair_counts.groupBy("username").agg(
        F.count("*").alias("addresses"), F.sum("events").alias("user_events")
    )
    return (
        skew_join(pair_counts, user_stats, ["username"])
        .groupBy("ipadress")
        .agg(
            F.log(F.count("*")).alias("log_targets"),
            F.avg(F.log("addresses")).alias("target_popularity"),
            F.log(F.min("addresses")).alias("least_target_popularity"),
            F.avg(F.col("events") / F.col("user_events")).alias("share_of_targets"),
        )
    )
