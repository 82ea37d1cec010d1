"""K-means clustering for customer segmentation.

Stable segment ids require a warm start from existing centroids, which MLlib's k-means does not
support. Each iteration of Lloyd's algorithm is instead one aggregation returning a row per segment.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import quote_column_names
from tillflow.functions.model_io import all_finite, feature_vector
from tillflow.models.classifiers import has_converged
from tillflow.models.segments import Centroid, SegmentModel, model_registry
from tillflow.operators.scoring import get_latest_pushes
from tillflow.operators.skew import coalesce_small_partitions
from tillflow.schemas import MODEL_INPUTS, SEGMENT_COUNT
from tillflow.session import cached
from tillflow.sources.tables import Table

REFINEMENT_ITERATIONS = 10


class Cluster(NamedTuple):
    """Summary statistics for the points assigned to one centroid."""

    size: int
    squared_error: float
    mean: tuple[float, ...]


def get_customer_vectors(pushes: DataFrame) -> DataFrame:
    """Return the features of each customer's latest push, keeping rows where all are finite."""
    return get_latest_pushes(pushes, MODEL_INPUTS).filter(all_finite(*MODEL_INPUTS))


def compute_cluster_stats(points: DataFrame, model: SegmentModel) -> dict[int, Cluster]:
    """Return statistics for each non-empty cluster, keyed by segment."""
    means_sql = ", ".join(f"avg({name})" for name in MODEL_INPUTS)
    clusters = (
        model.assign(points, distance="squared_distance")
        .groupBy("segment")
        .agg(
            F.expr("count(*)"),
            F.expr("sum(squared_distance)"),
            F.expr(f"array({means_sql})"),
        )
        .collect()
    )
    return {
        segment: Cluster(size, error, tuple(mean))
        for segment, size, error, mean in clusters
    }


def refine_centroids(
    points: DataFrame, model: SegmentModel, iterations: int = REFINEMENT_ITERATIONS
) -> SegmentModel:
    """Iteratively update each centroid to its cluster mean. Empty clusters keep their centroid."""
    for _ in range(iterations):
        updated_model = _update_centroids(model, compute_cluster_stats(points, model))
        if updated_model.centres == model.centres:
            break
        model = updated_model
    return model


def fit_kmeans(
    points: DataFrame,
    initial_model: SegmentModel | None = None,
    max_iterations: int = 30,
    tolerance: float = 0.002,
) -> SegmentModel:
    """Fit eleven centroids, initialized from ``initial_model`` if given, otherwise by k-means||.

    Empty clusters are reseeded with the points farthest from their centroids, so all eleven are
    used unless there are fewer distinct points. Training stops when the relative improvement in
    error falls below ``tolerance``, or with a warning after ``max_iterations``.
    """
    model = (
        _init_centroids(points)
        if initial_model is None
        else refine_centroids(points, initial_model)
    )
    previous_error = math.inf
    for _ in range(max_iterations):
        clusters = compute_cluster_stats(points, model)
        error = sum(cluster.squared_error for cluster in clusters.values())
        empty_segments = [
            segment for segment in range(SEGMENT_COUNT) if segment not in clusters
        ]
        if error == 0 or error >= previous_error * (
            1 if empty_segments else 1 - tolerance
        ):
            break
        model = SegmentModel(
            Centroid(segment, cluster.mean) for segment, cluster in clusters.items()
        )
        if empty_segments:
            outliers = _find_farthest_points(points, model, len(empty_segments))
            model = SegmentModel(
                [*model.centres, *map(Centroid, empty_segments, outliers)]
            )
        previous_error = error
    else:
        has_converged(max_iterations, max_iterations)
    return model


def refresh_model(
    pushes: DataFrame, model: SegmentModel, output: str, name: str
) -> Table:
    """Refine a model on current customer data and save it as ``name`` in ``<output>/models``.

    Writes each updated centroid with its customer count and squared error to ``<output>/centres``.
    """
    spark = pushes.sparkSession
    with cached(get_customer_vectors(pushes).select(*MODEL_INPUTS)) as points:
        refined_model = refine_centroids(coalesce_small_partitions(points), model)
        refined_model.save(model_registry(spark, f"{output}/models"), name)
        cluster_stats = (
            refined_model.assign(points, distance="squared_distance")
            .groupBy("segment")
            .agg(
                F.expr("count(*) AS customers"),
                F.expr("sum(squared_distance) AS squared_error"),
            )
        )
        centroids = refined_model.to_frame(spark).join(cluster_stats, "segment", "left")
        centroid_summary = centroids.fillna(0, ["customers", "squared_error"])
        return Table(spark, f"{output}/centres").replace(centroid_summary)


def train_model(
    pushes: DataFrame, output: str, name: str, initial_model: SegmentModel | None = None
) -> Table:
    """Train a model and save it as ``name`` in ``<output>/models``.

    Writes each customer's segment, centroid and squared distance to ``<output>/segments``.
    """
    spark = pushes.sparkSession
    with cached(get_customer_vectors(pushes)) as points:
        model = fit_kmeans(coalesce_small_partitions(points), initial_model)
        model.save(model_registry(spark, f"{output}/models"), name)
        centroids = model.to_frame(spark).selectExpr(
            "segment", f"array({quote_column_names(MODEL_INPUTS)}) AS centre"
        )
        assignments = model.assign(points, distance="squared_distance").join(
            F.broadcast(centroids), "segment"
        )
        customer_segments = assignments.select(
            "customer_id", "segment", "centre", "squared_distance"
        )
        return Table(spark, f"{output}/segments").replace(customer_segments)


def _update_centroids(
    model: SegmentModel, clusters: dict[int, Cluster]
) -> SegmentModel:
    return SegmentModel(
        Centroid(segment, clusters[segment].mean if segment in clusters else point)
        for segment, point in model.centres
    )


def _init_centroids(points: DataFrame) -> SegmentModel:
    vectors = points.select(array_to_vector(feature_vector()).alias("features"))
    centroids = KMeans(k=SEGMENT_COUNT, seed=0).fit(vectors).clusterCenters()
    return SegmentModel(
        Centroid(i, tuple(centroid.tolist())) for i, centroid in enumerate(centroids)
    )


def _find_farthest_points(
    points: DataFrame, model: SegmentModel, count: int
) -> list[tuple[float, ...]]:
    candidates = model.assign(points, distance="squared_distance").filter(
        "squared_distance > 0"
    )
    unique_points = candidates.select("squared_distance", *MODEL_INPUTS).distinct()
    farthest = unique_points.orderBy(F.desc("squared_distance"), *MODEL_INPUTS).take(
        count
    )
    return [row[1:] for row in farthest]
