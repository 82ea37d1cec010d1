"""Streaming jobs that track customer segments and update segment centroids as features change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.models.clustering import get_customer_vectors
from tillflow.models.segments import SegmentModel, model_registry
from tillflow.operators.features import CUSTOMER_KEYS
from tillflow.operators.running import RunningAggregate, add_running_aggregates
from tillflow.operators.skew import plan_layout
from tillflow.plans.scoring import assign_push_segments
from tillflow.schemas import FEATURE_PUSHES, MODEL_INPUTS, require_schema
from tillflow.session import run_concurrently
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import Table
from tillflow.streaming.runner import start_foreach_batch


def start_segment_changes(
    pushes: DataFrame, model: SegmentModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append a row to ``<output>/changes`` whenever a push changes a customer's segment.

    A push that is not newer than all of the customer's previously received pushes is stale or a
    duplicate, and is ignored.
    """
    spark = pushes.sparkSession
    changes_table = Table(spark, f"{output}/changes")
    state_table = KeyedTable(
        spark, f"{output}/state/newest", CUSTOMER_KEYS, newest_by=["newest"]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        segments = assign_push_segments(batch_df, model).withColumn(
            "push", F.struct("pushed_at", "push_id", "segment")
        )
        with_previous_push = add_running_aggregates(
            segments,
            {"newest": RunningAggregate("max", "push", before=True)},
            plan_layout(batch_df, CUSTOMER_KEYS, ["push_id"]),
            start=state_table.before(batch_label, matching=batch_df),
        )
        changes = with_previous_push.filter(
            "newest IS NULL OR (push > newest AND segment <> newest.segment)"
        )
        changes = changes.selectExpr(
            "push_id",
            "customer_id",
            "pushed_at",
            "newest.segment AS from_segment",
            "segment AS to_segment",
        )
        latest_pushes = segments.groupBy(*CUSTOMER_KEYS).agg(
            F.max("push").alias("newest")
        )
        run_concurrently(
            spark,
            lambda: changes_table.append(changes, batch_label),
            lambda: state_table.upsert(latest_pushes, batch_label),
        )

    return start_foreach_batch(
        require_schema(pushes, FEATURE_PUSHES), process_batch, output, interval
    )


def start_segment_updates(
    pushes: DataFrame,
    model: SegmentModel,
    model_name: str,
    output: str,
    interval: str | None = None,
    decay: float = 0.9,
    initial_weight: float = 1.0,
) -> StreamingQuery:
    """Update a model's centroids from the feature stream using streaming k-means.

    Each batch moves every centroid towards the mean of its assigned customers, and the weight of
    earlier batches is multiplied by ``decay``. The new version is appended to ``<output>/versions``
    and published as ``model_name`` in ``<output>/models``, where a running scoring job picks it up.
    """
    spark = pushes.sparkSession
    versions_table = Table(spark, f"{output}/versions")
    state_table = KeyedTable(spark, f"{output}/state/centres", ["segment"])
    registry = model_registry(spark, f"{output}/models")
    initial_centroids = model.to_frame(spark).withColumns(
        {
            "model_name": F.lit(model_name),
            "version": F.lit(0),
            "weight": F.lit(initial_weight),
        }
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        centroids = state_table.before(batch_label)
        updated_centroids = _update_centres(
            initial_centroids if centroids is None else centroids,
            model_name,
            batch_df,
            decay,
        )
        saved_centroids = state_table.upsert(updated_centroids, batch_label).written_by(
            batch_label
        )
        run_concurrently(
            spark,
            lambda: versions_table.append(saved_centroids, batch_label),
            lambda: SegmentModel.named(saved_centroids, model_name).save(
                registry, model_name, batch_label
            ),
        )

    return start_foreach_batch(
        require_schema(pushes, FEATURE_PUSHES), process_batch, output, interval
    )


def _update_centres(
    centroids: DataFrame, model_name: str, pushes: DataFrame, decay: float
) -> DataFrame:
    """Compute the next version of the centroids, counting each customer only once per batch."""
    batch_stats = (
        SegmentModel.named(centroids, model_name)
        .assign(get_customer_vectors(pushes))
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS customers"),
            *[F.avg(c).alias(f"new_{c}") for c in MODEL_INPUTS],
        )
    )
    weighted_centroids = (
        centroids.drop("customers")
        .join(batch_stats, "segment", "left")
        .fillna({"customers": 0})
        .withColumn("weight", F.col("weight") * decay + F.col("customers"))
    )
    update_exprs = [
        f"if(customers > 0, {c} + (new_{c} - {c}) * customers / weight, {c}) AS {c}"
        for c in MODEL_INPUTS
    ]
    return weighted_centroids.selectExpr(
        "model_name",
        "version + 1 AS version",
        "segment",
        *update_exprs,
        "customers",
        "weight",
    )
