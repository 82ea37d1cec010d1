"""Batch scoring, and reports on features and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.model_io import feature_vector, model_request
from tillflow.functions.times import window_start
from tillflow.models.segments import SegmentModel
from tillflow.operators.features import CUSTOMER_KEYS
from tillflow.operators.joins import skew_aware_join
from tillflow.operators.running import RunningAggregate, add_running_aggregates
from tillflow.operators.scoring import (
    PUSH_ORDER,
    Model,
    join_features_asof,
    join_latest_features,
    get_latest_pushes,
    score_lines,
    fill_null_features,
)
from tillflow.operators.skew import plan_layout
from tillflow.schemas import LIVE_LINES, MODEL_INPUTS, require_schema
from tillflow.sources.tables import Table


def write_predictions(
    live_df: DataFrame, store: DataFrame, model: Model, output: str
) -> Table:
    """Replace ``<output>/predictions`` by one scored row per live line."""
    predictions = score_lines(require_schema(live_df, LIVE_LINES), store, model)
    return Table(live_df.sparkSession, f"{output}/predictions").replace(predictions)


def predict_per_customer(
    live_df: DataFrame, store: DataFrame, model: Model
) -> DataFrame:
    """Predict each live line's segment, scoring once per customer to reduce inference cost."""
    customers = (
        live_df.select("customer_id").distinct().join(store, "customer_id", "left")
    )
    # A struct makes the join key null-safe, so lines without a customer also get a prediction.
    join_key = F.struct("customer_id").alias("_customer")
    predictions = model.predict(fill_null_features(customers)).select(
        join_key, "prediction"
    )
    lines = live_df.select("event_id", "customer_id", join_key)
    return skew_aware_join(lines, predictions, "_customer", ["event_id"]).drop(
        "_customer"
    )


def build_model_requests(live_df: DataFrame, pushes: DataFrame) -> DataFrame:
    """Build the feature vector and JSON request body for each live line."""
    lines = join_latest_features(live_df, get_latest_pushes(pushes, MODEL_INPUTS))
    return lines.select(
        "event_id",
        feature_vector().alias("feature_vector"),
        model_request().alias("request"),
    )


def replay_predictions(
    live_df: DataFrame, pushes: DataFrame, model: Model
) -> DataFrame:
    """Score each line with both point-in-time and latest features, and flag differences."""
    scored_df = model.predict(join_features_asof(live_df, pushes, MODEL_INPUTS))
    asof_df = scored_df.selectExpr(
        "event_id", "customer_id", "push_id", "prediction AS earlier"
    )
    latest_df = model.predict(
        join_latest_features(asof_df, get_latest_pushes(pushes, MODEL_INPUTS))
    )
    return latest_df.selectExpr(
        "event_id",
        "customer_id",
        "push_id",
        "earlier AS prediction",
        "prediction AS latest_prediction",
        "earlier <> prediction AS differs",
    )


def compute_feature_staleness(live_df: DataFrame, pushes: DataFrame) -> DataFrame:
    """Compute feature age at event time and the count of lines without features, per minute."""
    return (
        join_features_asof(live_df, pushes, features=())
        .withColumn("age", F.expr("current_ts - unix_millis(pushed_at)"))
        .groupBy(window_start("current_ts").alias("window_start"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(age IS NULL) AS without_features"),
            F.expr("avg(age) AS mean_age_ms"),
            F.expr("max(age) AS max_age_ms"),
        )
    )


def write_customer_segments(pushes: DataFrame, model: SegmentModel, path: str) -> Table:
    """Write each customer's latest segment, with the features used for segment profiles."""
    customers = get_latest_pushes(pushes, ["sum_amount", *MODEL_INPUTS])
    return Table(pushes.sparkSession, path).replace(model.assign(customers))


def build_segment_profiles(segmented_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute size, total spend and feature means for every segment, including empty ones."""
    all_segments = model.to_frame(segmented_df.sparkSession).select("segment")
    profiles = (
        segmented_df.unionByName(all_segments, allowMissingColumns=True)
        .groupBy("segment")
        .agg(
            F.expr("count(customer_id) AS customers"),
            F.expr("coalesce(sum(sum_amount), 0D) AS total_amount"),
            *[F.avg(name).alias(name) for name in MODEL_INPUTS],
        )
    )
    total_customers = segmented_df.agg(F.expr("greatest(count(*), 1)")).scalar()
    share = (F.col("customers") / total_customers).alias("share")
    return profiles.select("segment", "customers", share, "total_amount", *MODEL_INPUTS)


def assign_push_segments(pushes: DataFrame, model: SegmentModel) -> DataFrame:
    """Assign a segment to each feature push and deduplicate the result."""
    return (
        model.assign(pushes).select(*CUSTOMER_KEYS, *PUSH_ORDER, "segment").distinct()
    )


def count_segment_transitions(pushes: DataFrame, model: SegmentModel) -> DataFrame:
    """Count transitions between consecutive pushes, and distinct customers, per segment pair."""
    aggregates = {"from_segment": RunningAggregate("last", "segment", before=True)}
    layout = plan_layout(pushes, CUSTOMER_KEYS, PUSH_ORDER)
    transitions = add_running_aggregates(
        assign_push_segments(pushes, model), aggregates, layout
    )
    share_expr = "transitions / sum(transitions) OVER (PARTITION BY from_segment)"
    return (
        transitions.filter("from_segment IS NOT NULL")
        .groupBy("from_segment", F.col("segment").alias("to_segment"))
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("count(DISTINCT customer_id) AS customers"),
        )
        .withColumn("share", F.expr(share_expr))
    )


def compare_models(
    pushes: DataFrame,
    live_df: DataFrame,
    current: SegmentModel,
    candidate: SegmentModel,
) -> DataFrame:
    """Count customers and their live lines for each (current, candidate) segment pair."""
    customers = get_latest_pushes(pushes, MODEL_INPUTS)
    scored_df = candidate.assign(
        current.assign(customers, "current_segment"), "candidate_segment"
    )
    return (
        scored_df.join(live_df.groupBy("customer_id").count(), "customer_id", "left")
        .groupBy("current_segment", "candidate_segment")
        .agg(
            F.expr("count(*) AS customers"), F.expr("coalesce(sum(count), 0) AS lines")
        )
    )
