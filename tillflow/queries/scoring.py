"""Feature serving and scoring queries for live invoice lines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.models.clustering import get_customer_vectors
from tillflow.models.supplied import favourite_category_model
from tillflow.operators.scoring import Model, join_features_asof, get_latest_pushes
from tillflow.plans import model_health, profiles, scoring
from tillflow.queries.inputs import (
    CURRENT_MODEL,
    categories,
    load_feed,
    load,
    load_segment_model,
)
from tillflow.schemas import FEATURES, MODEL_INPUTS
from tillflow.session import new_scratch_path
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import read_table
from tillflow.streaming import scoring as streams
from tillflow.streaming.features import start_serving_features
from tillflow.streaming.replay import Feed, replay
from tillflow.streaming.segments import start_segment_changes

DRIFT_CUTOFF = datetime(2024, 1, 1, 21, tzinfo=timezone.utc)


def online_feature_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feature pushes into the online store and return its final state."""
    output_path = new_scratch_path(spark, "online")
    job = partial(streams.start_online_store, output=output_path)
    replay(job, load_feed(spark, data_dir, "feature_pushes"))
    return read_table(spark, f"{output_path}/store")


def serving_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving feature stream and return the online store it maintains for scoring."""
    output_path = new_scratch_path(spark, "serving")
    category_map = categories(spark, data_dir)
    store_path = f"{output_path}/store"
    job = partial(
        start_serving_features,
        categories=category_map,
        output=output_path,
        store=store_path,
    )
    replay(job, load_feed(spark, data_dir, "live_lines"))
    return read_table(spark, store_path)


def predict_segments(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return each stored live line with its customer's latest features and predicted segment."""
    model = load_segment_model(spark, data_dir, model_name)
    lines_df = load(spark, data_dir, "live_lines")
    features_df = get_latest_pushes(_load_pushes(spark, data_dir))
    return scoring.write_predictions(
        lines_df, features_df, model, new_scratch_path(spark, "scoring")
    ).read()


def predict_segments_stream(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Score the live lines as a stream against a feature store preloaded with all pushes."""
    output_path = _replay_scoring(spark, data_dir, streams.start_scoring, model_name)
    return read_table(spark, f"{output_path}/predictions")


def measured_scoring_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scoring stream's ingestion-to-prediction latency per minute."""
    output_path = _replay_scoring(
        spark, data_dir, streams.start_measured_scoring, CURRENT_MODEL
    )
    return read_table(spark, f"{output_path}/windows")


def live_features_and_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live line with serving features that already include that line."""
    output_path = new_scratch_path(spark, "live-scoring")
    model = load_segment_model(spark, data_dir)
    category_map = categories(spark, data_dir)
    job = partial(
        streams.start_features_and_scores,
        categories=category_map,
        model=model,
        output=output_path,
    )
    replay(job, load_feed(spark, data_dir, "live_lines"))
    return read_table(spark, f"{output_path}/predictions")


def fresh_feature_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live lines while a second stream updates the features."""
    output_path = new_scratch_path(spark, "fresh-scoring")
    model = load_segment_model(spark, data_dir)
    replay(
        partial(streams.start_fresh_scoring, model=model, output=output_path),
        Feed(load(spark, data_dir, "live_lines"), "current_ts"),
        Feed(_load_pushes(spark, data_dir), "unix_millis(pushed_at)"),
        in_step=True,
    )
    return read_table(spark, f"{output_path}/predictions")


def score_with_supplied_model(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Predict each live line's segment with ``model``, which defaults to a NumPy baseline."""
    features_df = get_latest_pushes(_load_pushes(spark, data_dir), MODEL_INPUTS)
    lines_df = load(spark, data_dir, "live_lines")
    return scoring.predict_per_customer(
        lines_df, features_df, model or favourite_category_model()
    )


def features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live line to its customer's point-in-time features."""
    lines_df = load(spark, data_dir, "live_lines").select(
        "event_id", "customer_id", "current_ts"
    )
    return join_features_asof(lines_df, _load_pushes(spark, data_dir))


def model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-element feature vector and JSON request body for each live line."""
    return scoring.build_model_requests(
        load(spark, data_dir, "live_lines"), _load_pushes(spark, data_dir)
    )


def replay_predictions_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical traffic with both point-in-time features and the latest features."""
    lines_df = load(spark, data_dir, "live_lines")
    model = load_segment_model(spark, data_dir)
    return scoring.replay_predictions(lines_df, _load_pushes(spark, data_dir), model)


def feature_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the features available to the live lines, aggregated per minute."""
    return scoring.compute_feature_staleness(
        load(spark, data_dir, "live_lines"), _load_pushes(spark, data_dir)
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles for each feature in the online store."""
    return profiles.compute_feature_quantiles(
        get_latest_pushes(_load_pushes(spark, data_dir), FEATURES)
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, spend and mean feature values of each segment."""
    model = load_segment_model(spark, data_dir)
    path = new_scratch_path(spark, "segments")
    segments_table = scoring.write_customer_segments(
        _load_pushes(spark, data_dir), model, path
    )
    return scoring.build_segment_profiles(segments_table.read(), model)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments across feature updates."""
    return scoring.count_segment_transitions(
        _load_pushes(spark, data_dir), load_segment_model(spark, data_dir)
    )


def segment_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each feature push that changes a customer's segment."""
    output_path = new_scratch_path(spark, "segment-changes")
    model = load_segment_model(spark, data_dir)
    job = partial(start_segment_changes, model=model, output=output_path)
    replay(job, load_feed(spark, data_dir, "feature_pushes"))
    return read_table(spark, f"{output_path}/changes")


def compare_models(
    spark: SparkSession, data_dir: str, candidate: str = "candidate"
) -> DataFrame:
    """Cross-tabulate the segment assignments of the current and candidate models."""
    return scoring.compare_models(
        _load_pushes(spark, data_dir),
        load(spark, data_dir, "live_lines"),
        load_segment_model(spark, data_dir),
        load_segment_model(spark, data_dir, candidate),
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cut: datetime = DRIFT_CUTOFF
) -> DataFrame:
    """Compute each feature's hourly distribution drift from the baseline before ``cut``."""
    return model_health.compute_feature_drift(_load_pushes(spark, data_dir), cut)


def segment_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for each stored model over the stored customers."""
    (model_names,) = (
        load(spark, data_dir, "segment_centres")
        .selectExpr("collect_set(model_name)")
        .first()
    )
    models = {name: load_segment_model(spark, data_dir, name) for name in model_names}
    return model_health.compute_silhouette_scores(
        get_customer_vectors(_load_pushes(spark, data_dir)), models
    )


def _load_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feature_pushes")


def _replay_scoring(
    spark: SparkSession, data_dir: str, start_stream: Callable, model_name: str
) -> str:
    model = streams.RegisteredModel(
        spark, load(spark, data_dir, "segment_centres"), model_name
    )
    output_path = new_scratch_path(spark, "scoring")
    store = KeyedTable(spark, f"{output_path}/store", ["customer_id"])
    store.upsert(get_latest_pushes(_load_pushes(spark, data_dir)))
    job = partial(start_stream, store=store.path, model=model, output=output_path)
    replay(job, load_feed(spark, data_dir, "live_lines"))
    return output_path
