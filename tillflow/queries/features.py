"""Queries that build and maintain customer features."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.expressions import quote_column_names
from tillflow.plans import line_reports, maintenance, serving, training, training_sets
from tillflow.queries.inputs import categories, load_feed, load
from tillflow.schemas import FEATURES
from tillflow.session import new_scratch_path
from tillflow.sources.tables import read_table
from tillflow.streaming import features as streams
from tillflow.streaming.replay import Feed, replay

WARM_START_CUTOFF = datetime(2023, 10, 1, tzinfo=timezone.utc)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full training feature history from the stored invoice lines."""
    raw_df = load(spark, data_dir, "invoice_lines")
    mapping_df = categories(spark, data_dir)
    output = new_scratch_path(spark, "training")
    return training.backfill_training_features(raw_df, mapping_df, output).result.read()


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines quarantined by the training pipeline, with the reason and invalid value."""
    raw_df = load(spark, data_dir, "invoice_lines")
    return line_reports.quarantined_lines(raw_df, categories(spark, data_dir))


def training_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training feature history by replaying the invoice lines as a stream."""
    output = new_scratch_path(spark, "training")
    mapping_df = categories(spark, data_dir)
    start_job = partial(
        streams.start_training_features, categories=mapping_df, output=output
    )
    replay(start_job, load_feed(spark, data_dir, "invoice_lines"))
    return read_table(spark, f"{output}/history")


def warm_start_features_stream(
    spark: SparkSession, data_dir: str, cut: datetime = WARM_START_CUTOFF
) -> DataFrame:
    """Stream the feature history from ``cut`` onward, with state backfilled from earlier lines."""
    raw_df = load(spark, data_dir, "invoice_lines")
    mapping_df = categories(spark, data_dir)
    output = new_scratch_path(spark, "warm-start")
    is_before_cutoff = F.col("arrived_at") < cut
    streams.warm_start(raw_df.filter(is_before_cutoff), mapping_df, output)
    start_job = partial(
        streams.start_training_features, categories=mapping_df, output=output
    )
    replay(start_job, Feed(raw_df.filter(~is_before_cutoff), "line_id"))
    return read_table(spark, f"{output}/history").drop("churn")


def latest_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's latest purchase features and return the online table."""
    raw_df = load(spark, data_dir, "invoice_lines")
    mapping_df = categories(spark, data_dir)
    return training.publish_current_features(
        raw_df, mapping_df, new_scratch_path(spark, "online")
    ).read()


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full serving feature history from the stored live lines."""
    live_df = load(spark, data_dir, "live_lines")
    mapping_df = categories(spark, data_dir)
    return serving.backfill_serving_features(
        live_df, mapping_df, new_scratch_path(spark, "serving")
    ).read()


def serving_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving feature history by replaying the live lines as a stream."""
    output = new_scratch_path(spark, "serving")
    mapping_df = categories(spark, data_dir)
    start_job = partial(
        streams.start_serving_features, categories=mapping_df, output=output
    )
    replay(start_job, load_feed(spark, data_dir, "live_lines"))
    return read_table(spark, f"{output}/history")


def serving_features_accumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build serving features, accumulating quantities per invoice item instead of doubling them."""
    live_df = load(spark, data_dir, "live_lines")
    mapping_df = categories(spark, data_dir)
    return serving.accumulated_history(live_df, mapping_df).drop("feature_ts", "churn")


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training and serving streams together and summarize them by flow and customer."""
    output = new_scratch_path(spark, "feature-job")
    mapping_df = categories(spark, data_dir)

    def start_job(raw_df: DataFrame, live_df: DataFrame):
        flows = streams.Flow(raw_df, f"{output}/training"), streams.Flow(
            live_df, f"{output}/serving"
        )
        return streams.start_feature_job(*flows, mapping_df)

    def summarize_flow(flow: str, id_col: str) -> DataFrame:
        summary_df = (
            read_table(spark, f"{output}/{flow}/history")
            .groupBy("customer_id")
            .agg(
                F.expr(f"max({id_col}) AS last_id"),
                F.expr("count(*) AS rows_written"),
                F.expr(
                    f"max_by(struct({quote_column_names(FEATURES)}), {id_col}) AS last"
                ),
            )
        )
        return summary_df.selectExpr(f"'{flow}' AS flow", "* EXCEPT (last)", "last.*")

    replay(
        start_job,
        load_feed(spark, data_dir, "invoice_lines"),
        load_feed(spark, data_dir, "live_lines"),
    )
    return summarize_flow("training", "line_id").union(
        summarize_flow("serving", "event_id")
    )


def incremental_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally, merging one quarter's lines per batch run."""
    raw_df = load(spark, data_dir, "invoice_lines")
    mapping_df = categories(spark, data_dir)
    return maintenance.merge_all_quarters(
        raw_df, mapping_df, new_scratch_path(spark, "quarters")
    ).read()


def month_end_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each customer's features at month end, forward-filling inactive months."""
    path = new_scratch_path(spark, "snapshots")
    return training_sets.write_month_end_snapshots(
        _history(spark, data_dir), path
    ).read()


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn training set with a point-in-time join of labels to features."""
    labels_df = load(spark, data_dir, "churn_labels")
    path = new_scratch_path(spark, "churn-set")
    return training_sets.write_churn_training_set(
        labels_df, _history(spark, data_dir), path
    ).read()


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per feature for customers present in both pipelines."""
    mapping_df = categories(spark, data_dir)
    return line_reports.compute_training_serving_skew(
        training.compute_current_training_features(
            load(spark, data_dir, "invoice_lines"), mapping_df
        ),
        serving.compute_current_serving_features(
            load(spark, data_dir, "live_lines"), mapping_df
        ),
    )


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = load(spark, data_dir, "invoice_lines")
    return training.training_history(raw_df, categories(spark, data_dir))
