"""Monitoring reports on the records emitted by the scoring services."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import with_column_no_pushdown
from tillflow.functions.model_io import decode_one_hot, reply_indicators
from tillflow.functions.times import MINUTE, millis, window_start
from tillflow.operators.event_time import flag_late, lateness_ms
from tillflow.operators.latency import (
    LATENCY,
    aggregate_latency,
    format_windows,
    filter_windows_by_range,
)
from tillflow.operators.skew import repartition_small_input
from tillflow.schemas import SCORING_TIMES, SEGMENT_COUNT, require_schema
from tillflow.sources.tables import Table

PREDICTION_TOPIC = "predictions"
TOPIC_WINDOW = ("topic", "window_start")
UNUSABLE_SEGMENT = -1


def as_scoring_times(
    predictions_df: DataFrame, order_col: str, topic: str = PREDICTION_TOPIC
) -> DataFrame:
    """Convert predictions to the monitor's input schema. A missing ``shard`` column defaults to 0."""
    return predictions_df.select(
        F.col(order_col).alias("record_id"),
        F.lit(topic).alias("topic"),
        "shard" if "shard" in predictions_df.columns else F.lit(0).alias("shard"),
        F.timestamp_millis("prediction_ts").alias("arrived_at"),
        "current_ts",
        "prediction_ts",
    )


def write_latency_windows(records_df: DataFrame, output: str) -> Table:
    """Replay stored records into ``<output>/windows``, aggregating exactly as the live monitor does."""
    on_time_df = flag_late(require_schema(records_df, SCORING_TIMES)).filter(
        "NOT is_late"
    )
    windows_df = aggregate_latency(on_time_df, *TOPIC_WINDOW)
    return Table(records_df.sparkSession, f"{output}/windows").replace(windows_df)


def build_latency_report(
    windows_df: DataFrame, start_ms: int | str, end_ms: int | str
) -> DataFrame:
    """Return the formatted latency windows in a time range, ordered by topic and window start."""
    return format_windows(
        filter_windows_by_range(windows_df, start_ms, end_ms)
    ).orderBy(*TOPIC_WINDOW)


def aggregate_latency_by_window(
    records_df: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Aggregate latency per window, including late records that the live monitor dropped."""
    return aggregate_latency(
        records_df, window_start("current_ts", window_duration).alias("window_start")
    )


def compute_late_data_loss(
    records_df: DataFrame, grace_minutes: Sequence[int] = (0, 1, 5, 15, 30)
) -> DataFrame:
    """Count the records the monitor would drop and the windows affected, per topic and grace period."""
    loss_structs = [
        F.struct(
            F.lit(grace).alias("grace_minutes"),
            F.count_if(lateness_ms() >= millis(grace * MINUTE)).alias("lost"),
        )
        for grace in grace_minutes
    ]
    return (
        flag_late(records_df)
        .groupBy(*TOPIC_WINDOW)
        .agg(F.expr("count(*) AS seen"), F.array(*loss_structs).alias("losses"))
        .selectExpr("topic", "seen", "inline(losses)")
        .groupBy("topic", "grace_minutes")
        .agg(
            F.expr("sum(seen) AS records"),
            F.expr("sum(lost) AS dropped"),
            F.expr("sum(lost) / sum(seen) AS dropped_share"),
            F.expr("count_if(lost > 0) AS windows_hit"),
        )
    )


def decode_replies(records_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each one-hot ``reply`` into ``usable``, ``ones`` (its count of 1s) and ``prediction``.

    In strict mode, the job fails on the first unusable reply.
    """
    indicators = reply_indicators("reply")
    parsed_df = with_column_no_pushdown(records_df, "_numbers", indicators)
    valid_indicators = F.when(
        F.array_size("_numbers") == SEGMENT_COUNT, F.col("_numbers")
    )
    if strict:
        error_message = F.concat_ws(" ", F.lit("unusable model reply:"), "reply")
        valid_indicators = valid_indicators.otherwise(F.raise_error(error_message))
    decoded_df = parsed_df.withColumn("_numbers", valid_indicators).withColumns(
        {
            "usable": F.expr("_numbers IS NOT NULL"),
            "ones": F.expr(
                "array_size(_numbers) - array_size(array_remove(_numbers, 1D))"
            ),
            "prediction": decode_one_hot("_numbers"),
        }
    )
    return decoded_df.drop("_numbers")


def summarize_model_predictions(records_df: DataFrame) -> DataFrame:
    """Summarize each predicted segment's latency and share of records, per model.

    One-hot replies have low cardinality, so records are pre-aggregated by model and reply to avoid
    parsing the same reply for every record.
    """
    reply_stats_df = (
        records_df.withColumn(
            "latency", F.expr(f"if(current_ts >= 0, {LATENCY}, NULL)")
        )
        .groupBy(F.expr("coalesce(model_name, '') AS model_name"), "reply")
        .agg(
            F.expr("count(*) AS seen"),
            F.expr("count(latency) AS with_time"),
            F.expr("sum(latency) AS total"),
            F.expr("max(latency) AS longest"),
        )
    )
    segment_stats_df = (
        decode_replies(repartition_small_input(reply_stats_df))
        .groupBy(
            "model_name",
            F.expr(f"coalesce(int(prediction), {UNUSABLE_SEGMENT}) AS segment"),
        )
        .agg(
            F.expr("sum(seen) AS records"),
            F.expr("sum(with_time) AS timed"),
            F.expr("try_divide(sum(total), sum(with_time)) AS latency_mean"),
            F.expr("max(longest) AS latency_max"),
        )
    )
    share_sql = "records / sum(records) OVER (PARTITION BY model_name) AS share"
    return segment_stats_df.selectExpr(
        "model_name",
        "segment",
        "records",
        share_sql,
        "timed",
        "latency_mean",
        "latency_max",
    )


def reconcile_predictions(
    live_df: DataFrame, records_df: DataFrame, topic: str = PREDICTION_TOPIC
) -> DataFrame:
    """Find live lines with missing or duplicate predictions, and predictions with no matching line."""
    predictions_df = (
        records_df.filter(F.col("topic") == topic)
        .select("event_id", "record_id")
        .dropna()
    )
    lines_df = live_df.selectExpr("event_id", "bigint(NULL) AS record_id")
    status_sql = (
        "CASE WHEN NOT is_live THEN 'unknown' WHEN records = 0 THEN 'unscored' "
    )
    status_sql += "WHEN records > 1 THEN 'repeated' END AS status"
    return (
        predictions_df.union(lines_df)
        .groupBy("event_id")
        .agg(
            F.expr("bool_or(record_id IS NULL) AS is_live"),
            F.expr("count(record_id) AS records"),
            F.expr("min(record_id) AS first_record_id"),
            F.expr("max(record_id) AS last_record_id"),
        )
        .selectExpr(
            "event_id", status_sql, "records", "first_record_id", "last_record_id"
        )
        .filter("status IS NOT NULL")
    )
