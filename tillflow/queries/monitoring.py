"""Monitoring queries over the scoring service logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import millis
from tillflow.operators.event_time import flag_late
from tillflow.operators.skew import repartition_small_input
from tillflow.plans import monitoring, profiles
from tillflow.queries.inputs import load_feed, load
from tillflow.session import new_scratch_path
from tillflow.sources.tables import read_table
from tillflow.streaming import monitoring as streams
from tillflow.streaming.replay import Feed, replay

# From 22:00 on 1 January 2024 to 02:00 the next day, in UTC.
REPORT_START_MS = 1_704_146_400_000
REPORT_END_MS = 1_704_160_800_000


def latency_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming latency monitor per topic and minute, with a five-minute grace period."""
    root, job_name = new_scratch_path(spark, "monitor").rsplit("/", 1)
    start_job = partial(streams.start_latency_monitor, root=root, job_name=job_name)
    replay(start_job, load_feed(spark, data_dir, "scoring_log"))
    return read_table(spark, f"{root}/{job_name}/windows")


def latency_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency per minute across all topics with the lightweight watermark monitor."""
    output = new_scratch_path(spark, "latency-windows")
    start_job = partial(streams.start_latency_windows, output=output)
    replay(start_job, load_feed(spark, data_dir, "scoring_log"))
    return read_table(spark, f"{output}/windows")


def unscored_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for live lines that received no prediction within five minutes."""
    live_df = load(spark, data_dir, "live_lines")
    output = new_scratch_path(spark, "unscored")

    def advance_final_watermark() -> None:
        last_line_ms = live_df.agg(F.max("current_ts")).first()[0] or 0
        streams.advance_watermark(
            spark, output, last_line_ms + millis(2 * streams.DEFAULT_GRACE_PERIOD)
        )

    replay(
        partial(streams.start_unscored_alerts, output=output),
        Feed(live_df, "current_ts"),
        Feed(load(spark, data_dir, "scoring_log"), "unix_millis(arrived_at)"),
        in_step=True,
        at_end=advance_final_watermark,
    )
    return streams.read_alerts(spark, output)


def latency_range_report(
    spark: SparkSession,
    data_dir: str,
    start_ms: int | str = REPORT_START_MS,
    end_ms: int | str = REPORT_END_MS,
) -> DataFrame:
    """Return the latency windows in a time range, each with its JSON body, oldest first."""
    log_df = load(spark, data_dir, "scoring_log")
    windows_table = monitoring.write_latency_windows(
        log_df, new_scratch_path(spark, "latency")
    )
    return monitoring.build_latency_report(windows_table.read(), start_ms, end_ms)


def flag_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's event time, timestamp source and late-arrival flag."""
    return flag_late(load(spark, data_dir, "scoring_log")).select(
        "record_id",
        "topic",
        "event_ms",
        "time_source",
        "stream_ms",
        "window_start",
        "is_late",
    )


def latency_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency per minute over all stored records, including late arrivals."""
    return monitoring.aggregate_latency_by_window(load(spark, data_dir, "scoring_log"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per topic, by minute and by hour."""
    return profiles.compute_latency_percentiles(load(spark, data_dir, "scoring_log"))


def late_loss_by_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped late records and affected windows for each candidate grace period."""
    return monitoring.compute_late_data_loss(load(spark, data_dir, "scoring_log"))


def decode_model_replies(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode the predicted segment from each raw model response, flagging invalid responses."""
    replies_df = repartition_small_input(
        load(spark, data_dir, "scoring_log").select("record_id", "reply")
    )
    return monitoring.decode_replies(replies_df, strict).drop("reply")


def latency_by_model_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployed models by segment distribution, invalid responses and latency."""
    return monitoring.summarize_model_predictions(load(spark, data_dir, "scoring_log"))


def scoring_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with missing or duplicate predictions, and predictions with no matching line."""
    live_df = load(spark, data_dir, "live_lines")
    log_df = load(spark, data_dir, "scoring_log")
    return monitoring.reconcile_predictions(live_df, log_df)
