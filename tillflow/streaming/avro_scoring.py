"""Scoring with Avro input and output, its latency monitor, and the end-to-end live application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.scoring import Model, score_lines
from tillflow.plans.messaging import DECODERS, encode_prediction_payload
from tillflow.plans.monitoring import PREDICTION_TOPIC, as_scoring_times
from tillflow.sources.tables import TableSource, read_table
from tillflow.sources.topics import Topic
from tillflow.streaming.avro_features import start_serving, start_store_loader
from tillflow.streaming.messaging import Outbox, read_outbox_stream, start_consumer
from tillflow.streaming.monitoring import LatencyMonitor
from tillflow.streaming.runner import start_chain


def start_scoring(
    records: DataFrame,
    store: TableSource,
    model: Model,
    output: str,
    interval: str | None = None,
    topic: str = "live_avro",
    publish_to: Topic | None = None,
    clock: Column | None = None,
) -> StreamingQuery:
    """Publish a schema-framed prediction message for each live line in ``topic``.

    ``prediction_ts`` defaults to wall-clock time. For a replay, pass a ``clock`` expression derived
    from ``arrived_at``.
    """
    spark = records.sparkSession
    outbox = Outbox(spark, output, PREDICTION_TOPIC, publish_to)

    def process_batch(decoded_df: DataFrame, batch_label: str) -> None:
        lines = decoded_df.withColumn("event_id", decoded_df["message_id"])
        features = read_table(spark, store, matching=lines)
        scored_df = score_lines(
            lines, features, model, "message_id", "shard", clock=clock
        )
        outbox.send(scored_df.fillna("null"), encode_prediction_payload(), batch_label)

    return start_consumer(
        records, topic, DECODERS["live_avro"], process_batch, output, interval
    )


def start_monitor(
    records: DataFrame,
    root: str,
    job_name: str,
    topic: str = PREDICTION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Write latency metrics for the predictions in ``topic`` to ``<root>/<job_name>/windows``."""
    output = f"{root}/{job_name}"
    monitor = LatencyMonitor(records.sparkSession, output)

    def process_batch(predictions: DataFrame, batch_label: str) -> None:
        monitor.advance(as_scoring_times(predictions, "message_id", topic), batch_label)

    return start_consumer(
        records, topic, DECODERS[PREDICTION_TOPIC], process_batch, output, interval
    )


def start_live_application(
    records: DataFrame,
    categories: TableSource,
    model: Model,
    output: str,
    interval: str | None = None,
    topic: str = "live_avro",
) -> list[StreamingQuery]:
    """Start the feature, store loader, scoring and monitoring jobs.

    The jobs communicate only through messages and the online store. They write to ``features``,
    ``loader``, ``scoring`` and ``monitor`` under ``output``, and each resumes from its own
    checkpoint.
    """
    spark = records.sparkSession
    features_path, loader_path, scoring_path = (
        f"{output}/{job}" for job in ("features", "loader", "scoring")
    )
    return start_chain(
        interval,
        lambda: start_serving(records, categories, features_path, interval, topic),
        lambda: start_store_loader(
            read_outbox_stream(spark, features_path), loader_path, interval
        ),
        lambda: start_scoring(
            records, f"{loader_path}/store", model, scoring_path, interval, topic
        ),
        lambda: start_monitor(
            read_outbox_stream(spark, scoring_path),
            output,
            "monitor",
            interval=interval,
        ),
    )
