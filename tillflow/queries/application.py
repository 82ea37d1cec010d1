"""Queries that chain streaming jobs through their output messages."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.scoring import get_latest_pushes
from tillflow.plans.messaging import DECODERS
from tillflow.plans.monitoring import PREDICTION_TOPIC
from tillflow.queries.inputs import (
    CURRENT_MODEL,
    categories,
    load_feed,
    load,
    load_segment_model,
)
from tillflow.schemas import (
    FEATURES,
    LONG,
    PREDICTION_RECORD,
    STORED_FEATURES,
    TIMESTAMP,
    with_field_types,
)
from tillflow.session import run_concurrently, new_scratch_path
from tillflow.sources.archive import TimeBuckets
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import read_table
from tillflow.streaming import avro_features, avro_scoring
from tillflow.streaming.archive import read_archive
from tillflow.streaming.messaging import read_outbox_stream
from tillflow.streaming.replay import Feed, replay
from tillflow.streaming.runner import start_chain

# Use 10-second buckets with 30 days per folder, since the training data spans years.
TRAINING_BUCKETS = TimeBuckets("invoice_date", per_folder=30 * 8640)

LATER_DELIVERIES = (
    datetime(2024, 1, 1, 23, tzinfo=timezone.utc),
    datetime(2024, 1, 2, 1, tzinfo=timezone.utc),
)


def avro_scoring_stream(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Run the Avro-to-Avro scoring job and return its decoded predictions."""
    output = new_scratch_path(spark, "avro-scoring")
    replay(
        _build_scoring_job(spark, data_dir, model_name, output),
        load_feed(spark, data_dir, "topic_records"),
    )
    schema_id_expr = "int(conv(hex(substring(payload, 2, 4)), 16, 10)) AS schema_id"
    return _read_predictions(spark, output).selectExpr(
        "message_id", schema_id_expr, *PREDICTION_RECORD.names
    )


def prediction_topic_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute latency from prediction messages, using arrival time as scoring time."""
    output = new_scratch_path(spark, "monitored-scoring")
    scoring_job = _build_scoring_job(spark, data_dir, CURRENT_MODEL, output)

    def job(records: DataFrame):
        return start_chain(
            None,
            lambda: scoring_job(records, clock=F.unix_millis("arrived_at")),
            lambda: avro_scoring.start_monitor(
                read_outbox_stream(spark, output), output, "monitor"
            ),
        )

    replay(job, load_feed(spark, data_dir, "topic_records"))
    return read_table(spark, f"{output}/monitor/windows").drop("topic")


def feature_topic_consumers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feature streams and return the rows in both archives and the online store."""
    output = new_scratch_path(spark, "consumers")
    category_mapping = categories(spark, data_dir)

    def start_producer_and_consumer(name: str, producer, consumer, records: DataFrame):
        return start_chain(
            None,
            lambda: producer(records, category_mapping, f"{output}/{name}"),
            lambda: consumer(
                read_outbox_stream(spark, f"{output}/{name}"), f"{output}/{name}-sinks"
            ),
        )

    def job(records: DataFrame):
        archive_job = partial(avro_features.start_archives, buckets=TRAINING_BUCKETS)
        chains = (
            ("training", avro_features.start_training, archive_job),
            ("serving", avro_features.start_serving, avro_features.start_store_loader),
        )
        query_groups = run_concurrently(
            spark, *[partial(start_producer_and_consumer, *c, records) for c in chains]
        )
        return [query for queries in query_groups for query in queries]

    replay(job, load_feed(spark, data_dir, "topic_records"))
    columns = ("message_id", "shard", "customer_id", "invoice_date", *STORED_FEATURES)
    bucket_field_types = {"bucket_start": TIMESTAMP, TimeBuckets.FOLDER_COLUMN: LONG}
    schema = with_field_types(
        avro_features.FEATURE_MESSAGE_SCHEMA, **bucket_field_types
    )
    shard_archive, time_archive = (
        read_archive(spark, f"{output}/training-sinks/{sink}", schema).selectExpr(
            f"'{sink}' AS sink",
            *columns,
            "bucket_start",
            "_metadata.file_path AS archive_file",
        )
        for sink in ("by_shard", "by_time")
    )
    store = read_table(spark, f"{output}/serving-sinks/store")
    return shard_archive.union(time_archive).union(
        store.selectExpr("'store'", *columns, "NULL", "NULL")
    )


def live_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live application over three input batches and return its predictions."""
    output = new_scratch_path(spark, "live-application")
    job = partial(
        avro_scoring.start_live_application,
        categories=categories(spark, data_dir),
        model=load_segment_model(spark, data_dir),
        output=output,
    )
    batch_ends = [int(start.timestamp()) * 1_000_000 - 1 for start in LATER_DELIVERIES]
    replay(
        job,
        Feed(load(spark, data_dir, "topic_records"), "unix_micros(arrived_at)"),
        ends=batch_ends,
    )
    return _read_predictions(spark, f"{output}/scoring").select(
        "message_id", "customer_id", "current_ts", *FEATURES, "prediction"
    )


def _build_scoring_job(
    spark: SparkSession, data_dir: str, model_name: str, output: str
):
    model = load_segment_model(spark, data_dir, model_name)
    store = KeyedTable(spark, f"{output}/store", ["customer_id"])
    store.upsert(get_latest_pushes(load(spark, data_dir, "feature_pushes")))
    return partial(
        avro_scoring.start_scoring, store=store.path, model=model, output=output
    )


def _read_predictions(spark: SparkSession, output: str) -> DataFrame:
    return DECODERS[PREDICTION_TOPIC](read_table(spark, f"{output}/messages"))
