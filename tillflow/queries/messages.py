"""Queries that encode, decode and transfer messages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import lower_hex
from tillflow.plans import messaging
from tillflow.queries.inputs import categories, load_feed, load
from tillflow.queries.scoring import predict_segments
from tillflow.schemas import (
    AMOUNT_FEATURES,
    AMOUNT_RECORD,
    FEATURE_PUSHES,
    FEATURE_RECORD,
    LIVE_LINE_BODY,
)
from tillflow.session import new_scratch_path
from tillflow.sources import avro, json_messages, protobuf
from tillflow.sources.database import DatabaseTable, embedded_database
from tillflow.sources.messages import (
    FEATURE_AVRO_SCHEMA_ID,
    extract_sender_headers,
    to_keyed_records,
)
from tillflow.sources.tables import Table, read_table
from tillflow.sources.topics import Topic
from tillflow.streaming import avro_features, topics
from tillflow.streaming.archive import read_archived_messages, start_topic_landing
from tillflow.streaming.replay import replay
from tillflow.streaming.runner import await_all

KAFKA_SERVERS_SETTING = "spark.tillflow.kafka.servers"
JDBC_URL_SETTING = "spark.tillflow.jdbc.url"


def keyed_json_records(
    spark: SparkSession, data_dir: str, key_field: str | None = "customer_id"
) -> DataFrame:
    """Encode live invoice lines as keyed JSON messages with sender headers."""
    live_lines = load(spark, data_dir, "live_lines")
    value = json_messages.encode(LIVE_LINE_BODY)
    messages = _materialize_messages(
        to_keyed_records(live_lines, value, "event_id", key_field)
    )
    return messages.select(
        "event_id", "record_key", "record_value", *extract_sender_headers()
    )


def decode_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode typed live invoice lines from the JSON topic, with a status for invalid messages."""
    return _load_decoded_topic(spark, data_dir, "live_json")


def decode_avro_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw invoice lines from the framed Avro topic, with a status for corrupt messages."""
    return _load_decoded_topic(spark, data_dir, "raw_avro")


def decode_protobuf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw invoice lines from the framed Protobuf topic, with a status for corrupt messages."""
    return _load_decoded_topic(spark, data_dir, "raw_protobuf")


def encode_avro_features(
    spark: SparkSession, data_dir: str, schema_id: int = FEATURE_AVRO_SCHEMA_ID
) -> DataFrame:
    """Encode each feature push as plain and schema-framed Avro, returned as hex strings."""
    encoded_pushes = _load_distinct_pushes(spark, data_dir).select(
        "push_id", avro.encode(FEATURE_RECORD).alias("plain")
    )
    messages = _materialize_messages(
        encoded_pushes.withColumn("framed", avro.framed(F.col("plain"), schema_id))
    )
    return messages.select(
        "push_id",
        lower_hex("plain").alias("plain_hex"),
        lower_hex("framed").alias("framed_hex"),
    )


def encode_protobuf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature push as a Protobuf message, returned as a hex string."""
    value = protobuf.encode(AMOUNT_RECORD).alias("value")
    return _materialize_messages(
        _load_distinct_pushes(spark, data_dir).select("push_id", value)
    ).select(
        "push_id",
        lower_hex("value").alias("message_hex"),
        F.length("value").alias("message_bytes"),
    )


def encode_avro_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each scored live line as framed Avro for the prediction topic, returned as a hex string."""
    messages = _materialize_messages(
        messaging.encode_prediction_messages(predict_segments(spark, data_dir))
    )
    return messages.select("event_id", lower_hex("payload").alias("framed_hex"))


def avro_serving_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Avro-to-Avro serving feature stream and return its decoded output."""
    return _run_avro_feature_stream(spark, data_dir, avro_features.start_serving, None)


def avro_training_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Avro-to-Avro training feature stream and return its decoded output."""
    return _run_avro_feature_stream(
        spark, data_dir, avro_features.start_training, FEATURE_AVRO_SCHEMA_ID
    )


def topic_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume every message exactly once and summarize the ingested data by topic and shard."""
    output = new_scratch_path(spark, "landing")
    replay(
        partial(start_topic_landing, output=output),
        load_feed(spark, data_dir, "topic_records"),
    )
    return messaging.summarize_shards(read_archived_messages(spark, output))


def source_resume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit message headers to detect records lost or resent by producer tasks."""
    return messaging.audit_senders(load(spark, data_dir, "topic_records"))


def broker_publish_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature pushes received when the publisher and subscriber both restart mid-stream.

    The topic is backed by Kafka if ``spark.tillflow.kafka.servers`` is set, or by a directory otherwise.
    """
    output = new_scratch_path(spark, "broker")
    servers = spark.conf.get(KAFKA_SERVERS_SETTING, None)
    topic_name = output.rsplit("/", 1)[-1]
    topic = (
        Topic.on_kafka(servers, topic_name)
        if servers
        else Topic.in_folder(f"{output}/topic")
    )

    def job(pushes: DataFrame):
        await_all(topics.start_push_publisher(pushes, topic, f"{output}/publisher"))
        return topics.start_push_subscriber(spark, topic, f"{output}/subscriber")

    replay(job, load_feed(spark, data_dir, "feature_pushes"))
    return read_table(spark, f"{output}/subscriber/pushes")


def database_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct feature pushes to a database table and read them back.

    Uses the database at ``spark.tillflow.jdbc.url`` if set, or an embedded database otherwise.
    """
    scratch_dir = new_scratch_path(spark, "pushes")
    url = spark.conf.get(JDBC_URL_SETTING, None) or embedded_database(
        spark, scratch_dir
    )
    table = DatabaseTable(
        url, scratch_dir.rsplit("/", 1)[-1].replace("-", "_"), key="push_id"
    )
    table.add_missing(
        load(spark, data_dir, "feature_pushes").select(*FEATURE_PUSHES.names)
    )
    return table.read(spark)


def _run_avro_feature_stream(
    spark: SparkSession, data_dir: str, start: Callable, schema_id: int | None
) -> DataFrame:
    output = new_scratch_path(spark, "avro-features")
    category_mapping = categories(spark, data_dir)
    job = partial(start, categories=category_mapping, output=output)
    replay(job, load_feed(spark, data_dir, "topic_records"))
    messages = read_table(spark, f"{output}/messages")
    return avro.decode(messages, FEATURE_RECORD, schema_id).selectExpr(
        "message_id",
        "customer_id",
        "invoice_date",
        "line_count",
        *AMOUNT_FEATURES,
        "bigint(quantity_canceled) AS quantity_canceled",
        "churn",
    )


def _load_decoded_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    records = load(spark, data_dir, "topic_records")
    output = new_scratch_path(spark, topic)
    return messaging.decode_topic(
        records, topic, messaging.DECODERS[topic], output
    ).result.read()


def _load_distinct_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feature_pushes").distinct()


def _materialize_messages(messages: DataFrame) -> DataFrame:
    spark = messages.sparkSession
    return Table(spark, new_scratch_path(spark, "messages")).replace(messages).read()
