"""Publish and consume feature pushes on a topic as unkeyed, framed Avro messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import FEATURE_PUSHES, LONG, require_schema, with_field_types
from tillflow.session import cached, run_concurrently
from tillflow.sources import avro
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.messages import PUSH_AVRO_SCHEMA_ID
from tillflow.sources.tables import Table
from tillflow.sources.topics import Topic
from tillflow.streaming.runner import start, start_foreach_batch

# Serialize timestamps as epoch microseconds, because ``pushed_at`` determines the latest push.
_TIMESTAMP_COLUMNS = ("pushed_at", "invoice_date")
_MESSAGE_SCHEMA = with_field_types(
    FEATURE_PUSHES, **dict.fromkeys(_TIMESTAMP_COLUMNS, LONG)
)


def start_push_publisher(
    pushes_df: DataFrame, topic: Topic, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that publishes feature pushes to the topic."""
    outgoing_df = require_schema(pushes_df, FEATURE_PUSHES).withColumns(
        {n: F.unix_micros(n) for n in _TIMESTAMP_COLUMNS}
    )
    messages_df = outgoing_df.select(
        avro.encode(_MESSAGE_SCHEMA, PUSH_AVRO_SCHEMA_ID).alias("value")
    )
    return start(pushes_df.sparkSession, topic.publisher(messages_df), output, interval)


def start_push_subscriber(
    spark: SparkSession, topic: Topic, output: str, interval: str | None = None
) -> StreamingQuery:
    """Consume the topic from its earliest offset and upsert pushes into ``<output>/pushes``.

    Delivery is at-least-once, so the table is keyed by ``push_id`` to deduplicate redeliveries.
    Messages that fail to decode are appended to ``<output>/quarantine``.
    """
    pushes_table = KeyedTable(spark, f"{output}/pushes", ["push_id"])
    quarantine_table = Table(spark, f"{output}/quarantine")

    def process_batch(messages_df: DataFrame, batch_label: str) -> None:
        with cached(
            avro.decode(messages_df, _MESSAGE_SCHEMA, PUSH_AVRO_SCHEMA_ID)
        ) as decoded_df:
            valid_df = (
                decoded_df.filter("status = 'ok'")
                .select(*_MESSAGE_SCHEMA.names)
                .distinct()
            )
            valid_df = valid_df.withColumns(
                {name: F.timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
            )
            malformed_df = decoded_df.filter("status = 'bad'").select("payload")
            run_concurrently(
                spark,
                lambda: pushes_table.upsert(valid_df, batch_label),
                lambda: quarantine_table.append(malformed_df, batch_label),
            )

    payloads_df = topic.subscribe(spark).selectExpr("value AS payload")
    return start_foreach_batch(payloads_df, process_batch, output, interval)
