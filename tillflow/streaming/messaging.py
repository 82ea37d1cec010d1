"""Shared helpers for jobs that consume or produce encoded messages.

These jobs read and write DataFrames of topic records, so one job's ``Outbox`` can be the next job's
input, with or without a broker in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.plans.messaging import Decoder
from tillflow.schemas import TOPIC_RECORDS, require_schema
from tillflow.session import run_concurrently
from tillflow.sources.messages import damaged
from tillflow.sources.tables import Table
from tillflow.sources.topics import Topic
from tillflow.streaming.runner import (
    BatchHandler,
    deduplicate_stream,
    start_foreach_batch,
)


class Outbox:
    """Stores a job's unkeyed output messages in ``<output>/messages``.

    If ``broker_topic`` is given, messages are also published there with at-least-once delivery: a
    batch is resent if the job stops just after publishing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str,
        broker_topic: Topic | None = None,
    ):
        self._topic, self._broker = topic, broker_topic
        self._table = Table(spark, f"{output}/messages").create(TOPIC_RECORDS)

    def send(self, df: DataFrame, payload: Column, batch_label: str) -> None:
        """Write one message per row, reusing the source message's ``message_id`` and ``shard``."""
        records = df.select(
            "message_id",
            F.lit(self._topic).alias("topic"),
            "shard",
            F.current_timestamp().alias("arrived_at"),
            payload.alias("payload"),
        )
        self._table.append(records.to(TOPIC_RECORDS), batch_label)
        if self._broker is not None:
            self._broker.publish(
                self._table.written_by(batch_label).selectExpr("payload AS value")
            )


def read_outbox_stream(spark: SparkSession, output: str) -> DataFrame:
    """Read the outbox in a job's ``output`` directory as a stream."""
    return Table(spark, f"{output}/messages").read_stream()


def decode_unique_messages(
    records: DataFrame, topic: str, decoder: Decoder
) -> DataFrame:
    """Deduplicate the messages in ``topic`` and add their ``status`` and decoded fields."""
    topic_records = require_schema(records, TOPIC_RECORDS).filter(
        F.col("topic") == topic
    )
    messages = topic_records.select("message_id", "shard", "arrived_at", "payload")
    return decoder(deduplicate_stream(messages, "message_id"))


def start_consumer(
    records: DataFrame,
    topic: str,
    decoder: Decoder,
    batch_handler: BatchHandler,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Consume ``topic`` and pass its valid messages to ``batch_handler``.

    Invalid messages go to the dead-letter table ``<output>/damaged``.
    """
    spark = records.sparkSession
    dead_letter_table = Table(spark, f"{output}/damaged")

    def route_messages(decoded_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: dead_letter_table.append(damaged(decoded_df), batch_label),
            lambda: batch_handler(
                decoded_df.filter("status = 'ok'").drop("status", "payload"),
                batch_label,
            ),
        )

    return start_foreach_batch(
        decode_unique_messages(records, topic, decoder),
        route_messages,
        output,
        interval,
        stateful=True,
    )
