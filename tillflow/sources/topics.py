"""Publish and subscribe to message topics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

_MESSAGE_SCHEMA = (
    "key binary, value binary, headers array<struct<key: string, value: binary>>"
)
_PARTITION_BITS = 16


@dataclass(frozen=True)
class Topic:
    """A topic of messages with a binary ``value`` and, optionally, a ``key`` and ``headers``."""

    format: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]

    @classmethod
    def on_kafka(
        cls, bootstrap_servers: str, name: str, options: Mapping[str, str] | None = None
    ) -> Topic:
        """Configure a Kafka topic, read from the earliest offset. Requires ``spark-sql-kafka``."""
        common_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return cls(
            "kafka",
            {"topic": name, **common_options},
            {**read_options, **common_options},
        )

    @classmethod
    def in_folder(cls, path: str) -> Topic:
        """Configure a topic backed by Parquet files, for environments without a broker."""
        return cls("parquet", {"path": path}, {"path": path})

    def publish(self, messages_df: DataFrame) -> None:
        """Append a batch of messages to the topic."""
        _to_kafka_columns(messages_df).write.save(
            format=self.format, mode="append", **self.write_options
        )

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the topic. The caller must start it with a checkpoint."""
        return (
            _to_kafka_columns(messages_df)
            .writeStream.format(self.format)
            .options(**self.write_options)
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        reader = spark.readStream.format(self.format).options(**self.read_options)
        return (
            reader if self.format == "kafka" else reader.schema(_MESSAGE_SCHEMA)
        ).load()


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records. Ids are unique per topic and increase per shard."""
    header_expr = (
        "named_struct('name', h.key, 'number', try_cast(string(h.value) AS bigint))"
    )
    return kafka_df.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS message_id",
        "topic",
        "partition AS shard",
        "timestamp AS arrived_at",
        "string(key) AS record_key",
        "value AS payload",
        f"transform(headers, h -> {header_expr}) AS headers",
    )


def _to_kafka_columns(messages_df: DataFrame) -> DataFrame:
    key = F.col("key") if "key" in messages_df.columns else F.lit(None)
    headers = ["headers"] if "headers" in messages_df.columns else []
    return messages_df.select(
        key.cast("binary").alias("key"), F.col("value").cast("binary"), *headers
    )
