"""Jobs for decoding, encoding and auditing messages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import repartition_small_input
from tillflow.plans.monitoring import PREDICTION_TOPIC
from tillflow.plans.outputs import JobOutputs
from tillflow.schemas import (
    FEATURE_RECORD,
    LIVE_LINE_BODY,
    PREDICTION_RECORD,
    RAW_LINE_BODY,
    TOPIC_RECORDS,
    require_schema,
)
from tillflow.session import cached
from tillflow.sources import avro, json_messages, messages, protobuf

Decoder = Callable[[DataFrame], DataFrame]

TRAINING_TOPIC = "training_features"
SERVING_TOPIC = "serving_features"

DECODERS: dict[str, Decoder] = {
    "raw_avro": partial(
        avro.decode, schema=RAW_LINE_BODY, schema_id=messages.RAW_AVRO_SCHEMA_ID
    ),
    "raw_protobuf": partial(
        protobuf.decode, schema=RAW_LINE_BODY, schema_id=messages.RAW_PROTOBUF_SCHEMA_ID
    ),
    "live_avro": partial(
        avro.decode, schema=LIVE_LINE_BODY, schema_id=messages.LIVE_AVRO_SCHEMA_ID
    ),
    "live_json": partial(json_messages.decode, schema=LIVE_LINE_BODY),
    TRAINING_TOPIC: partial(
        avro.decode, schema=FEATURE_RECORD, schema_id=messages.FEATURE_AVRO_SCHEMA_ID
    ),
    SERVING_TOPIC: partial(avro.decode, schema=FEATURE_RECORD),
    PREDICTION_TOPIC: partial(
        avro.decode,
        schema=PREDICTION_RECORD,
        schema_id=messages.PREDICTION_AVRO_SCHEMA_ID,
    ),
}


def decode_topic(
    records_df: DataFrame, topic: str, decoder: Decoder, output: str
) -> JobOutputs:
    """Deduplicate and decode a topic's messages into ``<output>/decoded``.

    Corrupt messages stay in that table, flagged by their status, and are also quarantined with
    their raw payload.
    """
    payloads_df = messages.get_distinct_payloads(
        require_schema(records_df, TOPIC_RECORDS), topic
    )
    with cached(decoder(repartition_small_input(payloads_df))) as decoded_df:
        outputs = JobOutputs(records_df.sparkSession, output, "decoded")
        return outputs.replace(decoded_df.drop("payload"), messages.damaged(decoded_df))


def encode_prediction_payload() -> Column:
    """Encode a prediction row as framed Avro. The row must not contain nulls."""
    return avro.encode(PREDICTION_RECORD, messages.PREDICTION_AVRO_SCHEMA_ID).alias(
        "payload"
    )


def encode_prediction_messages(predictions_df: DataFrame) -> DataFrame:
    """Encode prediction rows as framed Avro.

    The Avro schema has no nullable fields, so null strings are replaced with ``"null"``.
    """
    return predictions_df.fillna("null").select("event_id", encode_prediction_payload())


def audit_senders(records_df: DataFrame) -> DataFrame:
    """Count skipped iterations and resends per producer task.

    Duplicate delivery of the same message does not count as a resend.
    """
    headers_df = (
        records_df.select("message_id", *messages.extract_sender_headers())
        .dropna()
        .distinct()
    )
    task_stats_df = headers_df.groupBy("task_id").agg(
        F.expr("count(*) AS messages"),
        F.expr("count(DISTINCT task_generation) AS generations"),
        F.expr("min(current_iteration) AS first_iteration"),
        F.expr("max(current_iteration) AS last_iteration"),
        F.expr("count(DISTINCT current_iteration) AS iterations"),
    )
    return task_stats_df.selectExpr(
        "* EXCEPT (iterations)",
        "last_iteration - first_iteration + 1 - iterations AS skipped",
        "messages - iterations AS resent",
    )


def summarize_shards(records_df: DataFrame) -> DataFrame:
    """Summarize message counts, ID range and payload size per topic and shard."""
    return records_df.groupBy("topic", "shard").agg(
        F.expr("count(*) AS messages"),
        F.expr("min(message_id) AS first_id"),
        F.expr("max(message_id) AS last_id"),
        F.expr("count(record_key) AS keyed"),
        F.expr("count_if(payload IS NULL) AS null_payloads"),
        F.expr("sum(coalesce(length(payload), 0)) AS payload_bytes"),
    )
