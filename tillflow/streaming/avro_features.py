"""Feature pipelines with Avro input and output, and the consumers of their records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.operators.features import CUSTOMER_KEYS
from tillflow.operators.running import get_latest_records
from tillflow.plans.messaging import DECODERS, SERVING_TOPIC, TRAINING_TOPIC
from tillflow.plans.serving import EVENT_ORDER, ServingFlow, filter_purchases
from tillflow.plans.training import TrainingFlow, build_feature_rows
from tillflow.schemas import FEATURE_RECORD, INT, LONG, RAW_LINE_BODY, TIMESTAMP, record
from tillflow.session import run_concurrently
from tillflow.sources import avro
from tillflow.sources.archive import SMALL_FILE_ROWS, TimeBuckets
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.messages import FEATURE_AVRO_SCHEMA_ID, damaged
from tillflow.sources.tables import Table, TableSource, read_table
from tillflow.sources.topics import Topic
from tillflow.streaming.archive import INVOICE_BUCKETS, start_archive
from tillflow.streaming.features import start_training_flow
from tillflow.streaming.messaging import Outbox, decode_unique_messages, start_consumer
from tillflow.streaming.runner import start_chain, start_foreach_batch

FEATURE_MESSAGE_SCHEMA = StructType(
    [*record(message_id=LONG, shard=INT), *FEATURE_RECORD]
)

_DECODED_LINE_SCHEMA = StructType(
    [*record(message_id=LONG, shard=INT, arrived_at=TIMESTAMP), *RAW_LINE_BODY]
)


def start_training(
    records: DataFrame,
    categories: TableSource,
    output: str,
    interval: str | None = None,
    topic: str = "raw_avro",
    publish_to: Topic | None = None,
) -> list[StreamingQuery]:
    """Transform raw lines from ``topic`` into schema-framed training feature records.

    Records whose cancellation count overflows its 32-bit field are written to ``<output>/unsent``.
    """
    spark = records.sparkSession
    decoder = DECODERS["raw_avro"]
    lines_table = Table(spark, f"{output}/decoding/lines").create(_DECODED_LINE_SCHEMA)
    flow = TrainingFlow(spark, output, order=["message_id"], carried=["shard"])
    outbox = Outbox(spark, output, TRAINING_TOPIC, publish_to)
    unsent_table = Table(spark, f"{output}/unsent")
    is_encodable = avro.is_encodable(FEATURE_RECORD)

    def publish_features(features: DataFrame, batch_label: str) -> None:
        payload = avro.encode(FEATURE_RECORD, FEATURE_AVRO_SCHEMA_ID)
        run_concurrently(
            spark,
            partial(outbox.send, features.filter(is_encodable), payload, batch_label),
            partial(unsent_table.append, features.filter(~is_encodable), batch_label),
        )

    return start_chain(
        interval,
        lambda: start_consumer(
            records, topic, decoder, lines_table.append, f"{output}/decoding", interval
        ),
        lambda: start_training_flow(
            lines_table.read_stream(),
            flow,
            categories,
            publish_features,
            output,
            interval,
        ),
    )


def start_serving(
    records: DataFrame,
    categories: TableSource,
    output: str,
    interval: str | None = None,
    topic: str = "live_avro",
    publish_to: Topic | None = None,
) -> StreamingQuery:
    """Transform live lines from ``topic`` into unframed feature records for the online store."""
    spark = records.sparkSession
    flow = ServingFlow(spark, output)
    outbox = Outbox(spark, output, SERVING_TOPIC, publish_to)

    def publish_features(totals: DataFrame, batch_label: str) -> None:
        features = build_feature_rows(totals, EVENT_ORDER, "shard")
        payload = avro.encode(FEATURE_RECORD)
        outbox.send(
            features.withColumnRenamed("event_id", "message_id"), payload, batch_label
        )

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        purchases = filter_purchases(lines.withColumnRenamed("message_id", "event_id"))
        flow.advance(
            purchases, read_table(spark, categories), batch_label, publish_features
        )

    return start_consumer(
        records, topic, DECODERS["live_avro"], process_batch, output, interval
    )


def start_store_loader(
    records: DataFrame,
    output: str,
    interval: str | None = None,
    topic: str = SERVING_TOPIC,
) -> StreamingQuery:
    """Upsert each customer's latest serving record into ``<output>/store``, initially empty.

    The latest record is the one with the highest ``line_count``, even if its line arrived out of
    order, after messages with higher IDs.
    """
    order_columns = ["line_count", "message_id"]
    store = KeyedTable(
        records.sparkSession, f"{output}/store", CUSTOMER_KEYS, order_columns
    )
    store.create(FEATURE_MESSAGE_SCHEMA)

    def process_batch(features: DataFrame, batch_label: str) -> None:
        store.upsert(
            get_latest_records(
                features.select(*FEATURE_MESSAGE_SCHEMA.names),
                CUSTOMER_KEYS,
                order_columns,
            ),
            batch_label,
        )

    return start_consumer(
        records, topic, DECODERS[SERVING_TOPIC], process_batch, output, interval
    )


def start_archives(
    records: DataFrame,
    output: str,
    interval: str | None = None,
    topic: str = TRAINING_TOPIC,
    rows_per_file: int = SMALL_FILE_ROWS,
    buckets: TimeBuckets = INVOICE_BUCKETS,
) -> list[StreamingQuery]:
    """Archive deduplicated training records to ``<output>/by_shard`` and ``<output>/by_time``.

    Messages that fail to decode go to the dead-letter table ``<output>/damaged``. Each of the three
    queries resumes from its own checkpoint.
    """
    decoded_df = decode_unique_messages(records, topic, DECODERS[TRAINING_TOPIC])
    features = decoded_df.filter("status = 'ok'").select(*FEATURE_MESSAGE_SCHEMA.names)
    dead_letter_table = Table(records.sparkSession, f"{output}/damaged")
    archive = partial(start_archive, interval=interval, rows_per_file=rows_per_file)
    return [
        archive(features, "shard", f"{output}/by_shard"),
        archive(buckets.assign(features), buckets.FOLDER_COLUMN, f"{output}/by_time"),
        start_foreach_batch(
            damaged(decoded_df),
            dead_letter_table.append,
            output,
            interval,
            stateful=True,
        ),
    ]
