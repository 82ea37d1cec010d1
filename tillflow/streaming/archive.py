"""Archive streams as Parquet using Spark's exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.functions.expressions import with_column_no_pushdown
from tillflow.functions.parsing import parse_dashed_timestamp
from tillflow.functions.text import is_missing
from tillflow.schemas import (
    FEATURE_PUSHES,
    LONG,
    RAW_LINES,
    TIMESTAMP,
    TOPIC_RECORDS,
    require_schema,
    with_field_types,
)
from tillflow.sources.archive import LARGE_FILE_ROWS, SMALL_FILE_ROWS, TimeBuckets
from tillflow.streaming.runner import deduplicate_stream, start

INVOICE_BUCKETS = TimeBuckets("invoice_date")

TIMED_PUSHES = with_field_types(
    FEATURE_PUSHES, bucket_start=TIMESTAMP, **{TimeBuckets.FOLDER_COLUMN: LONG}
)
DATED_LINES = with_field_types(RAW_LINES, invoice_date=TIMESTAMP)


def start_archive(
    stream: DataFrame,
    folder_column: str,
    output: str,
    interval: str | None = None,
    rows_per_file: int = LARGE_FILE_ROWS,
) -> StreamingQuery:
    """Append a stream to ``<output>/archive``, partitioned by ``folder_column``."""
    writer = stream.writeStream.format("parquet").partitionBy(folder_column)
    writer = writer.options(path=f"{output}/archive", maxRecordsPerFile=rows_per_file)
    return start(stream.sparkSession, writer, output, interval)


def read_archive(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Read the committed rows of an archive, ignoring files from uncommitted batches."""
    return spark.read.schema(schema).parquet(f"{output}/archive")


def start_shard_archive(
    pushes: DataFrame,
    output: str,
    interval: str | None = None,
    rows_per_file: int = SMALL_FILE_ROWS,
) -> StreamingQuery:
    """Deduplicate and archive feature pushes, partitioned by shard."""
    deduplicated_df = deduplicate_stream(
        require_schema(pushes, FEATURE_PUSHES), "push_id"
    )
    return start_archive(deduplicated_df, "shard", output, interval, rows_per_file)


def start_time_archive(
    pushes: DataFrame,
    output: str,
    interval: str | None = None,
    rows_per_file: int = LARGE_FILE_ROWS,
    buckets: TimeBuckets = INVOICE_BUCKETS,
) -> StreamingQuery:
    """Deduplicate feature pushes and archive each in its event-time bucket, even if late."""
    deduplicated_df = deduplicate_stream(
        require_schema(pushes, FEATURE_PUSHES), "push_id"
    )
    return start_archive(
        buckets.assign(deduplicated_df),
        buckets.FOLDER_COLUMN,
        output,
        interval,
        rows_per_file,
    )


def start_line_archive(
    raw: DataFrame,
    output: str,
    interval: str | None = None,
    rows_per_file: int = LARGE_FILE_ROWS,
) -> list[StreamingQuery]:
    """Archive raw lines partitioned by shard, parsing the invoice date as a timestamp.

    Missing dates become null. Lines with unparseable dates are archived unchanged under
    ``<output>/quarantine``.
    """
    lines_df = with_column_no_pushdown(
        require_schema(raw, RAW_LINES), "_date", parse_dashed_timestamp("invoice_date")
    )
    is_valid = F.col("_date").isNotNull() | is_missing("invoice_date")
    valid_df = (
        lines_df.filter(is_valid)
        .withColumn("invoice_date", F.col("_date"))
        .drop("_date")
    )
    invalid_df = lines_df.filter(~is_valid).drop("_date")
    return [
        start_archive(valid_df, "shard", output, interval, rows_per_file),
        start_archive(
            invalid_df, "shard", f"{output}/quarantine", interval, rows_per_file
        ),
    ]


def start_topic_landing(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate messages and archive them unchanged, partitioned by topic."""
    deduplicated_df = deduplicate_stream(
        require_schema(records, TOPIC_RECORDS), "message_id"
    )
    return start_archive(deduplicated_df, "topic", output, interval)


def read_archived_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read messages for all topics, restoring empty topic names that partitioning made null."""
    return read_archive(spark, output, TOPIC_RECORDS).fillna({"topic": ""})
