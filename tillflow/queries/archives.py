"""Queries that archive streams and read them back."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.queries.inputs import load_feed
from tillflow.schemas import FEATURE_PUSHES, RAW_LINE_BODY, STORED_FEATURES
from tillflow.session import new_scratch_path
from tillflow.sources import archive
from tillflow.streaming import archive as streams
from tillflow.streaming.replay import replay

RANGE_START = datetime(2024, 1, 1, 22, 30, tzinfo=timezone.utc)
RANGE_END = datetime(2024, 1, 2, tzinfo=timezone.utc)

_PUSH_COLUMNS = (
    "push_id",
    "shard",
    "pushed_at",
    "customer_id",
    "invoice_date",
    *STORED_FEATURES,
)


def archive_by_shard(
    spark: SparkSession, data_dir: str, rows_per_file: int = archive.SMALL_FILE_ROWS
) -> DataFrame:
    """Archive the feature stream by shard and return each row with its file path."""
    output = new_scratch_path(spark, "shard-archive")
    start_job = partial(
        streams.start_shard_archive, output=output, rows_per_file=rows_per_file
    )
    replay(start_job, load_feed(spark, data_dir, "feature_pushes"))
    archived_df = streams.read_archive(spark, output, FEATURE_PUSHES)
    return archived_df.selectExpr(*_PUSH_COLUMNS, "_metadata.file_path AS archive_file")


def archive_by_time(
    spark: SparkSession,
    data_dir: str,
    buckets: archive.TimeBuckets = streams.INVOICE_BUCKETS,
) -> DataFrame:
    """Archive the feature stream in time buckets by invoice date and read it back."""
    return _archive_by_time(spark, data_dir, buckets).select(
        *_PUSH_COLUMNS, "bucket_start"
    )


def archive_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Archive the feature stream and read back an invoice date range using partition pruning."""
    buckets = streams.INVOICE_BUCKETS
    filtered_df = buckets.between(
        _archive_by_time(spark, data_dir, buckets), start, end
    )
    return filtered_df.select(*_PUSH_COLUMNS, "bucket_start")


def archive_with_typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw lines by shard, with invoice dates parsed as timestamps, and read them back."""
    output = new_scratch_path(spark, "line-archive")
    start_job = partial(streams.start_line_archive, output=output)
    replay(start_job, load_feed(spark, data_dir, "invoice_lines"))
    archived_df = streams.read_archive(spark, output, streams.DATED_LINES)
    return archived_df.select("line_id", "shard", *RAW_LINE_BODY.names)


def _archive_by_time(
    spark: SparkSession, data_dir: str, buckets: archive.TimeBuckets
) -> DataFrame:
    output = new_scratch_path(spark, "time-archive")
    start_job = partial(streams.start_time_archive, output=output, buckets=buckets)
    replay(start_job, load_feed(spark, data_dir, "feature_pushes"))
    return streams.read_archive(spark, output, streams.TIMED_PUSHES)
