"""Helpers for running checkpointed streaming queries that restart without duplicating output."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.session import cached, is_local_mode, short_lived_scratch

BatchHandler = Callable[[DataFrame, str], object]
StartedQueries = StreamingQuery | Sequence[StreamingQuery]

# Keep state on disk because it grows with the data, and merge session windows before the shuffle.
# These defaults apply unless overridden in the Spark session.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Starting a query modifies session config and PySpark's callback setup, both shared across threads.
_QUERY_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that checkpoints to ``<output>/checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, so use few partitions on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: BatchHandler,
    output: str,
    interval: str | None = None,
    *,
    stateful: bool = False,
    final_rows: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and a batch label that is stable across retries.

    A ``stateful`` stream emits its updated rows or, with ``final_rows``, the rows finalized by its
    watermark. They are materialized exactly once, whatever the handler does, because computing
    them is what updates Spark's state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_label = f"{query_id[:8]}-{batch_id}"
        with short_lived_scratch(batch_df.sparkSession):
            if not stateful:
                batch_handler(batch_df, batch_label)
                return
            # The projection drops a sort order that Spark 4.1 cannot propagate to the cache.
            with cached(batch_df.withColumn("_batch", F.lit(batch_id))) as cached_df:
                batch_handler(cached_df.drop("_batch"), batch_label)

    with _QUERY_START_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.outputMode("update" if stateful and not final_rows else "append")
    return start(
        stream.sparkSession,
        writer.queryName(name) if name else writer,
        output,
        interval,
    )


def await_all(queries: StartedQueries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = _as_query_list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def start_chain(
    interval: str | None, *jobs: Callable[[], StartedQueries]
) -> list[StreamingQuery]:
    """Start a sequence of jobs, each of which reads the output of upstream jobs.

    With an ``interval`` they run concurrently. Otherwise each finishes before the next starts.
    """
    queries: list[StreamingQuery] = []
    for job in jobs:
        if interval is None:
            await_all(queries)
        queries += _as_query_list(job())
    return queries


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` with no watermark, dropping redeliveries however late they arrive."""
    return stream.dropDuplicates([key])


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with no rows or columns that produces a micro-batch on every trigger."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().filter("value < 0").select()


def _as_query_list(queries: StartedQueries) -> list[StreamingQuery]:
    return [queries] if isinstance(queries, StreamingQuery) else list(queries)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
