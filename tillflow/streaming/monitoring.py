"""Streaming jobs that monitor the scoring services."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import MINUTE, millis
from tillflow.operators.event_time import (
    GRACE_PERIOD,
    TOPIC_SHARD_KEYS,
    flag_late,
    max_event_time_per_shard,
)
from tillflow.operators.latency import aggregate_latency, merge_latency_totals
from tillflow.plans.monitoring import PREDICTION_TOPIC, TOPIC_WINDOW
from tillflow.schemas import LIVE_LINES, SCORING_LOG, SCORING_TIMES, require_schema
from tillflow.session import cached, run_concurrently
from tillflow.sources.files import Folder
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import Table
from tillflow.streaming.runner import start_foreach_batch

DEFAULT_GRACE_PERIOD = timedelta(minutes=5)


class LatencyMonitor:
    """Tracks latency per topic and window in ``<output>/windows``, including open windows.

    A record is dropped if and only if its grace period has expired, regardless of micro-batch
    boundaries. The only state this requires is the maximum event time per shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        size: timedelta = MINUTE,
        grace: timedelta = GRACE_PERIOD,
    ):
        self._spark = spark
        self._size = size
        self._grace = grace
        self._windows = KeyedTable(spark, f"{output}/windows", TOPIC_WINDOW)
        self._clocks = KeyedTable(
            spark, f"{output}/state/clocks", TOPIC_SHARD_KEYS, newest_by=["event_ms"]
        )

    def advance(self, records: DataFrame, batch_label: str) -> None:
        """Merge a batch of records into the window totals. Idempotent per ``batch_label``."""
        flagged_df = flag_late(
            records, self._size, self._grace, self._clocks.before(batch_label)
        )
        with cached(flagged_df) as cached_df:
            totals = aggregate_latency(cached_df.filter("NOT is_late"), *TOPIC_WINDOW)
            if (
                previous_totals := self._windows.before(batch_label, matching=totals)
            ) is not None:
                affected_windows = previous_totals.join(
                    totals, list(TOPIC_WINDOW), "left_semi"
                )
                totals = merge_latency_totals(
                    totals.unionByName(affected_windows), *TOPIC_WINDOW
                )
            run_concurrently(
                self._spark,
                lambda: self._windows.upsert(totals, batch_label),
                lambda: self._clocks.upsert(
                    max_event_time_per_shard(cached_df), batch_label
                ),
            )


class LateLineMonitor:
    """Records late-arriving lines in ``<output>/late_lines``.

    A line is late if it is at least ``allowed_lateness`` behind the job's maximum event time.
    """

    def __init__(self, spark: SparkSession, output: str, allowed_lateness: timedelta):
        self._allowance_ms = millis(allowed_lateness)
        self._lines = Table(spark, f"{output}/late_lines")
        self._clock = KeyedTable(
            spark, f"{output}/state/clock", ["job"], ["current_ts"]
        )

    def horizon(self, batch_label: str) -> int:
        """The epoch milliseconds up to which a line of this step is late."""
        state_df = self._clock.before(batch_label)
        max_event_ms = None if state_df is None else state_df.first().current_ts
        return -(2**62) if max_event_ms is None else max_event_ms - self._allowance_ms

    def advance(self, lines: DataFrame, events: DataFrame, batch_label: str) -> None:
        """Record the late ``lines`` and advance event time to the maximum in ``events``."""
        late_lines = lines.filter(F.col("current_ts") <= self.horizon(batch_label))
        self._lines.append(
            late_lines.select("event_id", "customer_id", "current_ts"), batch_label
        )
        self._clock.upsert(
            events.selectExpr("0 AS job", "max(current_ts) AS current_ts"), batch_label
        )


def start_latency_monitor(
    records: DataFrame,
    root: str,
    job_name: str,
    topics: Sequence[str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a ``LatencyMonitor`` in ``<root>/<job_name>`` for ``topics`` (all topics by default)."""
    output = f"{root}/{job_name}"
    stream = require_schema(records, SCORING_TIMES).select(*SCORING_TIMES.names)
    if topics is not None:
        stream = stream.filter(F.col("topic").isin(*topics))
    monitor = LatencyMonitor(records.sparkSession, output)
    return start_foreach_batch(stream, monitor.advance, output, interval, name=job_name)


def start_latency_windows(
    records: DataFrame,
    output: str,
    interval: str | None = None,
    size: timedelta = MINUTE,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Aggregate latency per window across all topics into ``<output>/windows``, using a watermark.

    This avoids a sort. The watermark only advances between batches, so records within the grace
    period are always counted, but later ones may be counted too.
    """
    windows_table = KeyedTable(
        records.sparkSession, f"{output}/windows", ["window_start"]
    )
    watermarked_df = (
        require_schema(records, SCORING_TIMES)
        .filter("prediction_ts IS NOT NULL AND current_ts > 0")
        .withColumn("event_time", F.timestamp_millis("current_ts"))
        .withWatermark("event_time", _format_interval(grace))
    )
    windows = aggregate_latency(
        watermarked_df, F.window("event_time", _format_interval(size))
    ).selectExpr("window.start AS window_start", "* EXCEPT (window)")
    return start_foreach_batch(
        windows, windows_table.upsert, output, interval, stateful=True
    )


def start_unscored_alerts(
    live: DataFrame,
    records: DataFrame,
    output: str,
    interval: str | None = None,
    patience: timedelta = DEFAULT_GRACE_PERIOD,
    disorder: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Append an alert for each live line with no prediction within the ``patience`` timeout.

    Lines and predictions share one watermark, so alerts still fire when scoring stops producing
    output, which would stall a stream-stream join. ``disorder`` is the maximum lag allowed between
    the two inputs. Once the watermark passes a deadline, the alert is raised and the line's state
    is evicted. A line that arrives after that may no longer match its prediction, and is recorded
    in ``<output>/late_lines``.
    """
    spark = live.sparkSession
    lines = require_schema(live, LIVE_LINES).selectExpr(
        "event_id",
        "customer_id",
        "timestamp_millis(current_ts) AS time",
        "true AS is_line",
    )
    predictions = (
        require_schema(records, SCORING_LOG)
        .filter(f"topic = '{PREDICTION_TOPIC}' AND event_id IS NOT NULL")
        .selectExpr("event_id", "arrived_at AS time", "false AS is_line")
    )
    Folder(spark, f"{output}/clock").create()
    heartbeats = spark.readStream.schema("time timestamp").parquet(f"{output}/clock")
    events = lines.unionByName(predictions, allowMissingColumns=True)
    combined_df = events.unionByName(heartbeats, allowMissingColumns=True)

    # The watermark starts at the Unix epoch and would silently drop lines with earlier timestamps.
    clamped_df = combined_df.withColumn(
        "clock", F.greatest("time", F.timestamp_millis(F.lit(0)))
    )

    # A line's session window stays open while its events are within the timeout of each other, so
    # it contains a prediction at or after the line's time if and only if one met the deadline.
    sessions = clamped_df.withWatermark("clock", _format_interval(disorder)).groupBy(
        "event_id", F.session_window("clock", _format_interval(patience))
    )
    deadline = F.timestamp_millis(F.unix_millis("sent") + millis(patience))
    alerts = (
        sessions.agg(
            F.expr("max(customer_id) AS customer_id"),
            F.expr("max(if(is_line, time, NULL)) AS sent"),
            F.expr("max(if(is_line, NULL, time)) AS answered"),
        )
        .filter("sent IS NOT NULL AND (answered IS NULL OR answered < sent)")
        .select("event_id", "customer_id", deadline.alias("deadline"))
    )
    alerts_table = Table(spark, f"{output}/alerts").create(alerts.schema)
    late_monitor = LateLineMonitor(spark, output, patience + disorder)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_alerts = batch_df.filter("deadline IS NOT NULL").select(*alerts.columns)
        run_concurrently(
            spark,
            lambda: alerts_table.append(new_alerts, batch_label),
            lambda: late_monitor.advance(
                batch_df.filter("is_line"), batch_df, batch_label
            ),
        )

    input_events = combined_df.selectExpr(
        "event_id", "customer_id", "is_line", "unix_millis(time) current_ts"
    )
    alerts_and_events = alerts.unionByName(input_events, allowMissingColumns=True)
    return start_foreach_batch(
        alerts_and_events,
        process_batch,
        output,
        interval,
        stateful=True,
        final_rows=True,
    )


def advance_watermark(spark: SparkSession, output: str, until_ms: int) -> None:
    """Write a heartbeat that advances the alert job's watermark so it finalizes pending lines."""
    heartbeat = spark.sql("SELECT timestamp_millis(?) AS time", [until_ms])
    heartbeat.write.parquet(f"{output}/clock", mode="append")


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts that ``start_unscored_alerts`` has raised so far."""
    return Table(spark, f"{output}/alerts").read()


def _format_interval(duration: timedelta) -> str:
    return f"{millis(duration)} milliseconds"
