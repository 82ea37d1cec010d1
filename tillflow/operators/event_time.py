"""Event-time assignment and late-data detection for scoring records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate, with_sql_columns
from tillflow.functions.times import MINUTE, millis, window_start
from tillflow.operators.running import RunningAggregate, add_running_aggregates
from tillflow.operators.skew import SLICE_COLUMN, PartitionLayout, plan_layout

GRACE_PERIOD = timedelta(minutes=5)
TOPIC_SHARD_KEYS = ("topic", "shard")

_RAW_EVENT_MS_SQL = "coalesce(current_ts, unix_millis(arrived_at))"
_VALID_EVENT_MS_SQL = f"if({_RAW_EVENT_MS_SQL} < 0, NULL, {_RAW_EVENT_MS_SQL})"
_INITIAL_EVENT_MS_SQL = f"nvl({_VALID_EVENT_MS_SQL}, unix_millis(arrived_at))"


def with_event_time(
    records_df: DataFrame, clocks: DataFrame | None = None
) -> DataFrame:
    """Add ``event_ms``, its ``time_source``, and ``stream_ms``, the topic's maximum time so far.

    The event time is ``current_ts``, falling back to the arrival time. A negative time is replaced
    by the shard's maximum event time so far, or by the arrival time for the shard's first record.
    ``clocks`` is the output of ``max_event_time_per_shard`` and summarizes all earlier records.
    """
    layout = plan_layout(records_df, ["topic"], ["record_id"])
    shard_state_df = topic_state_df = None
    if clocks is not None:
        shard_state_df = clocks.selectExpr(
            *TOPIC_SHARD_KEYS,
            "1L AS _seen",
            "event_ms AS _opening",
            "event_ms AS _highest",
        )
        topic_state_df = clocks.groupBy("topic").agg(
            F.max("event_ms").alias("stream_ms")
        )

    # A replaced time never increases the shard's maximum, except on the shard's first record.
    shard_aggs = {
        "_seen": RunningAggregate("sum", "1L"),
        "_opening": RunningAggregate("first", _INITIAL_EVENT_MS_SQL),
        "_highest": RunningAggregate("max", _VALID_EVENT_MS_SQL),
    }
    events_df = with_sql_columns(
        add_running_aggregates(
            records_df, shard_aggs, layout, TOPIC_SHARD_KEYS, shard_state_df
        ),
        {
            "event_ms": f"if({_RAW_EVENT_MS_SQL} < 0, greatest(_opening, _highest), {_RAW_EVENT_MS_SQL})",
            "time_source": f"""CASE WHEN {_RAW_EVENT_MS_SQL} < 0 THEN if(_seen = 1, 'clock', 'shard')
                                    WHEN current_ts IS NULL THEN 'record' ELSE 'payload' END""",
        },
    ).drop(*shard_aggs)
    topic_aggs = {"stream_ms": RunningAggregate("max", "event_ms")}
    slice_max_df = (
        _max_event_time_per_slice(records_df, layout, clocks)
        if layout.is_split
        else None
    )
    return add_running_aggregates(
        events_df, topic_aggs, layout, start=topic_state_df, summary=slice_max_df
    ).drop(SLICE_COLUMN)


def max_event_time_per_shard(events_df: DataFrame) -> DataFrame:
    """Return the maximum ``event_ms`` for each topic and shard."""
    return events_df.groupBy(*TOPIC_SHARD_KEYS).agg(F.max("event_ms").alias("event_ms"))


def lateness_ms(window_size: timedelta = MINUTE) -> Column:
    """Return the milliseconds from the end of a record's window to the stream time on arrival."""
    return F.expr(f"stream_ms - unix_millis(window_start) - {millis(window_size)}L")


def flag_late(
    records_df: DataFrame,
    window_size: timedelta = MINUTE,
    grace_period: timedelta = GRACE_PERIOD,
    clocks: DataFrame | None = None,
) -> DataFrame:
    """Add event times, ``window_start`` and ``is_late``.

    Lateness is evaluated per record. Unlike a watermark, it does not depend on batch boundaries.
    """
    windowed_df = with_event_time(records_df, clocks).withColumn(
        "window_start", window_start("event_ms", window_size)
    )
    return windowed_df.withColumn(
        "is_late", lateness_ms(window_size) >= millis(grace_period)
    )


def _max_event_time_per_slice(
    records_df: DataFrame, layout: PartitionLayout, clocks: DataFrame | None
) -> DataFrame:
    """Compute each shard's contribution to stream time per slice, without sorting the records."""
    slices_df = aggregate(
        layout.with_slices(records_df),
        [*TOPIC_SHARD_KEYS, SLICE_COLUMN],
        f"min_by({_INITIAL_EVENT_MS_SQL}, record_id) AS opening",
        f"max({_VALID_EVENT_MS_SQL}) AS highest",
    )
    if clocks is not None:
        shard_state_df = clocks.selectExpr(
            *TOPIC_SHARD_KEYS, f"-1 AS {SLICE_COLUMN}", "event_ms AS opening"
        )
        slices_df = slices_df.unionByName(shard_state_df, allowMissingColumns=True)
    initial_time_sql = (
        f"first(opening) OVER (PARTITION BY topic, shard ORDER BY {SLICE_COLUMN})"
    )
    return slices_df.selectExpr(
        "topic", SLICE_COLUMN, f"greatest({initial_time_sql}, highest) AS event_ms"
    )
