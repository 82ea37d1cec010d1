"""Windowed scoring latency metrics and time-range queries."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import iso_instant

LATENCY = "prediction_ts - current_ts"

# Out-of-range bounds, such as the minimum or maximum long, are clamped to fit in a timestamp.
_MAX_EPOCH_MS = 9 * 10**15


def aggregate_latency(records_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute latency count, sum and mean per key, including negative values and ignoring nulls."""
    totals_df = (
        records_df.filter("prediction_ts IS NOT NULL AND current_ts IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr("count(*) AS records"), F.expr(f"sum({LATENCY}) AS latency_sum"))
    )
    return _with_mean(totals_df)


def merge_latency_totals(partials_df: DataFrame, *keys: str) -> DataFrame:
    """Merge partial ``aggregate_latency`` results by key."""
    totals_df = partials_df.groupBy(*keys).agg(
        F.expr("sum(records) AS records"), F.expr("sum(latency_sum) AS latency_sum")
    )
    return _with_mean(totals_df)


def filter_windows_by_range(
    windows_df: DataFrame, start_ms: int | str, end_ms: int | str
) -> DataFrame:
    """The windows that start in a range of epoch milliseconds, both ends included."""
    start = _to_clamped_timestamp("start", start_ms)
    end = _to_clamped_timestamp("end", end_ms)
    return windows_df.filter(F.col("window_start").between(start, end))


def format_windows(windows_df: DataFrame) -> DataFrame:
    """Rank each topic's windows, oldest first, and serialize each to a JSON ``body``."""
    body_sql = (
        "named_struct('timestamp', window_text, 'count', records, 'sum', latency_sum, "
    )
    body_sql += "'avgTime', latency_mean)"
    return windows_df.select(
        "topic",
        "window_start",
        F.row_number()
        .over(Window.partitionBy("topic").orderBy("window_start"))
        .alias("window_rank"),
        iso_instant("window_start").alias("window_text"),
        "records",
        "latency_sum",
        "latency_mean",
    ).withColumn("body", F.to_json(F.expr(body_sql)))


def _with_mean(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("latency_mean", F.expr("latency_sum / records"))


def _to_clamped_timestamp(bound_name: str, value: int | str) -> Column:
    if not re.fullmatch(r"[+-]?[0-9]+", str(value)):
        raise ValueError(
            f"the {bound_name} of the range must be epoch milliseconds, not {value!r}"
        )
    return F.timestamp_millis(
        F.lit(max(-_MAX_EPOCH_MS, min(int(value), _MAX_EPOCH_MS)))
    )
