"""Approximate data profiling with mergeable sketches, for job sizing and outlier detection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.model_io import all_finite
from tillflow.functions.text import is_missing
from tillflow.functions.times import HOUR, MINUTE, utc_date, window_start
from tillflow.operators.cleaning import drop_missing
from tillflow.operators.latency import LATENCY
from tillflow.schemas import FEATURES

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_BITS = 14
# Number of input partitions whose sketches are merged in one task before the final merge.
_MERGE_FAN_IN = 256


def estimate_active_customers(raw_df: DataFrame) -> DataFrame:
    """Estimate daily active customers and cumulative distinct customers and customer-item pairs.

    Cumulative counts merge one HLL sketch per day, so their cost does not grow with the row count.
    """
    daily_sketches = (
        drop_missing(raw_df)
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.expr("count(*) AS lines"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BITS).alias("buyers"),
            F.hll_sketch_agg(F.xxhash64("customer_id", "stock_code"), _HLL_BITS).alias(
                "items"
            ),
        )
    )
    running_window = "OVER (ORDER BY arrival_date ROWS UNBOUNDED PRECEDING)"
    return daily_sketches.selectExpr(
        "arrival_date",
        "lines",
        "hll_sketch_estimate(buyers) AS customers",
        f"hll_sketch_estimate(hll_union_agg(buyers) {running_window}) AS customers_to_date",
        f"hll_sketch_estimate(hll_union_agg(items) {running_window}) AS items_to_date",
    )


def heavy_keys(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values of each string column that occur in at least ``min_share`` of all rows.

    Runs in a single pass. Counts are overestimated by less than 10% of the threshold, so there are
    no false negatives and no value below 90% of the threshold is reported.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(35 / min_share)
    k = math.ceil(2 / min_share)
    values = df.unpivot([], list(fields), "field_name", "key_value")
    partial_sketches = (
        values.withColumn("lane", F.expr(f"spark_partition_id() div {_MERGE_FAN_IN}"))
        .groupBy("field_name", "lane")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"approx_top_k_accumulate(key_value, {num_counters}) AS sketch"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    return (
        partial_sketches.groupBy("field_name")
        .agg(F.expr("sum(lines) AS total_lines"), F.expr(f"{top_k_expr} AS top"))
        .selectExpr(
            "field_name", "inline(top) AS (key_value, estimated_lines)", "total_lines"
        )
        .filter(
            ~is_missing("key_value")
            & F.expr(f"estimated_lines >= {min_share}BD * total_lines")
        )
    )


def compute_feature_quantiles(customers: DataFrame) -> DataFrame:
    """Compute count, zero count, min, max and five quantiles of each feature's finite values."""
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return (
        customers.unpivot([], list(FEATURES), "feature", "value")
        .filter(all_finite("value"))
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(value = 0) AS zeros"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
            *_build_quantile_columns("value", quantiles),
        )
    )


def compute_latency_percentiles(records: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 latency per topic, by minute and by hour."""
    grains = [
        F.struct(
            F.lit(name).alias("grain"),
            window_start("current_ts", size).alias("window_start"),
        )
        for name, size in (("minute", MINUTE), ("hour", HOUR))
    ]
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        records.filter("prediction_ts IS NOT NULL AND current_ts >= 0")
        .select("topic", F.inline(F.array(*grains)), F.expr(f"{LATENCY} AS latency"))
        .groupBy("topic", "grain", "window_start")
        .agg(
            F.expr("count(*) AS records"),
            *_build_quantile_columns("latency", quantiles),
        )
    )


def _build_quantile_columns(
    column: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build named quantile columns from a single sketch, so the estimates are monotonic."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]
