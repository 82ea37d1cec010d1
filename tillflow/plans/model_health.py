"""Feature drift and clustering quality reports for customer segmentation models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import (
    aggregate,
    quote_column_names,
    with_sql_columns,
)
from tillflow.functions.model_io import all_finite
from tillflow.functions.times import HOUR, window_start
from tillflow.models.segments import SegmentModel
from tillflow.operators.running import (
    RunningAggregate,
    get_latest_records,
    add_running_aggregates,
)
from tillflow.operators.scoring import PUSH_ORDER
from tillflow.operators.skew import PartitionLayout, plan_layout
from tillflow.schemas import FEATURES, MODEL_INPUTS
from tillflow.session import stored

# Sentinel period for the baseline, chosen to sort before every hourly period.
_BASELINE_PERIOD = -(2**62)


def compute_feature_drift(pushes_df: DataFrame, baseline_end: datetime) -> DataFrame:
    """Compute each feature's hourly drift as the exact Kolmogorov-Smirnov distance from a baseline.

    Pushes before ``baseline_end`` form the baseline, and the rest are grouped by hour. Only each
    customer's latest record per period is used. The largest CDF difference occurs at or just below
    one of the hour's own values, so one sorted pass per feature covers all hours without
    replicating the baseline.
    """
    hour_start_ms = F.unix_millis(window_start(F.unix_millis("pushed_at"), HOUR))
    with_period_df = pushes_df.withColumn(
        "period",
        F.when(F.col("pushed_at") < baseline_end, _BASELINE_PERIOD).otherwise(
            hour_start_ms
        ),
    )
    latest_df = get_latest_records(
        with_period_df, ["period", "customer_id"], PUSH_ORDER
    )
    values_df = latest_df.unpivot("period", list(FEATURES), "feature", "value")
    values_df = values_df.filter(all_finite("value"))
    value_counts_df = stored(
        aggregate(values_df, ["feature", "period", "value"], "count(*) AS n"), "drift"
    )
    agg_exprs = ["sum(n) AS customers", "sum(value * n) / sum(n) AS mean"]
    period_stats_df = stored(
        aggregate(value_counts_df, ["feature", "period"], *agg_exprs), "drift"
    )
    baseline_stats_df = period_stats_df.filter(
        F.col("period") == _BASELINE_PERIOD
    ).selectExpr("feature", "customers AS baseline_customers", "mean AS baseline_mean")

    def add_cumulative_counts(df: DataFrame, layout: PartitionLayout) -> DataFrame:
        baseline_aggs = {
            "base_through": RunningAggregate(
                "sum", f"if(period = {_BASELINE_PERIOD}, n, 0L)"
            ),
            "base_last": RunningAggregate(
                "last", f"if(period = {_BASELINE_PERIOD}, struct(value, n), NULL)"
            ),
        }
        period_aggs = {"through": RunningAggregate("sum", "n")}
        cumulative_df = add_running_aggregates(
            add_running_aggregates(df, baseline_aggs, layout),
            period_aggs,
            layout,
            ["feature", "period"],
        )
        return with_sql_columns(
            cumulative_df, {"base_here": "if(base_last.value = value, base_last.n, 0L)"}
        )

    cumulative_df = plan_layout(
        value_counts_df, ["feature"], ["value", "period"]
    ).apart(value_counts_df, add_cumulative_counts)
    hourly_df = cumulative_df.filter(F.col("period") != _BASELINE_PERIOD).join(
        period_stats_df, ["feature", "period"]
    )
    cdf_diff_at_sql = "abs(through / customers - base_through / baseline_customers)"
    cdf_diff_below_sql = "abs((through - n) / customers - (base_through - base_here) / baseline_customers)"
    return aggregate(
        hourly_df.join(baseline_stats_df, "feature", "left"),
        [F.timestamp_millis("period").alias("hour_start"), "feature"],
        "max(customers) AS customers",
        "max(mean) AS hour_mean",
        "nvl(max(baseline_customers), 0) AS baseline_customers",
        "max(baseline_mean) AS baseline_mean",
        f"max(greatest({cdf_diff_at_sql}, {cdf_diff_below_sql})) AS drift",
    )


def compute_silhouette_scores(
    points_df: DataFrame, models: Mapping[str, SegmentModel]
) -> DataFrame:
    """Compute squared Euclidean silhouette scores for each model, per non-empty segment and overall.

    A point's mean squared distance to a segment equals its squared distance to the segment's
    centroid plus the segment's variance, which avoids pairwise comparisons.
    """
    assignments = F.array().cast("array<struct<model_name: string, segment: int>>")
    for index, (name, model) in enumerate(models.items()):
        points_df = model.assign(points_df, f"segment_{index}")
        assignment = F.struct(
            F.lit(name).alias("model_name"), F.col(f"segment_{index}").alias("segment")
        )
        assignments = F.concat(assignments, F.array(assignment))
    members_df = stored(
        points_df.select(F.inline(assignments), *MODEL_INPUTS), "segment-members"
    )
    segment_stats_df = aggregate(
        members_df,
        ["model_name", "segment"],
        "count(*) AS n",
        " + ".join(f"var_pop({name})" for name in MODEL_INPUTS) + " AS variance",
        *[f"avg({name}) AS {name}" for name in MODEL_INPUTS],
    )
    segments_sql = f"collect_list(struct(segment, n, variance, {quote_column_names(MODEL_INPUTS)})) AS segments"
    distance_sql = " + ".join(
        ["s.variance", *[f"pow({name} - s.{name}, 2)" for name in MODEL_INPUTS]]
    )
    intra_distance_sql = f"try_divide(({distance_sql}) * s.n, s.n - 1)"
    # Safe to broadcast: there is at most one entry per model centroid.
    distances_df = with_sql_columns(
        members_df.join(
            F.broadcast(aggregate(segment_stats_df, ["model_name"], segments_sql)),
            "model_name",
        ),
        {
            "a": f"array_min(transform(segments, s -> if(s.segment = segment, {intra_distance_sql}, NULL)))",
            "b": f"array_min(transform(segments, s -> if(s.segment = segment, NULL, {distance_sql})))",
        },
    )
    segment_scores_df = aggregate(
        distances_df,
        ["model_name", "segment"],
        "count(*) AS customers",
        "avg(nanvl(nvl(try_divide(b - a, greatest(a, b)), 0D), 0D)) AS segment_silhouette",
    )
    model_window_sql = "OVER (PARTITION BY model_name)"
    model_score_sql = f"sum(segment_silhouette * customers) {model_window_sql} / sum(customers) {model_window_sql}"
    return with_sql_columns(segment_scores_df, {"model_silhouette": model_score_sql})
