import math
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.samples import push
from tests.support import at, collect_dicts, make_df, run_sql, read_parquet_rows
from tillflow.plans import profiles
from tillflow.queries import lines, monitoring, scoring
from tillflow.queries.scoring_sql import ONLINE_STORE
from tillflow.schemas import FEATURE_PUSHES, FEATURES


def assert_quantiles(row, values):
    for name in row.keys() & {"p01", "p25", "p50", "p75", "p95", "p99"}:
        probability = int(name[1:]) / 100
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (
            probability + 0.005
        ) * len(values)
        assert sum(value <= row[name] for value in values) >= (
            probability - 0.005
        ) * len(values)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, medium_data):
    latencies_by_window = defaultdict(list)
    for record in read_parquet_rows(medium_data, "scoring_log"):
        sent_ms = record["current_ts"]
        scored_ms = record["prediction_ts"]
        if None not in (sent_ms, scored_ms) and sent_ms >= 0:
            for grain, window_ms in (("minute", 60_000), ("hour", 3_600_000)):
                latencies_by_window[
                    record["topic"], grain, at(sent_ms // window_ms * window_ms)
                ].append(scored_ms - sent_ms)
    rows = collect_dicts(monitoring.latency_percentiles(spark, medium_data))
    assert len(rows) == len(latencies_by_window)
    for row in rows:
        values = latencies_by_window[row["topic"], row["grain"], row["window_start"]]
        assert row["records"] == len(values)
        assert_quantiles(row, values)


def test_feature_quantiles_match_online_store(spark, medium_data):
    online_store = run_sql(ONLINE_STORE, medium_data).to_pydict()
    rows = collect_dicts(scoring.feature_quantiles(spark, medium_data))
    assert {row["feature"] for row in rows} == set(FEATURES)
    for row in rows:
        values = online_store[row["feature"]]
        expected_stats = [len(values), values.count(0), min(values), max(values)]
        assert [
            row["customers"],
            row["zeros"],
            row["lowest"],
            row["highest"],
        ] == expected_stats
        assert_quantiles(row, values)


def test_feature_quantiles_skip_features_without_finite_values(spark):
    pushes_df = make_df(
        spark, FEATURE_PUSHES, [push(1, categ_0=math.nan), push(2, categ_0=math.inf)]
    )
    profiled_features = {
        row.feature for row in profiles.compute_feature_quantiles(pushes_df).collect()
    }
    assert profiled_features == set(FEATURES) - {"categ_0"}


def test_active_customer_estimates_are_within_five_percent(spark, medium_data):
    items_by_date = defaultdict(list)
    items_to_date = set()
    for line in filter(
        brute_force.is_complete, read_parquet_rows(medium_data, "invoice_lines")
    ):
        items_by_date[line["arrived_at"].date()].append(
            (line["customer_id"], line["stock_code"])
        )
    rows = collect_dicts(
        lines.active_customers_approx(spark, medium_data), "arrival_date"
    )
    assert [row["arrival_date"] for row in rows] == sorted(items_by_date)
    for row in rows:
        items = items_by_date[row["arrival_date"]]
        items_to_date.update(items)
        assert row["lines"] == len(items)
        assert [
            row["customers"],
            row["customers_to_date"],
            row["items_to_date"],
        ] == pytest.approx(
            [len(dict(items)), len(dict(items_to_date)), len(items_to_date)],
            rel=0.05,
            abs=3,
        )


def test_heavy_key_estimates_are_within_error_bounds(spark, medium_data):
    raw_lines = read_parquet_rows(medium_data, "invoice_lines")
    values = [
        (name, line[name])
        for line in raw_lines
        for name in ("customer_id", "stock_code")
    ]
    exact_counts = Counter(pair for pair in values if pair[1] not in (None, "", "null"))
    estimates = {
        row[:2]: row[2:]
        for row in lines.heavy_keys_approx(spark, medium_data).collect()
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.005 * len(raw_lines)
    }
    for key, (estimate, total) in estimates.items():
        assert total == len(raw_lines) and exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 251 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(0, 400_000, numPartitions=5).selectExpr(f"{key_expr} AS key")
    [heavy_key] = profiles.heavy_keys(df, ["key"]).collect()
    assert heavy_key.key_value == "heavy" and 2000 <= heavy_key.estimated_lines <= 2200
