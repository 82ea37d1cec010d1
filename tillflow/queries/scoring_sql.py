"""DuckDB reference SQL defining the expected results of the scoring queries."""

from tillflow.queries.features_sql import SERVING_HISTORY, build_latest_rows_sql
from tillflow.schemas import FEATURES, MODEL_INPUTS, STORED_FEATURES

_STORED_OR_ZERO = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in STORED_FEATURES
)
_INPUTS_OR_ZERO = ", ".join(f"coalesce({name}, 0) AS {name}" for name in MODEL_INPUTS)
_INPUT_MEANS = ", ".join(f"avg(s.{name}) AS {name}" for name in MODEL_INPUTS)
_SQUARED_DISTANCE = " + ".join(
    f"(f.{name} - c.{name}) * (f.{name} - c.{name})" for name in MODEL_INPUTS
)


def build_nearest_segment_sql(model: str = "current") -> str:
    """Build a SQL expression for the nearest-centroid segment of the row aliased as ``f``."""
    return f"""
    coalesce((SELECT c.segment FROM segment_centres c
              WHERE model_name = '{model}' AND isfinite({_SQUARED_DISTANCE})
              ORDER BY {_SQUARED_DISTANCE}, c.segment LIMIT 1), 0)"""


ONLINE_STORE = f"""
    SELECT customer_id, push_id, pushed_at, invoice_date, {", ".join(STORED_FEATURES)}
    FROM feature_pushes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pushed_at DESC, push_id DESC) = 1
    """

SERVING_STORE = build_latest_rows_sql(SERVING_HISTORY, "event_id")

_WITH_LATEST_FEATURES = f"""
    SELECT l.* EXCLUDE (shard) REPLACE (to_timestamp(l.invoice_date) AS invoice_date),
           {_STORED_OR_ZERO}
    FROM live_lines l LEFT JOIN ({ONLINE_STORE}) USING (customer_id)"""

UNTIMED_PREDICTIONS = f"""
    SELECT *, {build_nearest_segment_sql()}::DOUBLE AS prediction FROM ({_WITH_LATEST_FEATURES}) f"""

FEATURE_VECTORS = f"""
    SELECT event_id, [{", ".join(MODEL_INPUTS)}] AS feature_vector FROM ({_WITH_LATEST_FEATURES})"""

FEATURES_ASOF = f"""
    SELECT event_id, l.customer_id, current_ts, push_id, pushed_at, {_STORED_OR_ZERO}
    FROM live_lines l ASOF LEFT JOIN (
        SELECT * FROM feature_pushes
        QUALIFY row_number() OVER (PARTITION BY customer_id, pushed_at ORDER BY push_id DESC) = 1) p
    ON l.customer_id = p.customer_id AND current_ts * 1000 >= epoch_us(pushed_at)"""

PREDICTIONS_ASOF = f"""
    SELECT event_id, customer_id, push_id, {build_nearest_segment_sql()}::DOUBLE AS prediction
    FROM ({FEATURES_ASOF}) f"""

REPLAYED_PREDICTIONS = f"""
    SELECT a.*, b.prediction AS latest_prediction, a.prediction <> b.prediction AS differs
    FROM ({PREDICTIONS_ASOF}) a JOIN ({UNTIMED_PREDICTIONS}) b USING (event_id)"""

LIVE_FEATURES_AND_SCORES = f"""
    SELECT *, {build_nearest_segment_sql()}::DOUBLE AS prediction FROM (
        SELECT l.event_id, l.customer_id, h.event_id AS feature_event_id,
               coalesce(line_count, 0) AS line_count, {_INPUTS_OR_ZERO}
        FROM live_lines l ASOF LEFT JOIN ({SERVING_HISTORY}) h
             ON l.customer_id = h.customer_id AND l.event_id >= h.event_id) f"""

FEATURE_STALENESS = f"""
    SELECT to_timestamp(floor(current_ts / 60000) * 60) AS window_start, count(*) AS lines,
           count(*) - count(age) AS without_features, avg(age) AS mean_age_ms,
           max(age) AS max_age_ms
    FROM (SELECT *, current_ts - floor(epoch_us(pushed_at) / 1000)::BIGINT AS age
          FROM ({FEATURES_ASOF}))
    GROUP BY window_start"""

SEGMENT_PROFILES = f"""
    WITH segmented AS (SELECT *, {build_nearest_segment_sql()} AS segment FROM ({ONLINE_STORE}) f)
    SELECT segment, count(customer_id) AS customers,
           customers / (SELECT greatest(count(*), 1) FROM segmented) AS share,
           coalesce(sum(sum_amount), 0) AS total_amount, {_INPUT_MEANS}
    FROM (SELECT DISTINCT segment FROM segment_centres WHERE model_name = 'current')
    LEFT JOIN segmented s USING (segment) GROUP BY segment"""

_PUSH_SEGMENTS = f"""
    SELECT push_id, customer_id, pushed_at, {build_nearest_segment_sql()} AS to_segment
    FROM (SELECT DISTINCT * FROM feature_pushes) f"""

SEGMENT_TRANSITIONS = f"""
    SELECT from_segment, to_segment, count(*) AS transitions,
           count(DISTINCT customer_id) AS customers,
           count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
    FROM (SELECT *, lag(to_segment) OVER w AS from_segment FROM ({_PUSH_SEGMENTS})
          WINDOW w AS (PARTITION BY customer_id ORDER BY pushed_at, push_id))
    WHERE from_segment IS NOT NULL GROUP BY from_segment, to_segment"""

SEGMENT_CHANGES = f"""
    WITH fresh AS (
        SELECT * FROM ({_PUSH_SEGMENTS})
        QUALIFY pushed_at = max(pushed_at) OVER (PARTITION BY customer_id ORDER BY push_id))
    SELECT push_id, customer_id, pushed_at,
           lag(to_segment) OVER (PARTITION BY customer_id ORDER BY push_id) AS from_segment,
           to_segment
    FROM fresh QUALIFY from_segment IS DISTINCT FROM to_segment"""

MODEL_COMPARISON = f"""
    SELECT current_segment, candidate_segment, count(DISTINCT customer_id) AS customers,
           count(event_id) AS lines
    FROM (SELECT customer_id, {build_nearest_segment_sql()} AS current_segment,
                 {build_nearest_segment_sql("candidate")} AS candidate_segment FROM ({ONLINE_STORE}) f)
    LEFT JOIN live_lines USING (customer_id) GROUP BY ALL"""

_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)

FEATURE_DRIFT = f"""
    WITH customers AS (
        SELECT if(pushed_at < TIMESTAMPTZ '2024-01-01 21:00:00+00', NULL,
                  to_timestamp(floor(epoch_us(pushed_at) / 3600000000) * 3600)) AS hour_start,
               {_AS_DOUBLES}
        FROM feature_pushes
        QUALIFY row_number() OVER (
            PARTITION BY hour_start, customer_id ORDER BY pushed_at DESC, push_id DESC) = 1),
    finite AS (
        SELECT * FROM (UNPIVOT customers ON {", ".join(FEATURES)} INTO NAME feature VALUE x)
        WHERE isfinite(x)),
    pooled AS (
        SELECT hour_start, feature, x, true AS own FROM finite WHERE hour_start IS NOT NULL
        UNION ALL
        SELECT h.hour_start, feature, x, false
        FROM (SELECT DISTINCT hour_start, feature FROM finite) h JOIN finite b USING (feature)
        WHERE h.hour_start IS NOT NULL AND b.hour_start IS NULL),
    gaps AS (
        SELECT *, count(*) FILTER (own) OVER below / count(*) FILTER (own) OVER whole
                  - count(*) FILTER (NOT own) OVER below
                    / nullif(count(*) FILTER (NOT own) OVER whole, 0) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY hour_start, feature),
               below AS (PARTITION BY hour_start, feature ORDER BY x))
    SELECT hour_start, feature, count(*) FILTER (own) AS customers,
           avg(x) FILTER (own) AS hour_mean, count(*) FILTER (NOT own) AS baseline_customers,
           avg(x) FILTER (NOT own) AS baseline_mean, max(abs(gap)) AS drift
    FROM gaps GROUP BY hour_start, feature"""

SILHOUETTES = f"""
    WITH members AS MATERIALIZED (
        SELECT f.*, model_name, if(isfinite({_SQUARED_DISTANCE}), segment, 0) AS segment
        FROM ({ONLINE_STORE}) f, segment_centres c
        WHERE {" AND ".join(f"isfinite(f.{name})" for name in MODEL_INPUTS)}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, model_name ORDER BY {_SQUARED_DISTANCE}, c.segment) = 1),
    distances AS (
        SELECT model_name, f.customer_id, f.segment, c.segment AS other,
               avg({_SQUARED_DISTANCE}) FILTER (f.customer_id <> c.customer_id) AS distance
        FROM members f JOIN members c USING (model_name) GROUP BY ALL),
    points AS (
        SELECT model_name, segment, min(distance) FILTER (other = segment) AS a,
               min(distance) FILTER (other <> segment) AS b,
               coalesce(nullif((b - a) / nullif(greatest(a, b), 0), 'nan'), 0) AS silhouette
        FROM distances GROUP BY model_name, segment, customer_id)
    SELECT model_name, segment, count(*) AS customers, avg(silhouette) AS segment_silhouette,
           sum(sum(silhouette)) OVER model / sum(count(*)) OVER model AS model_silhouette
    FROM points GROUP BY model_name, segment WINDOW model AS (PARTITION BY model_name)"""
