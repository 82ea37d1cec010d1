"""DuckDB reference SQL defining the expected results of the feature queries."""

from tillflow.queries.lines_sql import CATEGORY_MAPPING, HAS_MISSING_FIELDS, ledger
from tillflow.schemas import CATEGORIES, FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURES_OR_ZERO = ", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)

_QUARTER = "date_trunc('quarter', {} AT TIME ZONE 'UTC')::DATE"
_CUTOFF = "TIMESTAMPTZ '2023-10-01 00:00:00+00'"
_CATEGORY_MEANS = ", ".join(
    f"""coalesce((sum(amount) FILTER (category = {c}) OVER w)::DOUBLE
                 / count(*) FILTER (category = {c}) OVER w, 0) AS categ_{c}"""
    for c in CATEGORIES
)


def _build_running_features_sql(id_col: str, order: str) -> str:
    return f"""
    SELECT {id_col}, customer_id, invoice_date, feature_ts, count(*) OVER w AS line_count,
           (min(amount) OVER w)::DOUBLE AS min_amount,
           greatest(max(amount) OVER w, 0)::DOUBLE AS max_amount,
           (sum(amount) OVER w)::DOUBLE / line_count AS mean_amount,
           (sum(amount) OVER w)::DOUBLE AS sum_amount, {_CATEGORY_MEANS},
           (sum(change) OVER w)::BIGINT AS quantity_canceled,
           (md5('0:' || {id_col}) >= '8')::INTEGER AS churn
    FROM (SELECT *, canceled - lag(canceled, 1, 0) OVER article AS change FROM entries
          WINDOW article AS (PARTITION BY customer_id, description ORDER BY {order}))
    WINDOW w AS (PARTITION BY customer_id ORDER BY {order})"""


def training_history(source: str = "invoice_lines", order: str = "line_id") -> str:
    """Build SQL for the training history, processing the raw lines in ``source`` by ``order``."""
    return f"""
    WITH {ledger(source, order)},
    entries AS (
        SELECT *, arrived_at AS feature_ts, unit_price::DECIMAL(38, 4) * bought AS amount
        FROM ledger WHERE is_open AND category IS NOT NULL)
    {_build_running_features_sql("line_id", order)}"""


def _serving_history(positions_sql: str) -> str:
    return f"""
    WITH entries AS (
        SELECT event_id, customer_id, description, canceled, coalesce(category, 0) AS category,
               unit_price::HUGEINT * bought AS amount, to_timestamp(invoice_date) AS invoice_date,
               make_timestamp(current_ts * 1000) AT TIME ZONE 'UTC' AS feature_ts
        FROM ({positions_sql}) LEFT JOIN ({CATEGORY_MAPPING}) ON lookup_key = description
        WHERE bought > canceled)
    {_build_running_features_sql("event_id", "event_id")}"""


def serving_history(source: str = "live_lines") -> str:
    """Build SQL for the serving history of the live lines in ``source``."""
    return _serving_history(
        f"SELECT *, quantity * 2 AS bought, 0 AS canceled FROM {source} WHERE NOT {HAS_MISSING_FIELDS}"
    )


def build_latest_rows_sql(history_sql: str, order: str) -> str:
    """Build SQL that selects the latest row per customer from a feature history."""
    return f"""
    SELECT customer_id, * EXCLUDE (customer_id) FROM ({history_sql})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {order} DESC) = 1"""


TRAINING_HISTORY = training_history()
SERVING_HISTORY = serving_history()
CURRENT_FEATURES = build_latest_rows_sql(TRAINING_HISTORY, "line_id")

_INVOICE_POSITIONS = f"""
    SELECT event_id, customer_id, description, current_ts,
           first_value(l.unit_price) OVER item AS unit_price,
           first_value(l.invoice_date) OVER item AS invoice_date,
           sum(greatest(quantity, 0)) OVER item AS bought,
           sum(greatest(-quantity, 0)) OVER item AS canceled
    FROM live_lines l WHERE NOT {HAS_MISSING_FIELDS}
    WINDOW item AS (PARTITION BY customer_id, invoice_no, description ORDER BY event_id)"""

ACCUMULATED_HISTORY = f"""
    SELECT * EXCLUDE (feature_ts, churn) FROM ({_serving_history(_INVOICE_POSITIONS)})"""

HISTORY_AFTER_CUTOFF = f"""
    SELECT * EXCLUDE (churn) FROM ({training_history(order=f"arrived_at >= {_CUTOFF}, line_id")})
    WHERE feature_ts >= {_CUTOFF}"""

FLOW_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{flow}' AS flow, customer_id, {id_col} AS last_id, line_count AS rows_written,
               {FEATURE_LIST} FROM ({build_latest_rows_sql(history_sql, id_col)})"""
    for flow, history_sql, id_col in (
        ("training", TRAINING_HISTORY, "line_id"),
        ("serving", SERVING_HISTORY, "event_id"),
    )
)

QUARTERLY_FEATURES = f"""
    SELECT customer_id, line_id, {_QUARTER.format("feature_ts")} AS last_quarter,
           (count(DISTINCT last_quarter) OVER (PARTITION BY customer_id))::INTEGER
               AS active_quarters, {FEATURE_LIST}
    FROM ({training_history(order=_QUARTER.format("arrived_at") + ", line_id")})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY last_quarter DESC, line_id DESC) = 1"""

MONTH_END_SNAPSHOTS = f"""
    WITH closing AS (
        SELECT *, date_trunc('month', feature_ts AT TIME ZONE 'UTC')::DATE AS active,
               count(*) OVER (PARTITION BY customer_id, active) AS monthly_rows
        FROM ({TRAINING_HISTORY})
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, active ORDER BY feature_ts DESC, line_id DESC) = 1),
    calendar AS (
        SELECT customer_id, unnest(generate_series(
                   min(active), (SELECT max(active) FROM closing), INTERVAL 1 MONTH))::DATE
               AS month_start
        FROM closing GROUP BY customer_id)
    SELECT m.customer_id, month_start, line_id,
           if(active = month_start, monthly_rows, 0) AS new_rows, {FEATURE_LIST}
    FROM calendar m ASOF JOIN closing c
         ON m.customer_id = c.customer_id AND month_start >= active"""

CHURN_TRAINING_SET = f"""
    WITH versions AS (
        SELECT * EXCLUDE (churn) FROM ({TRAINING_HISTORY})
        QUALIFY row_number() OVER (PARTITION BY customer_id, feature_ts ORDER BY line_id DESC) = 1)
    SELECT l.*, line_id, feature_ts, {FEATURES_OR_ZERO}
    FROM (SELECT DISTINCT * FROM churn_labels WHERE churn IN (0, 1)) l
    ASOF LEFT JOIN versions v ON l.customer_id = v.customer_id AND labelled_at >= feature_ts"""

_FEATURE_PAIRS = ", ".join(
    f"{{feature: '{name}', trained: t.{name}::DOUBLE, served: s.{name}::DOUBLE}}"
    for name in FEATURES
)
TRAINING_SERVING_SKEW = f"""
    SELECT feature, count(*) AS customers, avg(trained) AS training_mean,
           avg(served) AS serving_mean, avg(abs(trained - served)) AS mean_abs_gap
    FROM (SELECT unnest([{_FEATURE_PAIRS}], recursive := true) FROM ({CURRENT_FEATURES}) t
          JOIN ({build_latest_rows_sql(SERVING_HISTORY, "event_id")}) s USING (customer_id))
    GROUP BY feature"""

QUARANTINED_LINES = f"""
    WITH {ledger()}
    SELECT line_id, r.customer_id, r.stock_code,
           CASE WHEN t.quantity IS NULL THEN 'bad_quantity'
                WHEN t.unit_price IS NULL THEN 'bad_price' ELSE 'bad_date' END AS reason,
           CASE WHEN t.quantity IS NULL THEN r.quantity
                WHEN t.unit_price IS NULL THEN r.unit_price ELSE r.invoice_date END AS faulty_text
    FROM invoice_lines r JOIN typed t USING (line_id) ANTI JOIN clean USING (line_id)
    UNION ALL
    SELECT line_id, customer_id, stock_code, 'uncategorized', description
    FROM ledger WHERE is_open AND category IS NULL"""
