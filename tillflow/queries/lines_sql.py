"""DuckDB reference SQL defining the expected results of the invoice line queries."""

HAS_MISSING_FIELDS = "(coalesce(description, '') IN ('', 'null') OR coalesce(customer_id, '') IN ('', 'null'))"
TRIMMED_DESCRIPTION = (
    r"regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
)
DASHED_DATE = r"""
    CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END"""
SLASHED_DATE = r"""
    CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
         THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') AT TIME ZONE 'UTC' END"""

CATEGORY_MAPPING = rf"""
    SELECT {TRIMMED_DESCRIPTION} AS lookup_key, entry_no, e.category AS category_text,
           CASE WHEN regexp_full_match(e.category, '[+-]?\d+')
                THEN try_cast(e.category AS INTEGER) END AS category
    FROM category_entries e WHERE description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {TRIMMED_DESCRIPTION} ORDER BY entry_no DESC) = 1"""


def ledger(source: str = "invoice_lines", order: str = "line_id") -> str:
    """Build the CTEs that transform raw lines into ``clean``, ``positions`` and ``ledger``."""
    return rf"""
    mapping AS ({CATEGORY_MAPPING}),
    typed AS (
        SELECT * REPLACE (
            regexp_replace(invoice_no, '^C', '') AS invoice_no,
            CASE WHEN regexp_full_match(quantity, '[+-]?\d+')
                 THEN try_cast(quantity AS INTEGER) END AS quantity,
            CASE WHEN regexp_full_match(unit_price, '[+-]?\d{{1,9}}(\.\d+)?')
                 THEN try_cast(unit_price AS DECIMAL(18, 4)) END AS unit_price,
            coalesce({DASHED_DATE}, {SLASHED_DATE}) AS invoice_date)
        FROM {source} WHERE NOT {HAS_MISSING_FIELDS}),
    clean AS (
        SELECT * FROM typed
        WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND invoice_date IS NOT NULL),
    positions AS (
        SELECT line_id, arrived_at, customer_id, stock_code,
               first_value(c.invoice_no) OVER item AS invoice_no,
               first_value(c.description) OVER item AS description,
               first_value(c.invoice_date) OVER item AS invoice_date,
               first_value(c.unit_price) OVER item AS unit_price,
               (sum(greatest(quantity::BIGINT, 0)) OVER item)::BIGINT AS bought,
               (sum(greatest(-quantity::BIGINT, 0)) OVER item)::BIGINT AS canceled
        FROM clean c WINDOW item AS (PARTITION BY customer_id, stock_code ORDER BY {order})),
    ledger AS (
        SELECT p.*, bought > canceled AS is_open, {TRIMMED_DESCRIPTION} AS lookup_key, m.entry_no, m.category
        FROM positions p LEFT JOIN mapping m ON m.lookup_key = {TRIMMED_DESCRIPTION})"""


CLEAN_LINES = f"WITH {ledger()} SELECT * EXCLUDE (shard) FROM clean"

ITEM_POSITIONS = f"""
    WITH {ledger()} SELECT * EXCLUDE (arrived_at), bought > canceled AS is_open FROM positions"""

OPEN_POSITIONS = f"""
    WITH {ledger()}
    SELECT min(line_id) OVER item AS first_line_id, customer_id, stock_code, description,
           unit_price, bought, canceled, line_id AS last_line_id
    FROM positions WINDOW item AS (PARTITION BY customer_id, stock_code)
    QUALIFY line_id = max(line_id) OVER item AND bought > canceled"""

RUNNING_SPEND = f"""
    WITH {ledger()},
    amounts AS (SELECT *, unit_price::DECIMAL(38, 4) * quantity AS spent FROM clean)
    SELECT line_id, customer_id, spent::DOUBLE AS amount, count(*) OVER w AS line_count,
           (min(spent) OVER w)::DOUBLE AS min_amount,
           greatest(max(spent) OVER w, 0)::DOUBLE AS max_amount,
           (sum(spent) OVER w)::DOUBLE AS sum_amount, sum_amount / line_count AS mean_amount
    FROM amounts WINDOW w AS (PARTITION BY customer_id ORDER BY line_id)"""

LINE_OUTCOMES = f"""
    WITH {ledger()},
    outcomes AS (
        SELECT (r.arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
               CASE WHEN t.line_id IS NULL THEN 'missing'
                    WHEN t.quantity IS NULL THEN 'bad_quantity'
                    WHEN t.unit_price IS NULL THEN 'bad_price'
                    WHEN t.invoice_date IS NULL THEN 'bad_date'
                    WHEN NOT l.is_open THEN 'closed'
                    WHEN l.category IS NULL THEN 'uncategorized' ELSE 'emitted' END AS outcome
        FROM invoice_lines r LEFT JOIN typed t ON t.line_id = r.line_id
                             LEFT JOIN ledger l ON l.line_id = r.line_id)
    SELECT arrival_date, outcome, count(*) AS lines,
           count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share
    FROM outcomes GROUP BY arrival_date, outcome"""

UNCATEGORIZED_DESCRIPTIONS = f"""
    WITH {ledger()}
    SELECT lookup_key, if(entry_no IS NULL, 'absent', 'not_integer') AS reason, count(*) AS lines,
           count(DISTINCT customer_id) AS customers, min(line_id) AS first_line_id
    FROM ledger WHERE is_open AND category IS NULL GROUP BY ALL"""

LOOKUP_MISMATCHES = f"""
    WITH mapping AS ({CATEGORY_MAPPING})
    SELECT description, coalesce(s.category, 0) AS serving_category,
           t.category AS training_category, count(*) AS lines,
           count(DISTINCT customer_id) AS customers, sum(unit_price * quantity)::BIGINT AS amount
    FROM live_lines LEFT JOIN mapping s ON s.lookup_key = description
                    LEFT JOIN mapping t ON t.lookup_key = {TRIMMED_DESCRIPTION}
    WHERE quantity > 0 AND NOT {HAS_MISSING_FIELDS} AND t.category IS DISTINCT FROM coalesce(s.category, 0)
    GROUP BY ALL"""

PRODUCT_CANCELLATIONS = f"""
    WITH {ledger()},
    pairs AS (
        SELECT stock_code, max(bought) AS b, max(canceled) AS c FROM positions
        WHERE stock_code NOT IN ('', 'null') GROUP BY customer_id, stock_code)
    SELECT stock_code, sum(b)::BIGINT AS bought, sum(c)::BIGINT AS canceled,
           count(*) FILTER (b > c) AS open_positions, count(*) FILTER (b = c) AS closed_positions,
           count(*) FILTER (b < c) AS overcanceled_positions,
           sum(c) / nullif(sum(b), 0) AS cancel_rate
    FROM pairs GROUP BY stock_code"""
