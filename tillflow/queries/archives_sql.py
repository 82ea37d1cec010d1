"""DuckDB reference queries for the expected archive contents."""

from tillflow.queries.lines_sql import DASHED_DATE
from tillflow.schemas import STORED_FEATURES

ARCHIVED_PUSHES = f"""
    SELECT DISTINCT push_id, shard, pushed_at, customer_id, invoice_date,
           {", ".join(STORED_FEATURES)}
    FROM feature_pushes"""

BUCKETED_PUSHES = f"""
    SELECT *, to_timestamp(floor(epoch(invoice_date) / 10) * 10) AS bucket_start
    FROM ({ARCHIVED_PUSHES})"""

PUSHES_IN_RANGE = f"""
    SELECT * FROM ({BUCKETED_PUSHES})
    WHERE invoice_date >= TIMESTAMPTZ '2024-01-01 22:30:00+00'
      AND invoice_date < TIMESTAMPTZ '2024-01-02 00:00:00+00'
    """

DATED_LINES = f"""
    SELECT * EXCLUDE (arrived_at, parsed) REPLACE (parsed AS invoice_date)
    FROM (SELECT *, {DASHED_DATE} AS parsed FROM invoice_lines)
    WHERE parsed IS NOT NULL OR coalesce(invoice_date, '') IN ('', 'null')"""
