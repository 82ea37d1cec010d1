"""DuckDB reference SQL defining the expected results of the message queries."""

DISTINCT_PUSHES = "SELECT DISTINCT * FROM feature_pushes"

SHARD_INVENTORY = """
    SELECT topic, shard, count(*) AS messages, min(message_id) AS first_id,
           max(message_id) AS last_id, count(record_key) AS keyed,
           count(*) - count(payload) AS null_payloads,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM (SELECT DISTINCT * FROM topic_records) GROUP BY topic, shard"""

SENDER_AUDIT = """
    WITH sent AS (
        SELECT DISTINCT message_id,
               list_filter(headers, lambda h: h.name = 'task.id')[-1].number AS task_id,
               list_filter(headers, lambda h: h.name = 'task.generation')[-1].number AS generation,
               list_filter(headers, lambda h: h.name = 'current.iteration')[-1].number AS iteration
        FROM topic_records)
    SELECT task_id, count(*) AS messages, count(DISTINCT generation) AS generations,
           min(iteration) AS first_iteration, max(iteration) AS last_iteration,
           max(iteration) - min(iteration) + 1 - count(DISTINCT iteration) AS skipped,
           count(*) - count(DISTINCT iteration) AS resent
    FROM sent WHERE task_id + generation + iteration IS NOT NULL GROUP BY task_id"""
