"""DuckDB reference SQL defining the expected results of the monitoring queries."""

_FLAGGED_RECORDS = """
    WITH stated AS (
        SELECT *, floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms,
               coalesce(current_ts, arrived_ms) AS stated_ms,
               CASE WHEN stated_ms >= 0 THEN if(current_ts IS NULL, 'record', 'payload')
                    WHEN row_number() OVER (PARTITION BY topic, shard ORDER BY record_id) = 1
                    THEN 'clock' ELSE 'shard' END AS time_source
        FROM scoring_log),
    own AS (
        SELECT *, CASE time_source WHEN 'clock' THEN arrived_ms WHEN 'shard' THEN NULL
                       ELSE stated_ms END AS own_ms FROM stated),
    timed AS (
        SELECT *, coalesce(own_ms, max(own_ms) OVER (PARTITION BY topic, shard ORDER BY record_id))
                  AS event_ms FROM own)
    SELECT *, max(event_ms) OVER (PARTITION BY topic ORDER BY record_id) AS stream_ms,
           to_timestamp(floor(event_ms / 60000) * 60) AS window_start,
           epoch_ms(window_start) + 360000 <= stream_ms AS is_late
    FROM timed"""

_LATENCY_AGGREGATES = """count(*) AS records, sum(prediction_ts - current_ts)::BIGINT AS latency_sum,
             latency_sum / records AS latency_mean"""

LATE_FLAGS = f"""
    SELECT record_id, topic, event_ms, time_source, stream_ms, window_start, is_late
    FROM ({_FLAGGED_RECORDS})"""

MONITOR_WINDOWS = f"""
    SELECT topic, window_start, {_LATENCY_AGGREGATES} FROM ({_FLAGGED_RECORDS})
    WHERE NOT is_late AND prediction_ts - current_ts IS NOT NULL GROUP BY topic, window_start"""

WINDOWS_IN_RANGE = f"""
    SELECT topic, window_start,
           (row_number() OVER (PARTITION BY topic ORDER BY window_start))::INTEGER AS window_rank,
           strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS window_text,
           records, latency_sum, latency_mean
    FROM ({MONITOR_WINDOWS}) WHERE epoch_ms(window_start) BETWEEN 1704146400000 AND 1704160800000"""

LATENCY_BY_MINUTE = f"""
    SELECT to_timestamp(floor(current_ts / 60000) * 60) AS window_start, {_LATENCY_AGGREGATES}
    FROM scoring_log WHERE prediction_ts - current_ts IS NOT NULL GROUP BY window_start"""

LATE_DATA_LOSS = f"""
    SELECT topic, grace_minutes, count(*) AS records, count(*) FILTER (lost) AS dropped,
           dropped / records AS dropped_share,
           count(DISTINCT window_start) FILTER (lost) AS windows_hit
    FROM (SELECT *, epoch_ms(window_start) + (1 + grace_minutes) * 60000 <= stream_ms AS lost
          FROM (SELECT *, unnest([0, 1, 5, 15, 30]) AS grace_minutes FROM ({_FLAGGED_RECORDS})))
    GROUP BY topic, grace_minutes"""

DECODED_REPLIES = """
    WITH listed AS (
        SELECT record_id, json_extract(if(json_valid(reply), reply, '{}'),
                                       '$.predictions[0][*]')[1:11] AS items
        FROM scoring_log),
    checked AS (
        SELECT record_id, list_transform(items, lambda v: try_cast(v AS DOUBLE)) AS numbers,
               len(list_filter(items, lambda v: json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
                   = 11 AS usable
        FROM listed),
    found AS (SELECT *, list_filter(range(11), lambda i: numbers[i + 1] = 1) AS hits FROM checked)
    SELECT record_id, usable, if(usable, len(hits), NULL)::INTEGER AS ones,
           if(usable, coalesce(hits[-1], 0), NULL)::DOUBLE AS prediction
    FROM found"""

MODEL_PREDICTION_SUMMARY = f"""
    SELECT model AS model_name, segment, count(*) AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY model) AS share, count(latency) AS timed,
           avg(latency) AS latency_mean, max(latency) AS latency_max
    FROM (SELECT coalesce(model_name, '') AS model, coalesce(prediction, -1)::INTEGER AS segment,
                 if(current_ts >= 0, prediction_ts - current_ts, NULL) AS latency
          FROM scoring_log JOIN ({DECODED_REPLIES}) USING (record_id))
    GROUP BY model, segment"""

RECONCILIATION = """
    SELECT coalesce(l.event_id, s.event_id) AS event_id,
           CASE WHEN l.event_id IS NULL THEN 'unknown' WHEN n IS NULL THEN 'unscored'
                ELSE 'repeated' END AS status,
           coalesce(n, 0) AS records, first_record_id, last_record_id
    FROM live_lines l FULL JOIN (
        SELECT event_id, count(*) AS n, min(record_id) AS first_record_id,
               max(record_id) AS last_record_id
        FROM scoring_log WHERE topic = 'predictions' AND event_id IS NOT NULL GROUP BY event_id) s
    ON l.event_id = s.event_id WHERE l.event_id IS NULL OR n IS DISTINCT FROM 1"""

UNSCORED_LINES = """
    SELECT event_id, customer_id,
           make_timestamp((current_ts + 300000) * 1000) AT TIME ZONE 'UTC' AS deadline
    FROM live_lines l WHERE NOT EXISTS (
        SELECT 1 FROM scoring_log s WHERE topic = 'predictions' AND s.event_id = l.event_id
        AND epoch_us(arrived_at) BETWEEN l.current_ts * 1000 AND (l.current_ts + 300000) * 1000)"""
