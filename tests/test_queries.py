"""Compare the built-in queries with DuckDB or brute-force results on the sample tables."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    read_parquet_rows,
)
from tillflow.queries import (
    archives,
    archives_sql,
    features,
    features_sql,
    lines,
    lines_sql,
    messages,
    messages_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    search,
    search_sql,
)
from tillflow.schemas import (
    AMOUNT_RECORD,
    EXTERNAL_NAMES,
    FEATURE_RECORD,
    LIVE_LINE_BODY,
    PREDICTION_RECORD,
    RAW_LINE_BODY,
    STRING,
)
from tillflow.sources import avro

REFERENCE_SQL = {
    archives.archive_with_typed_dates: archives_sql.DATED_LINES,
    archives.archive_by_time: archives_sql.BUCKETED_PUSHES,
    archives.archive_time_range: archives_sql.PUSHES_IN_RANGE,
    features.training_features_stream: features_sql.TRAINING_HISTORY,
    features.training_features: features_sql.TRAINING_HISTORY,
    features.quarantined_lines: features_sql.QUARANTINED_LINES,
    features.serving_features_stream: features_sql.SERVING_HISTORY,
    features.serving_features: features_sql.SERVING_HISTORY,
    features.feature_job: features_sql.FLOW_SUMMARIES,
    features.serving_features_accumulated: features_sql.ACCUMULATED_HISTORY,
    features.latest_customer_features: features_sql.CURRENT_FEATURES,
    features.incremental_feature_merge: features_sql.QUARTERLY_FEATURES,
    features.month_end_feature_snapshots: features_sql.MONTH_END_SNAPSHOTS,
    features.churn_training_set: features_sql.CHURN_TRAINING_SET,
    features.training_serving_skew: features_sql.TRAINING_SERVING_SKEW,
    features.warm_start_features_stream: features_sql.HISTORY_AFTER_CUTOFF,
    lines.load_categories: lines_sql.CATEGORY_MAPPING,
    lines.clean_invoice_lines: lines_sql.CLEAN_LINES,
    lines.item_positions: lines_sql.ITEM_POSITIONS,
    lines.line_outcome_report: lines_sql.LINE_OUTCOMES,
    lines.uncategorized_descriptions: lines_sql.UNCATEGORIZED_DESCRIPTIONS,
    lines.category_lookup_mismatch: lines_sql.LOOKUP_MISMATCHES,
    lines.running_true_spend: lines_sql.RUNNING_SPEND,
    lines.product_cancellations: lines_sql.PRODUCT_CANCELLATIONS,
    lines.open_positions_stream: lines_sql.OPEN_POSITIONS,
    messages.topic_replay_stream: messages_sql.SHARD_INVENTORY,
    messages.broker_publish_subscribe: messages_sql.DISTINCT_PUSHES,
    messages.database_table_copy: messages_sql.DISTINCT_PUSHES,
    messages.source_resume_audit: messages_sql.SENDER_AUDIT,
    monitoring.latency_monitor_stream: monitoring_sql.MONITOR_WINDOWS,
    monitoring.decode_model_replies: monitoring_sql.DECODED_REPLIES,
    monitoring.flag_late_records: monitoring_sql.LATE_FLAGS,
    monitoring.latency_by_minute: monitoring_sql.LATENCY_BY_MINUTE,
    monitoring.scoring_reconciliation: monitoring_sql.RECONCILIATION,
    monitoring.late_loss_by_grace: monitoring_sql.LATE_DATA_LOSS,
    monitoring.latency_by_model_segment: monitoring_sql.MODEL_PREDICTION_SUMMARY,
    monitoring.unscored_lines_stream: monitoring_sql.UNSCORED_LINES,
    scoring.online_feature_store_stream: scoring_sql.ONLINE_STORE,
    scoring.serving_store_stream: scoring_sql.SERVING_STORE,
    scoring.features_asof: scoring_sql.FEATURES_ASOF,
    scoring.replay_predictions_asof: scoring_sql.REPLAYED_PREDICTIONS,
    scoring.segment_profiles: scoring_sql.SEGMENT_PROFILES,
    scoring.segment_transitions: scoring_sql.SEGMENT_TRANSITIONS,
    scoring.compare_models: scoring_sql.MODEL_COMPARISON,
    scoring.feature_staleness: scoring_sql.FEATURE_STALENESS,
    scoring.live_features_and_scores_stream: scoring_sql.LIVE_FEATURES_AND_SCORES,
    scoring.fresh_feature_scoring_stream: scoring_sql.PREDICTIONS_ASOF,
    scoring.segment_changes_stream: scoring_sql.SEGMENT_CHANGES,
    scoring.feature_drift: scoring_sql.FEATURE_DRIFT,
    scoring.segment_separation: scoring_sql.SILHOUETTES,
    search.feature_search: search_sql.FEATURE_MATCHES,
}


@pytest.fixture(scope="module")
def runs(request, spark, small_data):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [item for item in request.session.items if "runs" in item.fixturenames]
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(query, spark, small_data) for query in queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, small_data, query):
    assert_matches_sql(runs[query].result(), REFERENCE_SQL[query], small_data)


@pytest.mark.parametrize(
    "query",
    [
        features.training_features,
        features.serving_features_accumulated,
        scoring.features_asof,
        scoring.feature_drift,
        monitoring.flag_late_records,
    ],
)
def test_large_input_path_matches_reference_sql_on_edge_cases(
    spark, odd_data, as_if_huge, query
):
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        assert_matches_sql(query(spark, odd_data), REFERENCE_SQL[query], odd_data)


@pytest.mark.parametrize(
    "query", [scoring.predict_segments, scoring.predict_segments_stream]
)
def test_prediction_timestamps_fall_within_run(spark, small_data, query):
    start_time = time.time()
    predictions_df = query(spark, small_data)
    assert all(
        start_time <= row["prediction_ts"] / 1000 <= time.time()
        for row in collect_dicts(predictions_df)
    )
    assert_matches_sql(
        predictions_df.drop("prediction_ts"),
        scoring_sql.UNTIMED_PREDICTIONS,
        small_data,
    )


def test_model_requests_round_trip_feature_vectors(spark, small_data):
    requests_df = scoring.model_requests(spark, small_data)
    assert_matches_sql(
        requests_df.drop("request"), scoring_sql.FEATURE_VECTORS, small_data
    )
    for row in requests_df.collect():
        assert json.loads(row.request) == {"instances": [row.feature_vector]}


def test_latency_range_report_serializes_windows_as_json(spark, small_data):
    report_df = monitoring.latency_range_report(spark, small_data)
    assert_matches_sql(
        report_df.drop("body"), monitoring_sql.WINDOWS_IN_RANGE, small_data
    )
    for row in report_df.collect():
        assert json.loads(row.body) == dict(
            zip(("timestamp", "count", "sum", "avgTime"), row[3:7])
        )


def test_watermark_monitor_includes_all_on_time_records(spark, small_data):
    on_time_counts = {}
    latencies_by_window = {}
    max_event_ms = 0
    for record in sorted(
        read_parquet_rows(small_data, "scoring_log"), key=lambda r: r["record_id"]
    ):
        if record["prediction_ts"] is not None and (record["current_ts"] or 0) > 0:
            start = record["current_ts"] // 60_000 * 60_000
            latencies_by_window.setdefault(start, []).append(
                record["prediction_ts"] - record["current_ts"]
            )
            on_time_counts[start] = on_time_counts.get(start, 0) + (
                start + 360_000 > max_event_ms
            )
            max_event_ms = max(max_event_ms, record["current_ts"])
    windows = collect_dicts(monitoring.latency_windows_stream(spark, small_data))
    windows_by_start = {
        brute_force.epoch_ms(row["window_start"]): row for row in windows
    }
    assert windows_by_start.keys() <= latencies_by_window.keys()
    for start, latencies in latencies_by_window.items():
        window = windows_by_start.get(start, {"records": 0, "latency_sum": 0})
        assert on_time_counts[start] <= window["records"] <= len(latencies)
        assert window["latency_sum"] == sum(latencies[: window["records"]])


def test_scoring_stream_measures_latency_for_every_line(spark, small_data):
    start_time = time.time()
    windows = collect_dicts(scoring.measured_scoring_latency_stream(spark, small_data))
    assert sum(row["records"] for row in windows) == len(
        read_parquet_rows(small_data, "live_lines")
    )
    assert all(
        0 < row["latency_mean"] / 1000 < time.time() - start_time for row in windows
    )


def test_archive_partitions_by_shard_and_limits_rows_per_file(spark, small_data):
    archive_df = archives.archive_by_shard(spark, small_data, rows_per_file=4)
    assert_matches_sql(
        archive_df.drop("archive_file"), archives_sql.ARCHIVED_PUSHES, small_data
    )
    files = archive_df.groupBy("archive_file", "shard").count().collect()
    assert all(
        f"/shard={shard}/" in path and row_count <= 4
        for path, shard, row_count in files
    )


def read_topic_messages(data_dir, topic):
    records = read_parquet_rows(data_dir, "topic_records")
    messages_by_id = {
        row["message_id"]: row for row in records if row["topic"] == topic
    }
    return [messages_by_id[message_id] for message_id in sorted(messages_by_id)]


def decode_reference_avro(payload, schema_id, schema):
    field_types = [str if field.dataType == STRING else int for field in schema]
    return brute_force.decode_avro(payload, schema_id, field_types)


def read_protobuf(payload):
    if not payload.startswith(b"\0\0\0\0\x16\0"):
        return None
    fields = brute_force.decode_protobuf(payload[6:])
    try:
        return (
            None
            if fields is None
            else [fields.get(n, b"").decode() for n in range(1, 9)]
        )
    except UnicodeDecodeError:
        return None


def read_json(payload):
    try:
        record = json.loads(payload.decode())
        values = [record.get(EXTERNAL_NAMES[name]) for name in LIVE_LINE_BODY.names]
    except (ValueError, AttributeError):
        return None
    field_types = [str if field.dataType == STRING else int for field in LIVE_LINE_BODY]
    matches_schema = all(
        value is None or type(value) is field_type
        for value, field_type in zip(values, field_types)
    )
    return values if matches_schema else None


@pytest.mark.parametrize(
    ("query", "topic", "read"),
    [
        (
            messages.decode_avro_lines,
            "raw_avro",
            lambda payload: decode_reference_avro(payload, 21, RAW_LINE_BODY),
        ),
        (messages.decode_protobuf_lines, "raw_protobuf", read_protobuf),
        (messages.decode_json_lines, "live_json", read_json),
    ],
)
def test_decoded_messages_match_reference_decoder(
    spark, medium_data, query, topic, read
):
    expected = []
    for message in read_topic_messages(medium_data, topic):
        values = None if message["payload"] is None else read(message["payload"])
        status = "ok" if values else "empty" if message["payload"] is None else "bad"
        expected.append([message["message_id"], status, *(values or [None] * 8)])
    decoded_rows = collect_dicts(query(spark, medium_data), "message_id")
    assert [list(row.values()) for row in decoded_rows] == expected


@pytest.mark.parametrize("flow", ["training", "serving"])
def test_avro_feature_streams_match_brute_force(spark, medium_data, flow):
    topic, schema_id, schema, id_column = {
        "training": ("raw_avro", 21, RAW_LINE_BODY, "line_id"),
        "serving": ("live_avro", 23, LIVE_LINE_BODY, "event_id"),
    }[flow]
    decoded_rows = [
        message | dict(zip(schema.names, values)) | {id_column: message["message_id"]}
        for message in read_topic_messages(medium_data, topic)
        if (values := decode_reference_avro(message["payload"], schema_id, schema))
    ]
    mapping = run_sql(lines_sql.CATEGORY_MAPPING, medium_data).to_pydict()
    categories = dict(zip(mapping["lookup_key"], mapping["category"]))
    expected = getattr(brute_force, f"{flow}_history")(decoded_rows, categories)
    for row in expected:
        del row["feature_ts"]
    features_df = getattr(messages, f"avro_{flow}_features_stream")(spark, medium_data)
    assert_same_rows(
        collect_dicts(
            features_df.withColumnRenamed("message_id", id_column).drop("churn")
        ),
        expected,
    )


def test_encoded_features_match_reference_encoders(spark, small_data):
    pushes_by_id = {
        row["push_id"]: row for row in read_parquet_rows(small_data, "feature_pushes")
    }
    avro_rows = messages.encode_avro_features(spark, small_data).collect()
    protobuf_rows = messages.encode_protobuf_features(spark, small_data).collect()
    for rows in (avro_rows, protobuf_rows):
        assert sorted(row.push_id for row in rows) == sorted(pushes_by_id)
    for push_id, unframed_hex, framed_hex in avro_rows:
        expected = brute_force.encode_avro_record(
            *map(pushes_by_id[push_id].get, FEATURE_RECORD.names)
        ).hex()
        assert (unframed_hex, framed_hex) == (expected, "000000001f" + expected)
    for push_id, message_hex, size in protobuf_rows:
        expected = brute_force.encode_protobuf_message(
            *map(pushes_by_id[push_id].get, AMOUNT_RECORD.names)
        )
        assert (message_hex, size) == (expected.hex(), len(expected))


def test_predictions_round_trip_through_avro(spark, small_data):
    encoded_df = messages.encode_avro_predictions(spark, small_data)
    payloads_df = encoded_df.selectExpr("event_id", "unhex(framed_hex) AS payload")
    decoded_df = avro.decode(payloads_df, PREDICTION_RECORD, 41).drop(
        "payload", "status", "prediction_ts"
    )
    expected = [
        {name: "null" if value is None else value for name, value in row.items()}
        for row in run_sql(scoring_sql.UNTIMED_PREDICTIONS, small_data).to_pylist()
    ]
    assert_same_rows(collect_dicts(decoded_df), expected)


def test_keyed_json_records_include_all_fields(spark, small_data):
    live_lines = sorted(
        read_parquet_rows(small_data, "live_lines"), key=lambda line: line["event_id"]
    )
    records = collect_dicts(messages.keyed_json_records(spark, small_data), "event_id")
    for index, (line, record) in enumerate(zip(live_lines, records, strict=True)):
        assert record | {"record_value": json.loads(record["record_value"])} == {
            "event_id": line["event_id"],
            "record_key": line["customer_id"],
            "record_value": {
                EXTERNAL_NAMES[name]: line[name] for name in LIVE_LINE_BODY.names
            },
            "task_id": line["shard"],
            "task_generation": 0,
            "current_iteration": sum(
                other["shard"] == line["shard"] for other in live_lines[:index]
            ),
        }
