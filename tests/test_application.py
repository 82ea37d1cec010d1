"""End-to-end tests of jobs chained through synthetic topics with corrupt and duplicate messages."""

from datetime import timedelta

import pytest

from tests.brute_force import encode_avro_record
from tests.samples import live_line, push, raw_line, write_tables
from tests.support import at, collect_dicts
from tillflow.queries import application
from tillflow.schemas import LIVE_LINE_BODY, RAW_LINE_BODY

CATEGORY_ENTRIES = [(1, "MUG", "3"), (2, "LAMP", "4")]


def live(message_id, arrived_at=at(0), shard=0, **fields):
    values = map(live_line(0, **fields).get, LIVE_LINE_BODY.names)
    return (
        message_id,
        "live_avro",
        shard,
        arrived_at,
        None,
        b"\0\0\0\0\x17" + encode_avro_record(*values),
    )


def make_raw_message(message_id, shard, **fields):
    values = map(raw_line(0, **fields).get, RAW_LINE_BODY.names)
    return (
        message_id,
        "raw_avro",
        shard,
        at(0),
        None,
        b"\0\0\0\0\x15" + encode_avro_record(*values),
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, messages, columns, **tables):
        invalid_messages = [(*live(-2)[:-1], None), (*live(-1)[:-1], live(0)[-1][:-2])]
        data_dir = write_tables(
            tmp_path,
            topic_records=(invalid_messages + messages) * 2,
            category_entries=CATEGORY_ENTRIES,
            **tables,
        )
        column_names = columns.split()
        return [
            tuple(row.values())
            for row in collect_dicts(
                query(spark, data_dir).select(*column_names), *column_names[:2]
            )
        ]

    return run_query


def test_scoring_emits_one_message_per_valid_line(run):
    assert run(
        application.avro_scoring_stream,
        [
            live(1),
            live(2),
            live(3, customer_id="null", quantity=-1),
            live(4, customer_id=""),
        ],
        "message_id schema_id invoice_date customer_id line_count prediction",
        feature_pushes=[push(7, mean_amount=11.0), push(8, "null", mean_amount=99.0)],
    ) == [
        (message_id, 41, at(1_700_000_000_000), *expected)
        for message_id, expected in enumerate(
            [("1", 7, 2), ("1", 7, 2), ("null", 8, 3), ("", 0, 1)], 1
        )
    ]


def test_monitor_aggregates_scoring_messages_by_window(run):
    # (shard, sent_ms, scored_ms). The first two use fallback event times; the last is dropped as late.
    timings = [
        (1, -5, 70_000),
        (1, -5, 5),
        (0, 359_999, 360_001.9),
        (0, 10, 7),
        (0, 360_000, 360_000),
        (0, 10, 99),
    ]
    assert run(
        application.prediction_topic_monitor_stream,
        [
            live(message_id, at(scored_ms), shard, current_ts=sent_ms)
            for message_id, (shard, sent_ms, scored_ms) in enumerate(timings)
        ],
        "window_start records latency_sum",
    ) == [
        (at(0), 1, -3),
        (at(60_000), 2, 70_015),
        (at(300_000), 1, 2),
        (at(360_000), 1, 0),
    ]


def test_feature_flow_output_is_written_to_archives_and_store(run):
    messages = [
        make_raw_message(1, 5, invoice_date="1970-01-01 00:00:19"),
        live(2, shard=6),
        make_raw_message(3, 7),
        live(4, shard=8),
    ]
    rows = run(
        application.feature_topic_consumers_stream,
        messages,
        "sink message_id shard sum_amount bucket_start archive_file",
    )
    assert [row[:-1] for row in rows] == [
        ("by_shard", 1, 5, 2.5, None),
        ("by_shard", 3, 7, 7.5, None),
        ("by_time", 1, 5, 2.5, at(10_000)),
        ("by_time", 3, 7, 7.5, at(10_000)),
        ("store", 4, 8, 8, None),
    ]
    assert "/shard=5/" in rows[0][-1] and rows[-1][-1] is None


def test_scoring_uses_updated_features_in_each_batch(run):
    second_batch_start, third_batch_start = application.LATER_DELIVERIES
    messages = [
        live(5, second_batch_start - timedelta(microseconds=1)),
        live(3, second_batch_start, quantity=9),
    ]
    messages += [
        live(4, third_batch_start, quantity=0),
        live(6, third_batch_start, customer_id="2", quantity=-1),
    ]
    assert run(
        application.live_application_stream,
        messages,
        "message_id line_count mean_amount prediction",
    ) == [(3, 2, 20, 3), (4, 2, 20, 3), (5, 1, 4, 1), (6, 0, 0, 1)]
