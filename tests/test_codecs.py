"""The damaged payloads here are made up for the tests."""

import math

import pytest

from tests import samples
from tests.brute_force import encode_avro_record, encode_protobuf_message
from tests.support import at, collect_dicts, make_df
from tillflow.plans.messaging import DECODERS, decode_topic, audit_senders
from tillflow.schemas import (
    DOUBLE,
    INT,
    LIVE_LINE_BODY,
    LIVE_LINES,
    LONG,
    STRING,
    TIMESTAMP,
    TOPIC_RECORDS,
    record,
)
from tillflow.sources import avro, json_messages
from tillflow.sources.messages import extract_sender_headers, to_keyed_records

ALL_TYPES_SCHEMA = record(
    text=STRING, whole=LONG, time=TIMESTAMP, real=DOUBLE, small=INT
)
BOUNDARY_ROWS = [
    ("", 0, at(0), 0.0, 0),
    ("a" * 63, -1, at(-1), -0.0, -1),
    ("a" * 64, 63, at(1), 5e-324, 64),
    ("é🌿\x00" * 5000, 2**63 - 1, at(1_700_000_000_123), math.inf, 2**31 - 1),
    ("null", -(2**63), at(-1500), -1.7976931348623157e308, -(2**31)),
    (" ", 128, at(1000), 0.1 + 0.2, -65),
    ("x", 16_384, at(999), math.nan, 127),
]
TWO_STRINGS_SCHEMA = record(first=STRING, second=STRING)
FRAME_HEADER = b"\0\0\0\1\7"


def decoded(spark, decoder, payloads):
    messages_df = make_df(spark, "n int, payload binary", list(enumerate(payloads)))
    return [tuple(row.values())[2:] for row in collect_dicts(decoder(messages_df), "n")]


def assert_decoding(spark, decoder, valid_cases, invalid_payloads):
    null_fields = (None,) * len(next(iter(valid_cases.values())))
    expected = [("ok", *fields) for fields in valid_cases.values()] + [
        ("bad", *null_fields)
    ] * len(invalid_payloads)
    assert decoded(spark, decoder, [*valid_cases, *invalid_payloads, None]) == [
        *expected,
        ("empty", *null_fields),
    ]


def test_avro_encoding_matches_reference_and_round_trips(spark):
    encoded_df = make_df(spark, ALL_TYPES_SCHEMA, BOUNDARY_ROWS).select(
        avro.encode(ALL_TYPES_SCHEMA, 263)
    )
    payloads = [row[0] for row in encoded_df.collect()]
    assert payloads == [
        FRAME_HEADER + encode_avro_record(*row) for row in BOUNDARY_ROWS
    ]
    decoded_rows = decoded(
        spark, lambda df: avro.decode(df, ALL_TYPES_SCHEMA, 263), payloads
    )
    assert [
        FRAME_HEADER + encode_avro_record(*row[1:]) for row in decoded_rows
    ] == payloads


def test_corrupt_avro_payload_does_not_affect_other_messages(spark):
    payload = FRAME_HEADER + encode_avro_record("é", "b")
    valid_cases = {
        payload: ("é", "b"),
        payload + b"\xff": ("é", "b"),
        FRAME_HEADER + b"\x80\0\0": ("", ""),
    }
    invalid_payloads = [
        *[payload[:length] for length in range(len(payload))],
        b"\1" + payload[1:],
        b"\0\0\0\0\7" + payload[5:],
        FRAME_HEADER + encode_avro_record(-1, "b"),
        FRAME_HEADER + encode_avro_record(2**62, "b"),
        FRAME_HEADER + b"\x80" * 10 + b"\0\0",
        FRAME_HEADER + b"\2\xff\0",
        FRAME_HEADER + b"\6\xed\xa0\x80\0",
    ]
    assert_decoding(
        spark,
        lambda df: avro.decode(df, TWO_STRINGS_SCHEMA, 263),
        valid_cases,
        invalid_payloads,
    )


@pytest.mark.parametrize("value", [2**31, -(2**31) - 1, None])
def test_avro_rejects_null_or_out_of_range_int(spark, value):
    df = make_df(spark, "small long", [(2**31 - 1,), (value,)])
    assert [
        row[0] for row in df.select(avro.is_encodable(record(small=INT))).collect()
    ] == [True, False]
    with pytest.raises(Exception, match="small is null or out of range"):
        df.select(avro.encode(record(small=INT))).collect()


def test_json_decoding_does_not_coerce_types(spark):
    valid_cases = {
        b' {"Country": "\\u00e9 ", "Quantity": -9223372036854775808}\n': (
            -(2**63),
            "é ",
        ),
        b'{"quantity": "x", "Country": null, "More": {"a": [1], "a": 2}}': (None, None),
        b'{"Quantity": 1, "Quantity": 2, "Country": "null"}': (2, "null"),
        b'{"Country": ""}': (None, ""),
        b"{}": (None, None),
    }
    invalid_payloads = [
        *[
            b"",
            b" ",
            b"null",
            b"[]",
            b'[{"Quantity": 1}]',
            b'"text"',
            b'{"Quantity": 1',
        ],
        *[b"{} x", b"{},{}", b"{}]", b"{'Quantity': 1}", b'{"Country": "\xff"}'],
        *[
            b'{"Quantity": %s}' % literal
            for literal in (b'"1"', b"1.5", b"1.0", b"1e2", b"true", b"NaN")
        ],
        *[b'{"Quantity": 9223372036854775808}', b'{"Country": 5}', b'{"Country": {}}'],
    ]
    schema = record(quantity=LONG, country=STRING)
    assert_decoding(
        spark,
        lambda df: json_messages.decode(df, schema),
        valid_cases,
        invalid_payloads,
    )


def test_keyed_records_round_trip_with_per_shard_sequence_numbers(spark, any_size):
    lines = [
        line | {"shard": i % 4 // 3}
        for i, line in enumerate(samples.make_dirty_live_lines(40))
    ]
    live_df = make_df(spark, LIVE_LINES, lines)
    value_expr = json_messages.encode(LIVE_LINE_BODY)
    keyed_df = to_keyed_records(live_df, value_expr, "event_id", "customer_id")
    messages_df = keyed_df.select(
        "*",
        keyed_df.record_value.cast("binary").alias("payload"),
        *extract_sender_headers(),
    )
    for i, row in enumerate(
        collect_dicts(json_messages.decode(messages_df, LIVE_LINE_BODY), "event_id")
    ):
        assert {name: row[name] for name in lines[i]} == lines[i]
        assert (row["record_key"], row["task_id"]) == (row["customer_id"], row["shard"])
        assert row["current_iteration"] == sum(
            line["shard"] == row["shard"] for line in lines[:i]
        )


def test_key_field_is_optional_but_must_exist_if_specified(spark):
    live_df = make_df(spark, LIVE_LINES, [samples.live_line(1)])
    value_expr = json_messages.encode(LIVE_LINE_BODY)
    assert to_keyed_records(live_df, value_expr, "event_id").first().record_key is None
    with pytest.raises(ValueError, match="key field 'shopper'"):
        to_keyed_records(live_df, value_expr, "event_id", "shopper")


def test_malformed_messages_are_quarantined_once_with_raw_payload(spark, output):
    payloads = [(1, b"{}"), (2, b"{"), (2, b"{"), (3, None)]
    rows = [
        {"message_id": message_id, "topic": "live_json", "payload": payload}
        for message_id, payload in payloads
    ]
    outputs = decode_topic(
        make_df(spark, TOPIC_RECORDS, rows), "live_json", DECODERS["live_json"], output
    )
    assert [
        row["status"] for row in collect_dicts(outputs.result.read(), "message_id")
    ] == [
        "ok",
        "bad",
        "empty",
    ]
    assert collect_dicts(outputs.quarantine.read()) == [
        {"message_id": 2, "payload": b"{"}
    ]


def test_sender_audit_distinguishes_resends_from_redeliveries(spark):
    def make_message(message_id, generation, *iterations):
        headers = [("task.id", 7), ("task.generation", generation)]
        headers += [("current.iteration", iteration) for iteration in iterations]
        return {"message_id": message_id, "headers": headers}

    rows = [
        make_message(1, 0, 3),
        make_message(1, 0, 3),
        make_message(2, 1, 3),
        make_message(3, 1, 99, 6),
    ]
    rows += [make_message(4, 1, 8, None), make_message(5, 1), {"message_id": 6}]
    assert tuple(audit_senders(make_df(spark, TOPIC_RECORDS, rows)).first()) == (
        7,
        3,
        2,
        3,
        6,
        2,
        1,
    )
