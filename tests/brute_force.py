"""Brute-force reference implementations that recompute each job's results from all prior rows."""

from __future__ import annotations

import io
import re
import struct
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from tests.support import EPOCH, at

TRIM_CHARS = "".join(map(chr, range(33)))


def is_complete(line: dict) -> bool:
    return not {line["description"], line["customer_id"]} & {None, "", "null"}


def typed(line: dict) -> dict | None:
    quantity = line["quantity"] or ""
    price = line["unit_price"] or ""
    if (
        not re.fullmatch(r"[+-]?[0-9]+", quantity)
        or not -(2**31) <= int(quantity) < 2**31
    ):
        return None
    if not re.fullmatch(r"[+-]?[0-9]{1,9}(\.[0-9]+)?", price):
        return None
    for date_format in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            date = datetime.strptime(line["invoice_date"] or "", date_format)
        except ValueError:
            continue
        return line | {
            "quantity": int(quantity),
            "unit_price": Decimal(price).quantize(Decimal("0.0001"), ROUND_HALF_UP),
            "invoice_date": date.replace(tzinfo=timezone.utc),
        }
    return None


def compute_features(entries: list[dict]) -> dict:
    def mean(amounts: list) -> float:
        return float(sum(amounts)) / len(amounts) if amounts else 0.0

    amounts = [entry["amount"] for entry in entries]
    return {
        "line_count": len(entries),
        "min_amount": float(min(amounts)),
        "max_amount": float(max(0, *amounts)),
        "mean_amount": mean(amounts),
        "sum_amount": float(sum(amounts)),
        **{
            f"categ_{c}": mean([e["amount"] for e in entries if e["category"] == c])
            for c in range(5)
        },
        "quantity_canceled": sum(
            {e["description"]: e["canceled"] for e in entries}.values()
        ),
    }


def training_history(
    lines: list[dict], categories: dict[str, int | None]
) -> list[dict]:
    valid_lines = [line for line in map(typed, filter(is_complete, lines)) if line]
    entries, history = [], []
    for row_number, line in enumerate(valid_lines, 1):
        customer_id = line["customer_id"]
        item_lines = [
            other
            for other in valid_lines[:row_number]
            if (other["customer_id"], other["stock_code"])
            == (customer_id, line["stock_code"])
        ]
        quantities = [other["quantity"] for other in item_lines]
        category = categories.get(item_lines[0]["description"].strip(TRIM_CHARS))
        if sum(quantities) <= 0 or category is None:
            continue
        purchased_qty = sum(quantity for quantity in quantities if quantity > 0)
        totals = {
            "amount": item_lines[0]["unit_price"] * purchased_qty,
            "canceled": purchased_qty - sum(quantities),
        }
        entries.append(item_lines[0] | totals | {"category": category})
        history.append(
            {
                "line_id": line["line_id"],
                "customer_id": customer_id,
                "invoice_date": item_lines[0]["invoice_date"],
                "feature_ts": line["arrived_at"],
                **compute_features(
                    [entry for entry in entries if entry["customer_id"] == customer_id]
                ),
            }
        )
    return history


def serving_history(lines: list[dict], categories: dict[str, int | None]) -> list[dict]:
    entries = [
        line
        | {
            "amount": 2 * line["quantity"] * line["unit_price"],
            "category": categories.get(line["description"]) or 0,
            "canceled": 0,
        }
        for line in lines
        if is_complete(line) and line["quantity"] > 0
    ]
    return [
        {
            "event_id": line["event_id"],
            "customer_id": line["customer_id"],
            "invoice_date": at(line["invoice_date"] * 1000),
            "feature_ts": at(line["current_ts"]),
            **compute_features(
                [
                    e
                    for e in entries[:row_number]
                    if e["customer_id"] == line["customer_id"]
                ]
            ),
        }
        for row_number, line in enumerate(entries, 1)
    ]


def compute_late_flags(records: list[dict]) -> list[dict]:
    flags = []
    for record in records:
        topic_history = [
            (r, f) for r, f in zip(records, flags) if r["topic"] == record["topic"]
        ]
        shard_times = [
            f["event_ms"] for r, f in topic_history if r["shard"] == record["shard"]
        ]
        arrival_ms = epoch_ms(record["arrived_at"])
        event_ms = record["current_ts"]
        time_source = "payload"
        if event_ms is None:
            event_ms, time_source = arrival_ms, "record"
        if event_ms < 0:
            event_ms, time_source = (
                (max(shard_times), "shard") if shard_times else (arrival_ms, "clock")
            )
        stream_ms = max([event_ms] + [f["event_ms"] for _, f in topic_history])
        window_start_ms = event_ms // 60_000 * 60_000
        flags.append(
            {
                "record_id": record["record_id"],
                "event_ms": event_ms,
                "time_source": time_source,
                "stream_ms": stream_ms,
                "window_start": at(window_start_ms),
                "is_late": window_start_ms + 360_000 <= stream_ms,
            }
        )
    return flags


def similarity(left: str, right: str) -> Fraction:
    def levenshtein_ratio(a: str, b: str) -> Fraction:
        if not a or not b:
            return Fraction(0)
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return 1 - Fraction(row[-1], max(len(a), len(b)))

    shorter, longer = sorted((left.lower(), right.lower()), key=len)
    token_sorted = [
        " ".join(sorted(re.findall("[^ _]+", text))) for text in (shorter, longer)
    ]
    substrings = [
        longer[i : i + len(shorter)] for i in range(len(longer) - len(shorter) + 1)
    ]
    return max(
        100 * levenshtein_ratio(shorter, longer),
        95 * levenshtein_ratio(*token_sorted),
        *(90 * levenshtein_ratio(shorter, s) for s in substrings),
    )


def epoch_ms(time: datetime) -> int:
    return (time - EPOCH) // (at(1) - EPOCH)


def encode_varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_avro_record(*values: object) -> bytes:
    def encode_field(value: object) -> bytes:
        if isinstance(value, str):
            return encode_field(len(value.encode())) + value.encode()
        if isinstance(value, float):
            return struct.pack("<d", value)
        if isinstance(value, datetime):
            return encode_field(epoch_ms(value))
        return encode_varint(2 * value if value >= 0 else -2 * value - 1)

    return b"".join(map(encode_field, values))


def decode_avro(
    payload: bytes | None, schema_id: int, field_types: list[type]
) -> list | None:
    """Decode a framed Avro record of int and str fields, or return None if it is malformed."""
    if not payload or payload[:5] != struct.pack(">bi", 0, schema_id):
        return None
    remaining, values = payload[5:], []
    for field_type in field_types:
        varint_match = re.match(rb"[\x80-\xff]*[\x00-\x7f]", remaining)
        if not varint_match:
            return None
        unsigned = sum((byte % 128) << 7 * i for i, byte in enumerate(varint_match[0]))
        value = -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2
        remaining = remaining[varint_match.end() :]
        if field_type is str:
            text = remaining[:value].decode(errors="ignore")
            if len(text.encode()) != value:
                return None
            value, remaining = text, remaining[value:]
        values.append(value)
    return values


def encode_protobuf_field(number: int, value: object) -> bytes:
    if isinstance(value, datetime):
        nested = encode_protobuf_message(
            epoch_ms(value) // 1000, value.microsecond * 1000
        )
        return encode_varint(number * 8 + 2) + encode_varint(len(nested)) + nested
    if isinstance(value, float):
        wire_type, body = 1, struct.pack("<d", value)
    elif isinstance(value, str):
        wire_type = 2
        body = encode_varint(len(value.encode())) + value.encode()
    else:
        wire_type, body = 0, encode_varint(value)
    return encode_varint(number * 8 + wire_type) + body if any(body) else b""


def encode_protobuf_message(*values: object) -> bytes:
    return b"".join(
        encode_protobuf_field(number, value) for number, value in enumerate(values, 1)
    )


def decode_protobuf(data: bytes) -> dict[int, bytes] | None:
    """Return a message's length-delimited fields by field number, or None if it is truncated."""
    stream, fields = io.BytesIO(data), {}

    def read_bytes(size: int) -> bytes:
        if stream.tell() + size > len(data):
            raise EOFError
        return stream.read(size)

    def read_varint() -> int:
        byte = read_bytes(1)[0]
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    try:
        while stream.tell() < len(data):
            field_number, wire_type = divmod(read_varint(), 8)
            if wire_type == 2:
                fields[field_number] = read_bytes(read_varint())
            elif wire_type == 0:
                read_varint()
            else:
                read_bytes({1: 8, 5: 4}[wire_type])
    except (EOFError, KeyError):
        return None
    return fields
