"""Small synthetic test datasets, including dirty data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at, make_df
from tillflow import schemas
from tillflow.operators.categories import build_category_mapping
from tillflow.schemas import AMOUNT_FEATURES, INT, LONG, STRING, TIMESTAMP

CATEGORY_TEXTS = {"MUG": "3", "LAMP": "4", "CRÈME POT": "00", "KITE": "7", "RUG": "nan"}
CATEGORIES = {"MUG": 3, "LAMP": 4, "CRÈME POT": 0, "KITE": 7, "RUG": None}

_CUSTOMERS = ["heavy"] * 8 + ["a", "b", "c", "d", " a", "NULL", None, "", "null"]
_DESCRIPTIONS = [
    *CATEGORIES,
    "MUG",
    "LAMP",
    "MUG ",
    "\tLAMP",
    "mug",
    " ",
    None,
    "",
    "null",
]

_SCHEMAS = {
    "invoice_lines": schemas.RAW_LINES,
    "live_lines": schemas.LIVE_LINES,
    "scoring_log": schemas.SCORING_LOG,
    "feature_pushes": schemas.FEATURE_PUSHES,
    "topic_records": schemas.TOPIC_RECORDS,
    "category_entries": schemas.CATEGORY_ENTRIES,
    "segment_centres": schemas.SEGMENT_CENTRES,
    "churn_labels": schemas.record(
        label_id=LONG, customer_id=STRING, labelled_at=TIMESTAMP, churn=INT
    ),
}

# Two models that segment on mean amount only. The candidate has two identical centroids.
_CENTROIDS = [
    (model_name, segment, mean, 0, 0, 0, 0, 0)
    for model_name, means in {"current": (0, 10, 20), "candidate": (0, 30, 30)}.items()
    for segment, mean in enumerate(means, 1)
]


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write the query input tables. Omitted tables are empty, except segment_centres (two default models)."""
    for name, schema in _SCHEMAS.items():
        rows = ({"segment_centres": _CENTROIDS} | tables).get(name, [])
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def mapping(spark, raw_categories=CATEGORY_TEXTS):
    entries = [
        (entry_no, *entry) for entry_no, entry in enumerate(raw_categories.items())
    ]
    schema = "entry_no long, description string, category string"
    return build_category_mapping(make_df(spark, schema, entries))


def raw_line(line_id: int, **fields) -> dict:
    return {
        "line_id": line_id,
        "shard": 0,
        "arrived_at": at(line_id),
        "invoice_no": "100",
        "stock_code": "A",
        "description": "MUG",
        "quantity": "1",
        "invoice_date": "2021-01-01 10:00:00",
        "unit_price": "2.5",
        "customer_id": "1",
        "country": "Nowhere",
    } | fields


def live_line(event_id: int, **fields) -> dict:
    return {
        "event_id": event_id,
        "shard": 0,
        "invoice_no": 100,
        "invoice_date": 1_700_000_000,
        "quantity": 1,
        "unit_price": 2,
        "description": "LAMP",
        "customer_id": "1",
        "country": "Nowhere",
        "current_ts": event_id,
    } | fields


def push(push_id: int, customer_id: str = "1", pushed_ms: float = 0, **fields) -> dict:
    return {
        "push_id": push_id,
        "shard": 0,
        "pushed_at": at(pushed_ms),
        "customer_id": customer_id,
        "line_count": push_id,
        "invoice_date": at(0),
        **dict.fromkeys(AMOUNT_FEATURES, 0.0),
        "quantity_canceled": 0,
        "churn": 0,
    } | fields


def make_scoring_record(
    record_id: int, current_ts: int | None, latency: int = 1, **fields
) -> dict:
    return {
        "record_id": record_id,
        "topic": "predictions",
        "shard": 0,
        "arrived_at": at(record_id),
        "current_ts": current_ts,
        "prediction_ts": (current_ts or 0) + latency,
    } | fields


def make_dirty_raw_lines(count: int, seed: int = 0) -> list[dict]:
    """Generate dirty raw lines in arrival order, one day apart, with negative and non-contiguous IDs."""
    choice = random.Random(seed).choice
    quantities = [
        *"1235689",
        "+4",
        "0",
        "-1",
        "-2",
        "-7",
        "2147483647",
        "-2147483648",
        " 3",
        None,
    ]
    prices = ["2.5", "10", "0.00005", "-4", "0", "999999999.99995", "1.25", "3,40"]
    dates = ["2021-01-01 10:00:00", "2021-3-4 5:6:7", "1/2/2021 3:04"] * 4 + [
        "2021-02-30 1:1:1"
    ]
    return [
        raw_line(
            (i - 20) ** 3,
            arrived_at=at(1_672_531_200_000 + i * 86_400_000),
            stock_code=choice(["A", "A", "B", "C", "D", None, "", "null"]),
            description=choice(_DESCRIPTIONS),
            quantity=choice(quantities),
            unit_price=choice(prices),
            invoice_date=choice(dates),
            customer_id=choice(_CUSTOMERS),
        )
        for i in range(count)
    ]


def make_dirty_live_lines(count: int, seed: int = 0) -> list[dict]:
    choice = random.Random(seed).choice
    return [
        live_line(
            i * i,
            description=choice(_DESCRIPTIONS),
            customer_id=choice(_CUSTOMERS),
            quantity=choice([1, 2, 3, 50, 2**62, 0, -1]),
            unit_price=choice([1, 7, 99, 0, -3]),
        )
        for i in range(count)
    ]


def make_dirty_scoring_records(count: int, seed: int = 0) -> list[dict]:
    choice = random.Random(seed).choice
    return [
        make_scoring_record(
            record_id,
            choice(
                [
                    now,
                    now,
                    now + 1,
                    now - 299_000,
                    now - 360_000,
                    now + 120_000,
                    None,
                    -1,
                ]
            ),
            latency=choice([5, 40, -3]),
            arrived_at=at(now + 0.5),
            topic=choice(["predictions"] * 3 + ["shadow"]),
            shard=choice([0, 0, 1, 2, 3, 4, 5]),
        )
        for record_id, now in enumerate(range(0, count * 20_000, 20_000))
    ]
