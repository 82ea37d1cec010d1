"""Tests for drop folder ingestion. All files are synthetic, and some are deliberately malformed."""

import os

import pytest

from tests import samples
from tests.support import collect_dicts, make_df
from tillflow.models.segments import Centroid, SegmentModel
from tillflow.plans.application import run_application
from tillflow.schemas import LIVE_LINES
from tillflow.sources.tables import read_table

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


@pytest.fixture
def drop(tmp_path):
    drop_dir = tmp_path / "drop folder"
    drop_dir.mkdir()

    def write_files(files):
        for name, content in files.items():
            (drop_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (drop_dir / name).write_bytes(content.encode())
        return str(drop_dir)

    return write_files


def collect_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_application_ingests_files_oldest_first_and_is_idempotent(
    spark, as_if_huge, drop, output
):
    def make_invoice_csv(price):
        return HEADER + f"\n1,A,MUG,1,1/1/2023 9:00,{price},1,X" * 3

    drop_dir = drop(
        {"newer.csv": make_invoice_csv(100), "older.csv": make_invoice_csv(2)}
    )
    os.utime(f"{drop_dir}/older.csv", (1000, 1000))
    entries_df = make_df(
        spark, "entry_no long, description string, category string", [(1, "MUG", "0")]
    )
    live_df = make_df(
        spark,
        LIVE_LINES,
        [samples.live_line(1), samples.live_line(2, customer_id=None)],
    )
    model = SegmentModel([Centroid(3, (0,) * 6), Centroid(5, (7, 7, 0, 0, 0, 0))])
    for _ in range(2):
        table = run_application(drop_dir, entries_df, live_df, model, output)
    predictions_df = table.read().select(
        "event_id", "has_features", "line_count", "sum_amount", "prediction"
    )
    assert [
        tuple(row.values()) for row in collect_dicts(predictions_df, "event_id")
    ] == [
        (1, True, 6, 42, 5),
        (2, False, 0, 0, 3),
    ]


EDGE_CASE_FILE_NAMES = [
    "_b.csv",
    ".c.csv",
    "2023-01-01T10:00.csv",
    "_day=1.csv",
    "_metadata.csv",
]
