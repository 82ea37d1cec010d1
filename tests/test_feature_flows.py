from datetime import date

import pytest

from tests import brute_force, samples
from tests.samples import live_line, raw_line
from tests.support import assert_same_rows, collect_dicts, make_df
from tillflow.plans import maintenance, serving, training
from tillflow.schemas import FEATURES, LIVE_LINES, RAW_LINES, SchemaError
from tillflow.sources.tables import Table, read_table
from tillflow.streaming.replay import Feed, replay
from tillflow.streaming.runner import start_foreach_batch

LINES = samples.make_dirty_raw_lines(260)
EXPECTED_HISTORY = brute_force.training_history(LINES, samples.CATEGORIES)
LIVE = samples.make_dirty_live_lines(120)


@pytest.fixture
def mapping(spark):
    return samples.mapping(spark)


def get_latest_per_customer(history):
    return list({row["customer_id"]: row for row in history}.values())


def read_history(spark, output):
    return collect_dicts(read_table(spark, f"{output}/history").drop("churn"))


def test_training_worked_example(spark, mapping):
    lamp = {"stock_code": "B", "description": "LAMP", "unit_price": "10"}
    lines = [
        raw_line(1, description="MUG ", quantity="6"),
        raw_line(2, **lamp, quantity="2", invoice_date="1/1/2021 10:05"),
        raw_line(3, description="MUG ", quantity="-2"),
        raw_line(4, description="MUG ", quantity="4", unit_price="3"),
        raw_line(5, **lamp, quantity="-2"),
        raw_line(6, description="null"),
        raw_line(7, customer_id=""),
        raw_line(8, **lamp, quantity="-3", customer_id="2"),
        raw_line(9, **lamp | {"unit_price": "12"}, quantity="5", customer_id="2"),
        raw_line(10, stock_code="D", description="MUG ", unit_price="5"),
        raw_line(11, **lamp | {"unit_price": "-4"}, customer_id="3"),
    ]
    history_df = training.training_history(make_df(spark, RAW_LINES, lines), mapping)
    columns = [
        "line_count",
        "min_amount",
        "max_amount",
        "sum_amount",
        "categ_4",
        "quantity_canceled",
    ]
    assert {
        row[0]: row[1:] for row in history_df.select("line_id", *columns).collect()
    } == {
        1: (1, 15, 15, 15, 0, 0),
        2: (2, 15, 20, 35, 20, 0),
        3: (3, 15, 20, 50, 20, 2),
        4: (4, 15, 25, 75, 20, 2),
        9: (1, 50, 50, 50, 50, 3),
        10: (5, 5, 25, 80, 20, 0),
        11: (1, -4, 0, -4, -4, 0),
    }


def test_serving_worked_example(spark, mapping):
    lines = [
        live_line(n, quantity=quantity) for n, quantity in enumerate([3, 1, -1, 0])
    ]
    live_df = make_df(
        spark, LIVE_LINES, [*lines, live_line(4, description="MUG ", quantity=5)]
    )
    columns = ["event_id", "sum_amount", "categ_0", "quantity_canceled"]
    serving_df = serving.serving_history(live_df, mapping).select(*columns)
    assert sorted(map(tuple, serving_df.collect())) == [
        (0, 12, 0, 0),
        (1, 16, 0, 0),
        (4, 36, 20, 0),
    ]
    accumulated_df = serving.accumulated_history(live_df, mapping).select(*columns)
    assert sorted(map(tuple, accumulated_df.collect())) == [
        (0, 6, 0, 0),
        (1, 14, 0, 0),
        (2, 22, 0, 1),
        (3, 30, 0, 1),
        (4, 40, 10, 1),
    ]


def test_training_backfill_matches_brute_force_after_rerun(
    spark, any_size, mapping, output
):
    raw_df = make_df(spark, RAW_LINES, LINES[::-1])
    for _ in range(2):
        training.backfill_training_features(raw_df, mapping, output)
    assert_same_rows(read_history(spark, output), EXPECTED_HISTORY)
    current_df = training.compute_current_training_features(raw_df, mapping)
    assert_same_rows(
        collect_dicts(current_df.drop("churn")),
        get_latest_per_customer(EXPECTED_HISTORY),
    )


def test_merge_quarter_is_idempotent(spark, mapping, output):
    raw_df = make_df(spark, RAW_LINES, LINES)
    maintenance.merge_all_quarters(raw_df, mapping, output)
    features_df = maintenance.merge_quarter(
        raw_df, mapping, date(2023, 1, 1), output
    ).read()
    columns = ["customer_id", "line_id", *FEATURES]
    expected = [
        {name: row[name] for name in columns}
        for row in get_latest_per_customer(EXPECTED_HISTORY)
    ]
    assert_same_rows(collect_dicts(features_df.select(*columns)), expected)


def test_recategorize_inserts_updates_and_deletes(spark, any_size, mapping, output):
    purchases = [
        ("new", "RUG"),
        ("gone", "KITE"),
        ("moved", "MUG "),
        ("moved", "RUG"),
        ("same", "LAMP"),
    ]
    lines = [
        raw_line(
            n, customer_id=customer, description=description, stock_code=description
        )
        for n, (customer, description) in enumerate(purchases)
    ]
    lines.append(raw_line(9, customer_id="same", description="MUG", quantity="-1"))
    raw_df = make_df(spark, RAW_LINES, lines)
    new_mapping = samples.mapping(spark, {"RUG": "1", "MUG": "2", "LAMP": "04"})

    feature_table = training.publish_current_features(
        raw_df, mapping, f"{output}/features"
    )
    report_df = maintenance.recategorize(
        raw_df, mapping, new_mapping, feature_table, f"{output}/report"
    ).read()

    changes = report_df.select("customer_id", "change_kind", "old_line_count").collect()
    assert sorted(map(tuple, changes)) == [
        ("gone", "delete", 1),
        ("moved", "update", 1),
        ("new", "insert", 0),
    ]
    assert_same_rows(
        collect_dicts(feature_table.read()),
        collect_dicts(training.compute_current_training_features(raw_df, new_mapping)),
    )


def test_backfills_validate_input_schema(spark, mapping, output):
    live_df = make_df(spark, LIVE_LINES, [])
    with pytest.raises(SchemaError, match="quantity should be string but is bigint"):
        training.backfill_training_features(live_df, mapping, output)
    with pytest.raises(SchemaError, match="current_ts should be bigint but is absent"):
        serving.backfill_serving_features(live_df.drop("current_ts"), mapping, output)


def test_replay_splits_large_partition_into_multiple_files(spark, output):
    file_row_counts = []

    def process_batch(batch_df, label):
        file_row_counts.extend(
            row["count"] for row in batch_df.groupBy("file_name").count().collect()
        )

    def start_query(stream_df):
        return start_foreach_batch(
            stream_df.select("_metadata.file_name"), process_batch, output
        )

    replay(
        start_query, Feed(spark.range(2_500_000, numPartitions=1), "id"), deliveries=1
    )
    assert sum(file_row_counts) == 2_500_000 and max(file_row_counts) <= 100_000
