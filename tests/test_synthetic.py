import re
import time

import numpy as np
import pytest

from tests import brute_force
from tests.support import collect_dicts, make_df, read_parquet_rows
from tillflow import schemas
from tillflow.plans.synthesis import write_synthetic_table
from tillflow.queries import synthetic
from tillflow.sources.presets import PRESETS
from tillflow.sources.synthetic import Choice, Pool, Range, Sequence, fill_rows
from tillflow.streaming.synthetic import emit_synthetic_rows, send_generated_messages


def generate_rows(spark, rules, rows=200, partitions=1, seed=42):
    row_numbers_df = spark.range(0, rows, numPartitions=partitions).toDF("row_no")
    return collect_dicts(fill_rows(row_numbers_df, rules, seed), "row_no")


@pytest.mark.parametrize("name", PRESETS)
def test_presets_are_complete_and_independent_of_partitioning(spark, name):
    key, rules = PRESETS[name]
    rows = generate_rows(spark, rules)
    assert key in rules and all(None not in row.values() for row in rows)
    assert generate_rows(spark, rules, partitions=7) == rows


@pytest.mark.parametrize(
    "name, schema",
    [
        ("category_entries", schemas.CATEGORY_ENTRIES),
        ("invoice_lines", schemas.RAW_LINES),
        ("live_lines", schemas.LIVE_LINES),
        ("feature_pushes", schemas.FEATURE_PUSHES),
    ],
)
def test_presets_match_job_input_schemas(spark, name, schema):
    schemas.require_schema(
        fill_rows(spark.range(1).toDF("row_no"), PRESETS[name].rules, 0), schema
    )


def test_each_rule_type_generates_expected_values(spark):
    lines = generate_rows(spark, PRESETS["quarantined_lines"].rules)
    assert [row["line_id"] for row in lines] == list(range(200))
    descriptions = {row["raw_line"].pop("description") for row in lines}
    assert all(
        re.fullmatch(r"ARTICLE [1-9]\d*", description) for description in descriptions
    )
    assert set(map(len, descriptions)) == {9, 10, 11}
    assert {(row["reason"], *row["raw_line"].values()) for row in lines} == {
        ("bad_quantity", "a dozen", "2.50"),
        ("bad_price", "12", "2,50"),
    }
    pushes = generate_rows(spark, PRESETS["feature_pushes"].rules)
    assert {row["churn"] for row in pushes} == {0, 1}
    assert all(0 <= row["mean_amount"] < 200 for row in pushes)
    assert generate_rows(spark, PRESETS["feature_pushes"].rules, seed=43) != pushes


def test_pool_samples_distinct_values_or_null_when_empty(spark, any_size, output):
    source_df = make_df(
        spark,
        "some string, none string",
        [(text, None) for text in [*"aaaabcd ", None]],
    )
    rules = {
        name: Pool.of(source_df, name, f"{output}/{name}") for name in source_df.columns
    }
    rows = generate_rows(spark, rules)
    assert {(row["some"], row["none"]) for row in rows} == {
        (text, None) for text in "abcd "
    }


def test_rejects_invalid_arguments(spark, output):
    for options in (
        {},
        {"rules": {}, "preset": "live_lines"},
        {"preset": "unheard-of"},
    ):
        with pytest.raises(ValueError, match="preset"):
            write_synthetic_table(spark, output, 1, **options)
    with pytest.raises(ValueError, match="empty"):
        Range(3, 3)
    with pytest.raises(ValueError, match="at least one"):
        Choice(())


def test_stream_resumes_after_restart_and_stops_at_row_limit(spark, output):
    def run_stream(**options):
        return emit_synthetic_rows(
            spark, output, 25, 10, preset="invoice_lines", **options
        ).read()

    assert run_stream(max_batches=1).count() == 10
    assert run_stream().count() == 25
    expected = generate_rows(spark, PRESETS["invoice_lines"].rules, rows=25)
    assert collect_dicts(run_stream().drop("current_ts"), "row_no") == expected


def test_synthetic_live_lines_resemble_source_data(spark, medium_data):
    live_lines = read_parquet_rows(medium_data, "live_lines")
    start_time = time.time()
    batch_rows = collect_dicts(synthetic.synthesize_table(spark, medium_data), "row_no")
    assert [row["invoice_no"] for row in batch_rows] == list(
        range(10_000, 10_000 + len(live_lines))
    )
    for name in ("description", "customer_id", "country"):
        assert {row[name] for row in batch_rows} <= {
            line[name] for line in live_lines
        } - {None}

    values = np.array(
        [[row[name] for row in batch_rows] for name in ("quantity", "unit_price")]
    )
    assert (values.min(), values.max()) == (1, 99)
    assert values.mean(axis=1) == pytest.approx(
        [50, 50], abs=150 / len(live_lines) ** 0.5
    )
    assert abs(np.corrcoef(values)[0, 1]) <= 5 / len(live_lines) ** 0.5

    stream_rows = collect_dicts(
        synthetic.synthesize_stream(spark, medium_data), "row_no"
    )
    assert all(
        start_time <= row.pop("current_ts") / 1000 <= time.time() for row in stream_rows
    )
    assert stream_rows == batch_rows


def test_producers_resume_deterministically_with_incremented_generation(spark, output):
    rules = {"number": Sequence(7), "draw": Range(0, 10**9), "name": Choice((None,))}

    def produce(subdir, **options):
        table = send_generated_messages(
            spark, f"{output}/{subdir}", rules, tasks=2, messages_per_task=3, **options
        )
        return [
            (
                {header["name"]: header["number"] for header in row["headers"]},
                row["record_key"],
                brute_force.decode_avro(row["payload"], 23, [int, int, str]),
            )
            for row in collect_dicts(table.read(), "message_id")
        ]

    assert (
        len(produce("stopped", messages_per_batch=2, key_field="name", max_batches=1))
        == 4
    )
    headers, keys, records = zip(
        *produce("stopped", messages_per_batch=5, key_field="name")
    )
    assert list(headers) == [
        {
            "task.id": task,
            "task.generation": iteration // 2,
            "current.iteration": iteration,
        }
        for iteration in range(3)
        for task in range(2)
    ]
    numbers, random_values, names = zip(*records)
    assert (
        numbers == (7, 7, 8, 8, 9, 9)
        and len(set(random_values)) == 6
        and names == keys == ("null",) * 6
    )
    assert [message[1:] for message in produce("whole", messages_per_batch=3)] == [
        (None, r) for r in records
    ]
    with pytest.raises(ValueError, match="key field"):
        produce("refused", messages_per_batch=1, key_field="absent")


def test_generated_traffic_includes_every_iteration_of_every_task(spark, small_data):
    messages_per_task = -(-len(read_parquet_rows(small_data, "live_lines")) // 10)
    start_time = time.time()
    rows = sorted(synthetic.generated_traffic_stream(spark, small_data).collect())
    assert [row[:3] for row in rows] == [
        (task, iteration, int(iteration >= messages_per_task / 2))
        for task in range(10)
        for iteration in range(messages_per_task)
    ]
    for row in rows:
        assert row.record_key == row.customer_id
        assert row.invoice_no == 10_000 + row.current_iteration
        assert start_time <= row.current_ts / 1000 <= time.time()
