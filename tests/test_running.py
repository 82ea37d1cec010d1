import random

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, collect_dicts, make_df, settings
from tillflow.operators import skew
from tillflow.operators.joins import asof_join, skew_aware_join
from tillflow.operators.running import (
    RunningAggregate,
    select_last_rows,
    get_latest_records,
    add_row_numbers,
    add_running_aggregates,
)
from tillflow.operators.skew import (
    HEAVY_KEY_SETTING,
    SLICE_COLUMN,
    PartitionLayout,
    plan_layout,
)

REDUCERS = {
    "sum": sum,
    "min": min,
    "max": max,
    "first": lambda v: v[0],
    "last": lambda v: v[-1],
}
RUNNING_AGGREGATES = {
    f"{how}_{before}": RunningAggregate(how, "value", before)
    for how in REDUCERS
    for before in (False, True)
}
KEYS = st.sampled_from(["heavy", "heavy", "light", "", None])


@given(
    key_value_pairs=st.lists(
        st.tuples(KEYS, st.none() | st.integers(-9, 9)), min_size=12, max_size=60
    ),
    initial_state=st.dictionaries(KEYS, st.integers(-9, 9)),
)
@example_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
def test_running_aggregates_match_brute_force(
    spark, any_size, key_value_pairs, initial_state
):
    rows = [
        {"key": key, "n": (n - 5) ** 3, "value": value}
        for n, (key, value) in enumerate(key_value_pairs)
    ]
    expected = []
    for index, row in enumerate(rows):
        preceding_values = [initial_state.get(row["key"])] + [
            r["value"] for r in rows[:index] if r["key"] == row["key"]
        ]
        aggregate_values = {}
        for name, aggregate in RUNNING_AGGREGATES.items():
            values = [
                v
                for v in preceding_values + ([] if aggregate.before else [row["value"]])
                if v is not None
            ]
            aggregate_values[name] = REDUCERS[aggregate.how](values) if values else None
        expected.append(row | aggregate_values)

    df = make_df(spark, "key string, n long, value long", rows[::-1])
    state_df = make_df(spark, "key string, value long", list(initial_state.items()))
    state_df = state_df.withColumns(dict.fromkeys(RUNNING_AGGREGATES, F.col("value")))
    result_df = add_running_aggregates(
        df, RUNNING_AGGREGATES, plan_layout(df, ["key"], ["n"]), start=state_df
    )
    assert_same_rows(
        collect_dicts(result_df.select(*df.columns, *RUNNING_AGGREGATES)), expected
    )


def test_hot_key_is_split_across_tasks(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 20000, -1, id % 997) AS key", "id * id AS n"
    )
    with settings(spark, {HEAVY_KEY_SETTING: 1000}):
        layout = plan_layout(df, ["key"], ["n"])
    group_sizes_df = layout.with_slices(df).groupBy(*layout.group(["key"])).count()
    assert len(layout.hot_hashes) == 1
    assert group_sizes_df.agg(F.max("count")).first()[0] < 5_000

    running_counts_df = add_running_aggregates(
        df, {"seen": RunningAggregate("sum", "1L")}, layout, mark_end="end"
    )
    last_rows_df = select_last_rows(running_counts_df, "end", layout, ["key"], ["seen"])
    assert dict(last_rows_df.drop("n").collect()) == dict(
        df.groupBy("key").count().collect()
    )


def test_hot_key_initial_state_is_split_across_tasks(spark):
    df = spark.range(30_000).selectExpr("'heavy' AS key", "id AS part", "id")
    with settings(spark, {HEAVY_KEY_SETTING: 1000}):
        layout = plan_layout(df, ["key"], ["id"])
    shuffle_inputs = []

    class RecordingLayout(PartitionLayout):
        def distribute(self, df):
            shuffle_inputs.append(df)
            return super().distribute(df)

    state_df = df.selectExpr("key", "part", "id AS seen")
    running_counts_df = add_running_aggregates(
        df,
        {"seen": RunningAggregate("sum", "1L")},
        RecordingLayout(**vars(layout)),
        ["key", "part"],
        state_df,
    )
    assert running_counts_df.filter("seen = id + 1").count() == 30_000
    for input_df in shuffle_inputs:
        assert (
            input_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
            < 5_000
        )


def test_input_without_skew_is_not_sliced(spark):
    df = spark.range(60_000).selectExpr("id % 997 AS key", "id")
    with settings(spark, {HEAVY_KEY_SETTING: 1000}):
        assert not plan_layout(df, ["key"], ["id"]).is_split


def test_global_row_numbers_follow_composite_sort_key(spark, any_size):
    rows = [(at(n // 7 / 1000), f'é"{n % 7}') for n in range(70)]
    df = make_df(spark, "time timestamp, name string", rows[::-1])
    numbered_rows = collect_dicts(
        add_row_numbers(df, "n", plan_layout(df, [], ["time", "name"])), "n"
    )
    assert [(row["n"], (row["time"], row["name"])) for row in numbered_rows] == list(
        enumerate(rows)
    )


def test_aggregation_keys_must_include_layout_keys(spark):
    df = spark.range(1).selectExpr("id", "id AS a", "id AS b")
    with pytest.raises(ValueError, match="must include"):
        add_running_aggregates(
            df, RUNNING_AGGREGATES, plan_layout(df, ["a"], ["id"]), keys=["b"]
        )


def test_get_latest_records_does_not_mix_values_across_rows(spark):
    df = make_df(
        spark,
        "key string, n int, value int",
        [(None, 1, 5), (None, 2, None), ("a", 1, 3)],
    )
    assert set(map(tuple, get_latest_records(df, ["key"], ["n"]).collect())) == {
        (None, 2, None),
        ("a", 1, 3),
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_huge, how):
    keys = ["heavy"] * 20 + [None] * 10 + ["absent"] * 10 + ["light", "rare"]
    df = make_df(spark, "id int, key string", list(enumerate(keys)))
    lookup_df = make_df(
        spark,
        "key string, v int",
        [("heavy", 1), ("heavy", 2), ("light", 3), (None, 4)],
    )
    assert_same_rows(
        collect_dicts(skew_aware_join(df, lookup_df, "key", ["id"], how)),
        collect_dicts(df.join(lookup_df, "key", how)),
    )


def test_salt_bucket_count_scales_with_hot_key_size(spark):
    df = spark.range(60_000).selectExpr("if(id < 40000, 0, 1) AS key", "id")
    with settings(spark, {HEAVY_KEY_SETTING: 1000}):
        layout = plan_layout(df, ["key"], ["id"])
    bucket_counts = dict(df.select("key", layout.lanes()).distinct().collect())
    assert (
        1 < bucket_counts[1] < bucket_counts[0]
        and sum(bucket_counts.values()) <= layout.slices
    )


def test_null_sort_key_raises_error(spark, any_size):
    df = spark.range(40).selectExpr("1 AS key", "nullif(id, 7) AS n")
    with pytest.raises(Exception, match="whose n is null"):
        add_row_numbers(df, "number", plan_layout(df, ["key"], ["n"])).collect()


def test_asof_join_matches_brute_force(spark, any_size):
    choice = random.Random(1).choice
    keys = ["heavy"] * 3 + ["a", "b", None]
    times = [at(ms / 1000) for ms in range(-3, 9)]
    events = [
        {"id": n, "key": choice([*keys, "new"]), "time": choice(times)}
        for n in range(80)
    ]
    history = [
        {"key": choice(keys), "since": choice(times), "version": n} for n in range(25)
    ]
    history += history[:1] * 30

    def find_asof_match(event):
        candidates = [
            (row["since"], row["version"])
            for row in history
            if row["key"]
            and row["key"] == event["key"]
            and row["since"] <= event["time"]
        ]
        return dict(zip(("since", "version"), max(candidates, default=(None, None))))

    joined_df = asof_join(
        make_df(spark, "id long, key string, time timestamp", events),
        make_df(spark, "key string, since timestamp, version long", history),
        "key",
        event_time=F.col("time"),
        event_id="id",
        history_time="since",
        history_id="version",
    )
    assert_same_rows(
        collect_dicts(joined_df), [event | find_asof_match(event) for event in events]
    )


def test_slices_are_balanced_when_sample_is_sorted_by_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_SAMPLES_PER_TASK", 100)
    df = spark.range(300_000).selectExpr("'heavy' AS key", "xxhash64(id) AS position")
    layout = skew.plan_layout(df, ["key"], ["position"])
    slice_sizes = [
        size
        for _, size in layout.with_slices(df)
        .groupBy(skew.SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert len(slice_sizes) == layout.slices >= 16 and max(
        slice_sizes
    ) < 3 * 300_000 / len(slice_sizes)
