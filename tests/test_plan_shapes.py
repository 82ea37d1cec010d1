"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillflow.operators import running
from tillflow.operators.skew import HEAVY_KEY_SETTING
from tillflow.plans.training import compute_current_training_features, training_history
from tillflow.queries import inputs, lines, monitoring, scoring, search
from tillflow.session import stored


def get_query_plan(df, capsys):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        df.explain()
    return capsys.readouterr().out


@pytest.fixture
def training_inputs(spark, medium_data):
    return inputs.load(spark, medium_data, "invoice_lines"), inputs.categories(
        spark, medium_data
    )


def test_training_windows_share_one_shuffle(training_inputs, capsys):
    plan = get_query_plan(training_history(*training_inputs), capsys)
    assert plan.count("Window [") == 3
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert "Python" not in plan


def test_hot_key_is_sliced_without_duplicating_plan(
    spark, training_inputs, capsys, monkeypatch
):
    plans = []

    def capture_plan_and_store(df, purpose):
        plans.append(get_query_plan(df, capsys))
        return stored(df, purpose)

    monkeypatch.setattr(running, "stored", capture_plan_and_store)
    raw_df, mapping = training_inputs
    raw_df = raw_df.withColumn(
        "customer_id", F.expr("if(hash(line_id) % 3 = 0, 'heavy', customer_id)")
    )
    with settings(spark, {HEAVY_KEY_SETTING: 100}):
        plans.append(get_query_plan(training_history(raw_df, mapping), capsys))
    nodes = [line for plan in plans for line in plan.splitlines()]
    assert sum("FileScan" in node and "invoice_lines" in node for node in nodes) == 2
    windows = [node.rpartition("], [")[0] for node in nodes if "Window [" in node]
    assert len(windows) == 9 and sum("_slice" not in window for window in windows) == 3


def test_late_flags_sort_sliced_topic_only_once(spark, medium_data, capsys):
    with settings(spark, {HEAVY_KEY_SETTING: 100}):
        plan = get_query_plan(monitoring.flag_late_records(spark, medium_data), capsys)
    windows = [
        node for node in plan.splitlines() if "Window [" in node and "record_id" in node
    ]
    assert len(windows) == 2 and all("_slice" in window for window in windows)
    assert plan.count("FileScan") == 3


def test_current_features_use_window_only_for_item_positions(training_inputs, capsys):
    assert (
        get_query_plan(
            compute_current_training_features(*training_inputs), capsys
        ).count("Window [")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        search.feature_search,
        scoring.replay_predictions_asof,
        scoring.compare_models,
        scoring.segment_profiles,
        monitoring.late_loss_by_grace,
        lines.line_outcome_report,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_forced_broadcast(
    spark, small_data, capsys, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(query(spark, small_data), capsys)
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan)


def test_distances_are_excluded_from_whole_stage_codegen(spark, small_data, capsys):
    pushes_df = inputs.load(spark, small_data, "feature_pushes")
    plan = get_query_plan(
        inputs.load_segment_model(spark, small_data).predict(pushes_df), capsys
    )
    [distance_node] = [line for line in plan.splitlines() if "AS _squares" in line]
    assert not re.search(r"\*\(\d+\) Project", distance_node)


def test_scans_push_down_filters_and_prune_columns(spark, small_data, capsys):
    plan = get_query_plan(monitoring.scoring_reconciliation(spark, small_data), capsys)
    assert "EqualTo(topic,predictions)" in plan
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "record_id:bigint,topic:string,event_id:bigint",
        "event_id:bigint",
    }
