import io
import json
import math
from functools import partial

import numpy as np
import pytest

from tests.samples import live_line, push
from tests.support import collect_dicts, make_df
from tillflow.models import supplied
from tillflow.models.segments import (
    Centroid,
    SegmentModel,
    UnknownModelError,
    model_registry,
)
from tillflow.operators.scoring import get_latest_pushes, score_lines
from tillflow.plans import scoring
from tillflow.queries import scoring as queries
from tillflow.schemas import FEATURE_PUSHES, LIVE_LINES, MODEL_INPUTS
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import read_table
from tillflow.streaming import scoring as streams
from tillflow.streaming.replay import Feed, replay
from tillflow.streaming.segments import start_segment_changes


def make_mean_amount_model(**centroids):
    """Build a model that segments by mean amount only. ``s3=10`` centres segment 3 on 10."""
    return SegmentModel(
        Centroid(int(name[1:]), (mean, *[0] * 5)) for name, mean in centroids.items()
    )


MODEL = make_mean_amount_model(s1=0, s2=10, s3=20)


def column(df, name, order_by="event_id"):
    return [row[name] for row in collect_dicts(df, order_by)]


def test_assigns_ties_to_lowest_segment_and_non_finite_rows_to_zero(spark):
    means = [5.0, 5.1, 99.0, math.nan, math.inf, 1e200]
    pushes_df = make_df(
        spark,
        FEATURE_PUSHES,
        [push(n, mean_amount=mean) for n, mean in enumerate(means)],
    )
    model = make_mean_amount_model(s9=10, s4=10, s2=0, s1=math.nan)
    assert column(model.assign(pushes_df), "segment", "push_id") == [2, 4, 4, 0, 0, 0]


def test_scores_each_line_once_with_latest_push_or_zero_defaults(spark, any_size):
    latest_push = push(2, pushed_ms=9, mean_amount=11.0, sum_amount=math.nan)
    pushes = [push(3, pushed_ms=1), latest_push, latest_push, push(1, pushed_ms=9)]
    customers = ["1"] * 12 + [" 1", None]
    live_df = make_df(
        spark,
        LIVE_LINES,
        [live_line(n, customer_id=c) for n, c in enumerate(customers)],
    )
    features_df = get_latest_pushes(make_df(spark, FEATURE_PUSHES, pushes))
    rows = collect_dicts(score_lines(live_df, features_df, MODEL), "event_id")
    assert [(row["line_count"], row["prediction"]) for row in rows] == [(2, 2)] * 12 + [
        (0, 1)
    ] * 2
    assert math.isnan(rows[0]["sum_amount"])


def test_request_is_null_when_features_are_not_json_serializable(spark):
    pushes_df = make_df(spark, FEATURE_PUSHES, [push(1, categ_2=-math.inf)])
    row = scoring.build_model_requests(
        make_df(spark, LIVE_LINES, [live_line(1)]), pushes_df
    ).first()
    assert row.request is None and row.feature_vector[3] == -math.inf


def test_saving_model_replaces_all_its_centroids(spark, output):
    registry = model_registry(spark, output)
    MODEL.save(registry, "a")
    MODEL.save(registry, "b")
    make_mean_amount_model(s2=5).save(registry, "a")
    models_df = read_table(spark, output)
    assert (
        SegmentModel.named(models_df, "a").centres
        == make_mean_amount_model(s2=5).centres
    )
    assert SegmentModel.named(models_df, "b").centres == MODEL.centres
    with pytest.raises(UnknownModelError, match="'c'"):
        streams.RegisteredModel(spark, output, "c")


def test_running_scoring_job_picks_up_new_features_and_models(spark, output):
    store = KeyedTable(spark, f"{output}/store", ["customer_id"])
    registry = model_registry(spark, f"{output}/models")

    def publish_and_send(event_id, mean, model):
        store.upsert(make_df(spark, FEATURE_PUSHES, [push(event_id, mean_amount=mean)]))
        model.save(registry, "live")
        line_df = make_df(spark, LIVE_LINES, [live_line(event_id)])
        line_df.coalesce(1).write.parquet(f"{output}/inbox", mode="append")

    publish_and_send(1, 0.0, MODEL)
    live_df = spark.readStream.schema(LIVE_LINES).parquet(f"{output}/inbox")
    model = streams.RegisteredModel(spark, registry.path, "live")
    query = streams.start_scoring(
        live_df, store.path, model, output, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        publish_and_send(2, 30.0, make_mean_amount_model(s1=0, s7=30))
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(read_table(spark, f"{output}/predictions"), "prediction") == [1, 7]


def test_online_store_ignores_stale_and_duplicate_pushes(spark, output):
    arrivals = [push(5, pushed_ms=9), push(4, pushed_ms=9), push(6, pushed_ms=1)]
    pushes_df = make_df(
        spark,
        FEATURE_PUSHES,
        [row | {"shard": n} for n, row in enumerate(arrivals)] * 2,
    )
    replay(
        partial(streams.start_online_store, output=output),
        Feed(pushes_df, "shard"),
        deliveries=3,
    )
    assert column(read_table(spark, f"{output}/store"), "push_id", "push_id") == [5]


def test_segment_changes_ignore_stale_pushes_and_late_duplicates(
    spark, any_size, output
):
    arrivals = [
        (1, 5, 0),
        (2, 4, 20),
        (3, 5, 10),
        (4, 6, 11),
        (3, 5, 10),
        (5, 3, 0),
        (6, 7, 20),
    ]
    rows = [
        push(push_id, pushed_ms=time_ms, mean_amount=float(mean), shard=n)
        for n, (push_id, time_ms, mean) in enumerate(arrivals)
    ]
    job = partial(start_segment_changes, model=MODEL, output=output)
    replay(job, Feed(make_df(spark, FEATURE_PUSHES, rows * 2), "shard"))
    changes = collect_dicts(read_table(spark, f"{output}/changes"), "push_id")
    transitions = [
        (row["push_id"], row["from_segment"], row["to_segment"]) for row in changes
    ]
    assert transitions == [(1, None, 1), (3, 1, 2), (6, 2, 3)]


def test_baseline_numpy_model_scores_every_line(spark, small_data):
    expected = []
    for mean, *amounts in column(
        queries.model_requests(spark, small_data), "feature_vector"
    ):
        top_category = amounts.index(max(amounts))
        expected.append(
            top_category + (6 if mean >= 50 else 1) if max(amounts) > 0 else 0
        )
    assert (
        column(queries.score_with_supplied_model(spark, small_data), "prediction")
        == expected
    )


def predict_with_custom_model(spark, model):
    pushes = [push(1, "a", mean_amount=7.0), push(2, "b", mean_amount=math.nan)]
    lines = [live_line(n, customer_id=c) for n, c in enumerate(["a", "a", "b", None])]
    features_df = get_latest_pushes(
        make_df(spark, FEATURE_PUSHES, pushes), MODEL_INPUTS
    )
    scored_df = scoring.predict_per_customer(
        make_df(spark, LIVE_LINES, lines), features_df, model
    )
    return column(scored_df, "prediction")


def test_remote_model_retries_and_decodes_response(spark):
    calls = []

    # Mock model server that fails once, then predicts the mean amount plus one.
    def mock_send(request, timeout):
        calls.append(request)
        if len(calls) == 1:
            raise ConnectionResetError
        assert request.get_header("Host") == "segments.example"
        means = [int(instance[0]) for instance in json.loads(request.data)["instances"]]
        return io.StringIO(json.dumps({"predictions": np.eye(12, k=1)[means].tolist()}))

    model = supplied.remote_model(
        "http://models.example", {"Host": "segments.example"}, send=mock_send
    )
    assert predict_with_custom_model(spark, model) == [8, 8, 0, 1]


def test_job_fails_when_model_returns_too_few_outputs(spark):
    with pytest.raises(Exception, match="fewer than 11"):
        predict_with_custom_model(
            spark, supplied.numpy_model(lambda: lambda inputs: inputs * 0)
        )


@pytest.mark.parametrize("value", ["null", "true", '"1"', "NaN"])
def test_job_fails_when_remote_response_is_not_numeric(spark, value):
    # Mock model server that returns invalid predictions.
    def mock_send(request, timeout):
        predictions = [f"[{', '.join([value] * 11)}]"] * len(
            json.loads(request.data)["instances"]
        )
        return io.StringIO(f'{{"predictions": [{", ".join(predictions)}]}}')

    with pytest.raises(Exception, match="did not return 11 numbers"):
        predict_with_custom_model(
            spark, supplied.remote_model("http://models.example", send=mock_send)
        )


def test_lagging_lines_use_features_as_of_their_event_time(spark, any_size, output):
    hour_ms = 3_600_000
    pushes = [
        push(n, pushed_ms=time_ms)
        for n, time_ms in enumerate([1000, 2001, 5 * hour_ms], 1)
    ]
    arrivals = [
        (1, 2000),
        (1, 2001),
        (1, hour_ms),
        (2, hour_ms - 1),
        (3, hour_ms - 2),
        (3, 1500),
    ]
    lines = [
        live_line(n, shard=batch, current_ts=time_ms)
        for n, (batch, time_ms) in enumerate(arrivals)
    ]
    replay(
        partial(streams.start_fresh_scoring, model=MODEL, output=output),
        Feed(make_df(spark, LIVE_LINES, lines), "shard"),
        Feed(make_df(spark, FEATURE_PUSHES, pushes * 2), "shard"),
        ends=[0, 1, 2],
    )
    assert column(read_table(spark, f"{output}/predictions"), "push_id") == [
        1,
        2,
        2,
        2,
        2,
        None,
    ]
    assert column(read_table(spark, f"{output}/late_lines"), "current_ts") == [1500]
    assert column(
        read_table(spark, f"{output}/state/pushes"), "push_id", "push_id"
    ) == [2, 3]
