import json
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import brute_force, samples
from tests.samples import live_line, make_scoring_record
from tests.support import assert_same_rows, at, collect_dicts, make_df
from tillflow.operators.event_time import flag_late
from tillflow.plans import monitoring
from tillflow.schemas import LIVE_LINES, SCORING_LOG
from tillflow.sources.tables import read_table
from tillflow.streaming import monitoring as streams
from tillflow.streaming.replay import Feed, replay

RECORDS = samples.make_dirty_scoring_records(150)
EXPECTED_LATE_FLAGS = brute_force.compute_late_flags(RECORDS)


def test_grace_period_worked_example(spark, output):
    arrivals = [
        (10_000, 20),
        (59_999, 40),
        (359_999, 10),
        (20_000, 30),
        (360_000, 5),
        (30_000, 99),
    ]
    records = [
        make_scoring_record(n, *arrival)
        for n, arrival in enumerate([*arrivals, (60_000, -4)])
    ]
    windows_df = monitoring.write_latency_windows(
        make_df(spark, SCORING_LOG, records), output
    ).read()

    def collect_report(start, end):
        report = monitoring.build_latency_report(windows_df, start, end).collect()
        assert [row.window_rank for row in report] == list(range(1, len(report) + 1))
        return [json.loads(row.body) for row in report]

    assert collect_report(0, 0) == [
        {"timestamp": "1970-01-01T00:00:00Z", "count": 3, "sum": 90, "avgTime": 30},
    ]
    assert [window["sum"] for window in collect_report("1", "300000")] == [-4, 10]
    assert len(collect_report(-(2**63), 2**63 - 1)) == 4
    for invalid_bound in (None, "", " ", "noon", "1.5"):
        with pytest.raises(ValueError, match="epoch milliseconds"):
            collect_report(0, invalid_bound)


def test_late_flags_match_brute_force(spark, any_size):
    assert {flag["time_source"] for flag in EXPECTED_LATE_FLAGS} == {
        "payload",
        "record",
        "shard",
        "clock",
    }
    flagged_df = flag_late(make_df(spark, SCORING_LOG, RECORDS[::-1]))
    assert_same_rows(
        collect_dicts(flagged_df.select(*EXPECTED_LATE_FLAGS[0])), EXPECTED_LATE_FLAGS
    )


@pytest.mark.parametrize("saved, reached", [(None, 900_000), (5, 7)])
def test_stream_time_advances_to_arrival_time_only_for_unseen_shard(
    spark, any_size, saved, reached
):
    records = [make_scoring_record(n, n) | {"shard": 0} for n in range(8)]
    records[2] |= {"shard": 1, "current_ts": -1}
    arrival_time = F.timestamp_millis(F.lit(900_000))
    log_df = make_df(spark, SCORING_LOG, records).withColumn("arrived_at", arrival_time)
    shard_times = [(records[2]["topic"], 1, saved)]
    shard_times_df = saved and make_df(
        spark, "topic string, shard int, event_ms long", shard_times
    )
    flags = collect_dicts(flag_late(log_df, clocks=shard_times_df), "record_id")
    assert (flags[2]["event_ms"], flags[-1]["stream_ms"]) == (saved or 900_000, reached)
    assert [flag["is_late"] for flag in flags] == [False] * 3 + [saved is None] * 5


def test_latency_monitor_is_exact_across_batch_boundaries(spark, any_size, output):
    latencies = defaultdict(list)
    for record, flag in zip(RECORDS, EXPECTED_LATE_FLAGS):
        is_counted = not flag["is_late"] and record["current_ts"] is not None
        if is_counted and record["topic"] == "predictions":
            latencies[flag["window_start"]].append(
                record["prediction_ts"] - record["current_ts"]
            )

    start_query = partial(
        streams.start_latency_monitor,
        root=output,
        job_name="main",
        topics=["predictions"],
    )
    replay(
        start_query,
        Feed(make_df(spark, SCORING_LOG, RECORDS), "record_id"),
        deliveries=3,
    )
    windows = collect_dicts(read_table(spark, f"{output}/main/windows"), "window_start")
    assert [tuple(row.values()) for row in windows] == [
        ("predictions", start, len(values), sum(values), sum(values) / len(values))
        for start, values in sorted(latencies.items())
    ]


def test_watermark_monitor_honors_grace_period_and_evicts_closed_windows(spark, output):
    records = [
        make_scoring_record(n, event_ms)
        for n, event_ms in enumerate([1, 359_999, 2, 360_000, 3, -1])
    ]
    queries = []

    def start_query(stream_df):
        queries.append(streams.start_latency_windows(stream_df, output))
        return queries[-1]

    replay(
        start_query,
        Feed(make_df(spark, SCORING_LOG, records), "record_id"),
        deliveries=3,
    )
    windows = collect_dicts(read_table(spark, f"{output}/windows"), "window_start")
    assert [(row["window_start"], row["records"]) for row in windows] == [
        (at(0), 2),
        (at(300_000), 1),
        (at(360_000), 1),
    ]
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 2


def test_unscored_alerts_use_inclusive_time_bounds(spark, output):
    on_time_by_delay = {
        -0.001: False,
        0: True,
        150_000: True,
        300_000: True,
        300_000.001: False,
    }
    cases = [
        (sent_ms, delay)
        for sent_ms in (600_000, 749_999, 750_000, 2_000_001)
        for delay in on_time_by_delay
    ]
    lines = [live_line(n, current_ts=sent_ms) for n, (sent_ms, _) in enumerate(cases)]
    lines.append(live_line(99, current_ts=3_000_000, customer_id=None))
    lines.append(live_line(100, current_ts=-900_000))
    records = [
        make_scoring_record(n, None, event_id=n, arrived_at=at(sent_ms + delay))
        for n, (sent_ms, delay) in enumerate(cases)
    ]
    records.append(
        make_scoring_record(98, None, event_id=None, arrived_at=at(3_000_001))
    )
    records.append(
        make_scoring_record(
            99, None, event_id=99, arrived_at=at(3_000_001), topic="shadow"
        )
    )
    queries = []

    def start_query(live_df, log_df):
        queries.append(streams.start_unscored_alerts(live_df, log_df, output))
        return queries[-1]

    replay(
        start_query,
        Feed(make_df(spark, LIVE_LINES, lines), "current_ts"),
        Feed(make_df(spark, SCORING_LOG, records), "unix_millis(arrived_at)"),
        deliveries=3,
        in_step=True,
        at_end=lambda: streams.advance_watermark(spark, output, 3_600_000),
    )
    expected = [
        (n, at(sent_ms + 300_000))
        for n, (sent_ms, delay) in enumerate(cases)
        if not on_time_by_delay[delay]
    ]
    expected += [(99, at(3_300_000)), (100, at(-600_000))]
    alerts = collect_dicts(streams.read_alerts(spark, output), "event_id")
    assert [(row["event_id"], row["deadline"]) for row in alerts] == expected
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 1


def test_line_arriving_after_deadline_is_recorded_as_late(spark, output):
    arrivals = [(0, 3_600_000), (1, 3_600_001), (2, 1000), (2, 3_500_000)]
    lines = [
        live_line(n, shard=batch, current_ts=event_ms)
        for n, (batch, event_ms) in enumerate(arrivals)
    ]
    replay(
        lambda live_df, log_df: streams.start_unscored_alerts(live_df, log_df, output),
        Feed(make_df(spark, LIVE_LINES, lines), "shard"),
        Feed(make_df(spark, SCORING_LOG, []), "shard"),
        ends=[0, 1],
        at_end=lambda: streams.advance_watermark(spark, output, 7_200_000),
    )
    assert sorted(
        row.event_id for row in streams.read_alerts(spark, output).collect()
    ) == [0, 1, 3]
    assert [
        row.event_id for row in read_table(spark, f"{output}/late_lines").collect()
    ] == [2]


def test_replies_are_decoded_or_flagged_invalid(spark):
    def make_reply(*values, suffix=""):
        joined_values = ", ".join([*values, *["0"] * (11 - len(values))])
        return f'{{"predictions": [[{joined_values}]{suffix}]}}'

    valid_replies = {
        make_reply("0", "1", "1.0", "10e-1"): (3, 3),
        make_reply("0.9", "1e999", "1.00000000000000000001"): (1, 2),
        make_reply(*["0.5"] * 11, "1", '"x"', suffix=", null"): (0, 0),
    }
    # Synthetic examples of invalid model server responses.
    invalid_replies = [
        None,
        "",
        make_reply("1")[:-1],
        make_reply("1") + "x",
        make_reply("null"),
        make_reply('"1"'),
        make_reply("true"),
    ]
    invalid_replies += [
        make_reply("[1]"),
        make_reply("NaN"),
        make_reply("1").upper(),
        '{"predictions": [[1]]}',
        f"[{make_reply()}]",
    ]
    invalid_replies += [
        '{"predictions": [1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]}',
        '{"error": "not ready"}',
    ]
    replies_df = make_df(
        spark, "reply string", [(text,) for text in [*valid_replies, *invalid_replies]]
    )
    assert {
        row[0]: row[1:] for row in monitoring.decode_replies(replies_df).collect()
    } == {
        **{text: (True, *result) for text, result in valid_replies.items()},
        **dict.fromkeys(invalid_replies, (False, None, None)),
    }
    with pytest.raises(Exception, match="unusable model reply"):
        monitoring.decode_replies(replies_df, strict=True).collect()
