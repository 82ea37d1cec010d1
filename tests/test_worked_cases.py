"""Test report ties and boundary conditions against hand-computed results on small sample tables."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.samples import live_line, push, raw_line, make_scoring_record, write_tables
from tests.support import assert_same_rows, at, collect_dicts
from tillflow.queries import features, lines, monitoring, scoring

CATEGORY_ENTRIES = [
    (1, "MUG", "3"),
    (2, "LAMP", "4"),
    (3, "RUG", "nan"),
    (4, "POT", "0"),
]
DAY, HOUR = 86_400_000, 3_600_000


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and compare the selected columns, ignoring row order."""

    def assert_query_result(query, columns, expected, **tables):
        result_df = query(
            spark, write_tables(tmp_path, category_entries=CATEGORY_ENTRIES, **tables)
        )
        names = columns.split()
        assert_same_rows(
            collect_dicts(result_df.select(*names)),
            [dict(zip(names, row)) for row in expected],
        )

    return assert_query_result


def mean(push_id, amount, customer_id="1", time=0, **fields):
    return push(push_id, customer_id, time, mean_amount=float(amount), **fields)


def test_training_set_uses_lines_that_arrived_by_label_time(check):
    check(
        features.churn_training_set,
        "label_id churn line_id line_count sum_amount",
        [
            (1, 0, None, 0, 0.0),
            (2, 1, 2, 2, 7.5),
            (3, 0, 3, 3, 15.0),
            (6, 1, None, 0, 0.0),
        ],
        invoice_lines=[
            raw_line(1, arrived_at=at(10)),
            raw_line(2, arrived_at=at(10)),
            raw_line(3, arrived_at=at(10.001), invoice_date="1960-01-01 00:00:00"),
        ],
        churn_labels=[
            (1, "1", at(9.999), 0),
            *[(2, "1", at(10), 1)] * 2,
            (3, "1", at(999 * DAY), 0),
            (4, "1", at(10), None),
            (5, "1", at(10), 2),
            (6, " 1", at(10), 1),
        ],
    )


def test_snapshots_cut_off_at_midnight_and_forward_fill_inactive_customers(check):
    january, february, march = (date(1970, month, 1) for month in (1, 2, 3))
    check(
        features.month_end_feature_snapshots,
        "customer_id month_start line_id new_rows line_count",
        [
            ("1", january, 2, 2, 2),
            ("1", february, 2, 0, 2),
            ("1", march, 2, 0, 2),
            ("2", february, 3, 1, 1),
            ("2", march, 4, 1, 2),
        ],
        invoice_lines=[
            *[raw_line(n, arrived_at=at(31 * DAY - 0.001)) for n in (1, 2)],
            raw_line(3, arrived_at=at(31 * DAY), customer_id="2"),
            raw_line(4, arrived_at=at(59 * DAY), customer_id="2"),
        ],
    )


def test_training_serving_skew_uses_only_common_customers(check):
    check(
        lambda *args: features.training_serving_skew(*args).filter(
            "feature LIKE '%m_amount'"
        ),
        "customers training_mean serving_mean mean_abs_gap",
        [(2, 5.0, 4.0, 2.0)],
        invoice_lines=[
            raw_line(n, customer_id=customer_id, unit_price=price)
            for n, (customer_id, price) in enumerate(
                [("a", "3"), ("b", "7"), ("c", "99")]
            )
        ],
        live_lines=[
            live_line(n, customer_id=customer_id) for n, customer_id in enumerate("abd")
        ],
    )


# One line per outcome; each invalid line also fails the lower-priority validation checks.
VALIDATION_LINES = [
    raw_line(1, customer_id="null", quantity="x"),
    raw_line(2, quantity="x", unit_price="y", invoice_date="z"),
    raw_line(3, unit_price="y", invoice_date="z"),
    raw_line(4, invoice_date="z"),
    raw_line(5, description="RUG ", quantity="0"),
    raw_line(6, description="MUG"),
    raw_line(7, stock_code="B", arrived_at=at(DAY - 0.001)),
    raw_line(8, stock_code="B", arrived_at=at(DAY)),
]


def test_each_line_gets_first_matching_outcome(check):
    outcomes = (
        "missing bad_quantity bad_price bad_date closed uncategorized emitted".split()
    )
    expected = [(date(1970, 1, 1), outcome, 1, 1 / 7) for outcome in outcomes]
    expected.append((date(1970, 1, 2), "emitted", 1, 1.0))
    columns = "arrival_date outcome lines share"
    check(lines.line_outcome_report, columns, expected, invoice_lines=VALIDATION_LINES)


def test_quarantined_lines_include_invalid_value(check):
    expected = [(2, "bad_quantity", "x"), (3, "bad_price", "y"), (4, "bad_date", "z")]
    expected.append((6, "uncategorized", "RUG "))
    check(
        features.quarantined_lines,
        "line_id reason faulty_text",
        expected,
        invoice_lines=VALIDATION_LINES,
    )


def test_uncategorized_descriptions_include_only_open_positions(check):
    purchases = [
        ("RUG", "1", "a"),
        ("\tRUG ", "1", "b"),
        (" ", "1", "a"),
        ("mug", "1", "a"),
        ("X", "-1", "a"),
    ]
    check(
        lines.uncategorized_descriptions,
        "lookup_key reason lines customers first_line_id",
        [
            ("RUG", "not_integer", 2, 2, 0),
            ("", "absent", 1, 1, 2),
            ("mug", "absent", 1, 1, 3),
        ],
        invoice_lines=[
            raw_line(
                n,
                stock_code=str(n),
                description=text,
                quantity=quantity,
                customer_id=customer_id,
            )
            for n, (text, quantity, customer_id) in enumerate(purchases)
        ],
    )


def test_whitespace_padding_causes_mismatch_unless_category_is_zero(check):
    sales = [
        ("LAMP", 1),
        ("LAMP ", 3),
        ("LAMP ", 4),
        ("LAMP ", 0),
        (" POT", 1),
        ("RUG", 1),
        ("null", 1),
    ]
    check(
        lines.category_lookup_mismatch,
        "description serving_category training_category lines customers amount",
        [("LAMP ", 0, 4, 2, 1, 14), ("RUG", 0, None, 1, 1, 2)],
        live_lines=[
            live_line(n, description=text, quantity=q)
            for n, (text, q) in enumerate(sales)
        ],
    )


# One item with no stock code that starts with a cancellation, closes and reopens, plus three others.
TRANSACTION_LINES = [
    raw_line(1, stock_code=None, quantity="-2", unit_price="0.1", invoice_no=None),
    raw_line(2, stock_code=None, quantity="2", unit_price="0.2"),
    raw_line(3, stock_code=None, quantity="1", unit_price="0.1"),
    raw_line(4, stock_code="", quantity="0"),
    raw_line(5, stock_code="A", quantity="-3", customer_id="2"),
    raw_line(6, stock_code="A", quantity="2", customer_id="3"),
    raw_line(7, stock_code="B", quantity="0", customer_id="3"),
]


def test_true_spend_uses_unit_price_of_each_line(check):
    check(
        lines.running_true_spend,
        "line_id amount line_count min_amount max_amount sum_amount",
        [
            (1, -0.2, 1, -0.2, 0.0, -0.2),
            (2, 0.4, 2, -0.2, 0.4, 0.2),
            (3, 0.1, 3, -0.2, 0.4, 0.3),
            (4, 0.0, 4, -0.2, 0.4, 0.3),
        ],
        invoice_lines=TRANSACTION_LINES[:4],
    )


def test_positions_retain_first_line_attributes_and_can_reopen(check):
    first_line_values = (None, Decimal("0.1000"))
    check(
        lines.item_positions,
        "line_id invoice_no unit_price bought canceled is_open",
        [
            (1, *first_line_values, 0, 2, False),
            (2, *first_line_values, 2, 2, False),
            (3, *first_line_values, 3, 2, True),
            (4, "100", Decimal("2.5000"), 0, 0, False),
        ],
        invoice_lines=TRANSACTION_LINES[:4],
    )


def test_cancellation_rate_can_exceed_one_or_be_null(check):
    check(
        lines.product_cancellations,
        "stock_code open_positions closed_positions overcanceled_positions cancel_rate",
        [("A", 1, 0, 1, 1.5), ("B", 0, 1, 0, None)],
        invoice_lines=TRANSACTION_LINES,
    )


def test_reconciliation_uses_only_main_topic(check):
    records = [
        (1, "predictions"),
        (2, "predictions"),
        (2, "predictions"),
        (3, "predictions_shadow"),
    ]
    records += [(9, "predictions"), (9, "predictions"), (None, "predictions")]
    check(
        monitoring.scoring_reconciliation,
        "event_id status records first_record_id last_record_id",
        [
            (2, "repeated", 2, 1, 2),
            (3, "unscored", 0, None, None),
            (9, "unknown", 2, 4, 5),
        ],
        live_lines=[live_line(n) for n in (1, 2, 3)],
        scoring_log=[
            make_scoring_record(n, 0, event_id=e, topic=t)
            for n, (e, t) in enumerate(records)
        ],
    )


def test_grace_period_cutoff_has_millisecond_precision(check):
    times_ms = [119_999, 0, 120_000, 59_999, 60_000, 360_000, 0]
    check(
        monitoring.late_loss_by_grace,
        "grace_minutes records dropped windows_hit",
        [(0, 7, 4, 2), (1, 7, 2, 1), (5, 7, 1, 1), (15, 7, 0, 0), (30, 7, 0, 0)],
        scoring_log=[make_scoring_record(n, time) for n, time in enumerate(times_ms)],
    )


def test_latency_windows_floor_to_minute_and_require_both_timestamps(check):
    records = [(-1, 5), (0, 4), (59_999, -1), (60_000, 2), (None, 9)]
    check(
        monitoring.latency_by_minute,
        "window_start records latency_sum latency_mean",
        [(at(-60_000), 1, 5, 5.0), (at(0), 2, 3, 1.5), (at(60_000), 1, 2, 2.0)],
        scoring_log=[
            *[make_scoring_record(n, *record) for n, record in enumerate(records)],
            make_scoring_record(9, 0, prediction_ts=None),
        ],
    )


def test_unnamed_models_and_invalid_responses_are_grouped_separately(check):
    segment_2_reply = '{"predictions": [[1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0]]}'
    records = [
        (None, segment_2_reply, 0, 4),
        ("", segment_2_reply, 0, -2),
        ("", segment_2_reply, -1, 99),
        (None, "error", None, 1),
    ]
    check(
        monitoring.latency_by_model_segment,
        "model_name segment records share timed latency_mean latency_max",
        [("", 2, 3, 0.75, 2, 1.0, 4), ("", -1, 1, 0.25, 0, None, None)],
        scoring_log=[
            make_scoring_record(n, *timings, model_name=name, reply=reply)
            for n, (name, reply, *timings) in enumerate(records)
        ],
    )


# Two pushes tie at 10 ms, a third comes a microsecond after 20 ms, and all are delivered twice.
POINT_IN_TIME_TABLES = {
    "feature_pushes": [
        mean(5, 0, time=10),
        mean(6, 15, time=10),
        mean(1, 16, time=20.001),
    ]
    * 2,
    "live_lines": [
        *map(live_line, (9, 10, 20, 21)),
        live_line(60_000, customer_id=None),
    ],
}
AS_OF_CASES = [
    (9, None, 1.0),
    (10, 6, 2.0),
    (20, 6, 2.0),
    (21, 1, 3.0),
    (60_000, None, 1.0),
]


def test_replay_compares_as_of_and_latest_predictions(check):
    expected_latest = [
        (3.0, True),
        (3.0, True),
        (3.0, True),
        (3.0, False),
        (1.0, False),
    ]
    columns = "event_id push_id prediction latest_prediction differs"
    check(
        scoring.replay_predictions_asof,
        columns,
        map(tuple.__add__, AS_OF_CASES, expected_latest),
        **POINT_IN_TIME_TABLES,
    )


def test_fresh_scoring_ignores_pushes_after_event_time(check):
    check(
        scoring.fresh_feature_scoring_stream,
        "event_id push_id prediction",
        AS_OF_CASES,
        **POINT_IN_TIME_TABLES,
    )


def test_feature_age_uses_push_time_truncated_to_milliseconds(check):
    expected = [(at(0), 4, 1, 11 / 3, 10), (at(60_000), 1, 1, None, None)]
    columns = "window_start lines without_features mean_age_ms max_age_ms"
    check(scoring.feature_staleness, columns, expected, **POINT_IN_TIME_TABLES)


CUSTOMER_PUSHES = [
    mean(1, 20, "a"),
    mean(2, 5, "a", sum_amount=1.0),
    mean(3, 1, "b", sum_amount=2.0),
    mean(4, 99, "c"),
]


def test_profiles_include_empty_segments(check):
    expected = [
        (1, 2, 2 / 3, 3.0, 3.0),
        (2, 0, 0.0, 0.0, None),
        (3, 1, 1 / 3, 0.0, 99.0),
    ]
    columns = "segment customers share total_amount mean_amount"
    check(
        scoring.segment_profiles, columns, expected, feature_pushes=CUSTOMER_PUSHES * 2
    )


def test_model_comparison_breaks_ties_by_lowest_segment_and_ignores_unknown_customers(
    check,
):
    check(
        scoring.compare_models,
        "current_segment candidate_segment customers lines",
        [(1, 1, 2, 2), (3, 2, 1, 0)],
        feature_pushes=CUSTOMER_PUSHES,
        live_lines=[
            live_line(n, customer_id=customer_id)
            for n, customer_id in enumerate(["a", "a", "z", None])
        ],
    )


def test_transitions_order_by_time_then_id_and_ignore_duplicates(check):
    pushes = [
        mean(9, 0, time=1),
        mean(2, 0, time=2),
        mean(3, 10, time=2),
        mean(4, 20, "alone"),
    ]
    pushes += [mean(5, 0, "2"), mean(6, 10, "2")]
    columns = "from_segment to_segment transitions customers share"
    expected = [(1, 1, 1, 1, 1 / 3), (1, 2, 2, 2, 2 / 3)]
    check(scoring.segment_transitions, columns, expected, feature_pushes=pushes * 2)


def test_live_scoring_uses_features_from_current_or_previous_purchase(check):
    quantities = [-1, 1, 0, 9]
    check(
        scoring.live_features_and_scores_stream,
        "event_id feature_event_id line_count mean_amount prediction",
        [
            (0, None, 0, 0.0, 1.0),
            (1, 1, 1, 4.0, 1.0),
            (2, 1, 1, 4.0, 1.0),
            (3, 3, 2, 20.0, 3.0),
            (4, None, 0, 0.0, 1.0),
        ],
        live_lines=[
            *[live_line(n, quantity=q) for n, q in enumerate(quantities)],
            live_line(4, customer_id="null"),
        ],
    )


def test_drift_counts_each_customer_once_per_period(check):
    cutoff_ms = datetime(2024, 1, 1, 21, tzinfo=timezone.utc).timestamp() * 1000
    baseline_pushes = [
        mean(n, amount, str(n), cutoff_ms - 1, categ_0=math.nan)
        for n, amount in enumerate([1, 2, 2, 4])
    ]
    recent_pushes = [
        mean(5, 99, "a", cutoff_ms),
        mean(6, 2, "a", cutoff_ms),
        mean(7, 5, "b", cutoff_ms + HOUR - 1),
    ]
    recent_pushes += [
        mean(8, 0, "a", cutoff_ms + HOUR, categ_0=math.inf),
        mean(9, math.inf, "b", cutoff_ms + HOUR, categ_0=math.inf),
    ]
    check(
        lambda *args: scoring.feature_drift(*args).filter(
            "feature IN ('mean_amount', 'categ_0')"
        ),
        "hour_start feature customers hour_mean baseline_customers baseline_mean drift",
        [
            (at(cutoff_ms), "mean_amount", 2, 3.5, 4, 2.25, 0.5),
            (at(cutoff_ms + HOUR), "mean_amount", 1, 0.0, 4, 2.25, 1.0),
            (at(cutoff_ms), "categ_0", 2, 0.0, 0, None, None),
        ],
        feature_pushes=baseline_pushes + recent_pushes,
    )


def test_silhouette_scores_for_pairs_singletons_and_single_segment(check):
    # 0 and 2 share a segment: the squared intra-cluster distance is 4, and the squared
    # nearest-cluster distances are 100 and 64. The candidate model puts all three in one segment.
    pair_score = (0.96 + 0.9375) / 2
    check(
        scoring.segment_separation,
        "model_name segment customers segment_silhouette model_silhouette",
        [
            ("current", 1, 2, pair_score, pair_score * 2 / 3),
            ("current", 2, 1, 0.0, pair_score * 2 / 3),
            ("candidate", 1, 3, 0.0, 0.0),
        ],
        feature_pushes=[
            mean(n, amount, str(n)) for n, amount in enumerate([0, 2, 10, math.nan])
        ],
    )
