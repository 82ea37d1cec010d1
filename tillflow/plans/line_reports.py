"""Reports on invoice lines and how the feature pipelines process them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.amounts import line_amount
from tillflow.functions.text import lookup_key
from tillflow.functions.times import utc_date
from tillflow.operators.categories import with_serving_category, with_training_category
from tillflow.operators.cleaning import (
    filter_valid,
    clean_lines,
    drop_missing,
    is_any_missing,
    to_quarantine_records,
)
from tillflow.operators.features import CUSTOMER_KEYS, add_running_stats
from tillflow.operators.positions import ITEM_KEYS, aggregate_final_positions
from tillflow.operators.skew import plan_layout, repartition_small_input
from tillflow.plans.serving import filter_purchases
from tillflow.plans.training import (
    LINE_ORDER,
    compute_line_positions,
    build_training_ledger,
)
from tillflow.schemas import FEATURES


def compute_item_positions(raw_df: DataFrame) -> DataFrame:
    """Return the running item position after each valid line, including closed positions."""
    passthrough_cols = ("invoice_no", "description", "invoice_date", "unit_price")
    positions_df = filter_valid(
        compute_line_positions(
            raw_df, plan_layout(raw_df, ITEM_KEYS, LINE_ORDER), passthrough_cols
        )
    )
    return positions_df.select(
        "line_id", *ITEM_KEYS, *passthrough_cols, "bought", "canceled", "is_open"
    )


def compute_running_spend(raw_df: DataFrame) -> DataFrame:
    """Compute running statistics of actual customer spend, using each line's price times quantity."""
    amounts_df = clean_lines(repartition_small_input(raw_df)).withColumn(
        "amount", line_amount("unit_price", "quantity")
    )
    return add_running_stats(
        amounts_df, plan_layout(raw_df, CUSTOMER_KEYS, LINE_ORDER)
    ).selectExpr(
        "line_id",
        "customer_id",
        "double(amount) AS amount",
        "line_count",
        "min_amount",
        "max_amount",
        "sum_amount",
        "mean_amount",
    )


def summarize_line_outcomes(raw_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Count lines by arrival date and outcome: emitted as a feature row, or the exclusion reason."""
    ledger_df = build_training_ledger(
        raw_df, mapping_df, plan_layout(raw_df, ITEM_KEYS, LINE_ORDER)
    )
    outcomes_df = ledger_df.selectExpr(
        "arrived_at", "coalesce(reason, if(is_open, 'emitted', 'closed')) AS outcome"
    ).union(raw_df.filter(is_any_missing()).selectExpr("arrived_at", "'missing'"))
    return (
        outcomes_df.groupBy(utc_date("arrived_at").alias("arrival_date"), "outcome")
        .agg(F.expr("count(*) AS lines"))
        .withColumn(
            "share", F.expr("lines / sum(lines) OVER (PARTITION BY arrival_date)")
        )
    )


def quarantined_lines(raw_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return the lines training would quarantine (dry run), with the reason and invalid value."""
    ledger_df = build_training_ledger(
        raw_df, mapping_df, plan_layout(raw_df, ITEM_KEYS, LINE_ORDER)
    )
    faulty_text_sql = """CASE reason WHEN 'bad_quantity' THEN raw_line.quantity
                          WHEN 'bad_price' THEN raw_line.unit_price
                          WHEN 'bad_date' THEN raw_line.invoice_date
                          ELSE description END AS faulty_text"""
    return to_quarantine_records(ledger_df).selectExpr(
        "line_id", *ITEM_KEYS, "reason", faulty_text_sql
    )


def find_uncategorized_descriptions(
    raw_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Return descriptions that would fail a strict training run, with line and customer counts."""
    ledger_df = build_training_ledger(
        raw_df, mapping_df, plan_layout(raw_df, ITEM_KEYS, LINE_ORDER)
    )
    uncategorized_df = (
        ledger_df.filter("reason = 'uncategorized'")
        .groupBy(lookup_key("description").alias("lookup_key"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("min(line_id) AS first_line_id"),
        )
    )
    return uncategorized_df.join(mapping_df, "lookup_key", "left").selectExpr(
        "lookup_key",
        "if(entry_no IS NULL, 'absent', 'not_integer') AS reason",
        "lines",
        "customers",
        "first_line_id",
    )


def find_lookup_mismatches(live_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return the live descriptions whose category differs between serving and training."""
    serving_df = with_serving_category(
        filter_purchases(live_df), mapping_df, ["event_id"], "serving_category"
    )
    categorized_df = with_training_category(
        serving_df, mapping_df, ["event_id"], "training_category"
    )
    return (
        categorized_df.filter("NOT serving_category <=> training_category")
        .groupBy("description", "serving_category", "training_category")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("sum(unit_price * quantity) AS amount"),
        )
    )


def summarize_product_cancellations(raw_df: DataFrame) -> DataFrame:
    """Summarize purchased and canceled quantities and final customer positions per product."""
    positions_df = aggregate_final_positions(
        clean_lines(repartition_small_input(drop_missing(raw_df, ["stock_code"])))
    )
    products_df = positions_df.groupBy("stock_code").agg(
        F.expr("sum(bought) AS bought"),
        F.expr("sum(canceled) AS canceled"),
        F.expr("count_if(bought > canceled) AS open_positions"),
        F.expr("count_if(bought = canceled) AS closed_positions"),
        F.expr("count_if(bought < canceled) AS overcanceled_positions"),
    )
    return products_df.withColumn("cancel_rate", F.try_divide("canceled", "bought"))


def compute_training_serving_skew(
    training_df: DataFrame, serving_df: DataFrame
) -> DataFrame:
    """Compute training-serving skew per feature over the customers present in both inputs.

    Each input must have one row per customer.
    """
    feature_structs_sql = ", ".join(
        f"struct('{name}' AS feature, double(t.{name}) AS trained, double(s.{name}) AS served)"
        for name in FEATURES
    )
    return (
        training_df.alias("t")
        .join(serving_df.alias("s"), "customer_id")
        .selectExpr(f"inline(array({feature_structs_sql}))")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("avg(trained) AS training_mean"),
            F.expr("avg(served) AS serving_mean"),
            F.expr("avg(abs(trained - served)) AS mean_abs_gap"),
        )
    )
