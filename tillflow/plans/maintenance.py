"""Incremental updates to a stored feature table, avoiding a full recompute."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import lookup_key
from tillflow.functions.times import utc_date
from tillflow.operators.categories import with_training_category
from tillflow.operators.features import CUSTOMER_KEYS
from tillflow.operators.joins import skew_aware_join
from tillflow.operators.skew import plan_layout
from tillflow.plans.training import (
    LINE_ORDER,
    TrainingFlow,
    build_latest_feature_rows,
    select_ledger_entries,
    build_training_ledger,
)
from tillflow.schemas import FEATURES
from tillflow.session import cached, new_scratch_path
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import Table


def merge_all_quarters(raw_df: DataFrame, mapping_df: DataFrame, output: str) -> Table:
    """Backfill by running ``merge_quarter`` for every calendar quarter in which lines arrived."""
    quarters = raw_df.agg(
        F.collect_set(F.trunc(utc_date("arrived_at"), "quarter"))
    ).first()[0]
    # If the input is empty, run one empty merge so that the table is still created.
    for quarter in sorted(quarters) or [date(1970, 1, 1)]:
        features_table = merge_quarter(raw_df, mapping_df, quarter, output)
    return features_table


def merge_quarter(
    raw_df: DataFrame, mapping_df: DataFrame, quarter: date, output: str
) -> Table:
    """Incrementally update ``<output>/features``, reading only the lines of one quarter.

    Quarters must be merged oldest first. Rerunning a completed or partial merge is idempotent.
    """
    if quarter.day != 1 or quarter.month % 3 != 1:
        raise ValueError(f"{quarter} is not the first day of a quarter")
    spark = raw_df.sparkSession
    batch_label = f"quarter-{quarter}"
    features_table = KeyedTable(spark, f"{output}/features", CUSTOMER_KEYS)
    if features_table.has(batch_label):
        return features_table

    start = datetime(quarter.year, quarter.month, 1, tzinfo=timezone.utc)
    end = start.replace(
        year=start.year + start.month // 10, month=(start.month + 3) % 12
    )
    lines_df = raw_df.filter(
        (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
    )
    flow = TrainingFlow(spark, output)
    flow.advance(lines_df, mapping_df, batch_label)

    updates_df = flow.changed_features(batch_label)
    active_quarters = F.lit(1)
    if (
        existing_df := features_table.before(batch_label, matching=updates_df)
    ) is not None:
        updates_df = updates_df.join(
            existing_df.select(*CUSTOMER_KEYS, "active_quarters"), "customer_id", "left"
        )
        active_quarters = F.expr("coalesce(active_quarters, 0) + 1")
    activity_cols = [
        F.lit(quarter).alias("last_quarter"),
        active_quarters.alias("active_quarters"),
    ]
    return features_table.upsert(
        updates_df.select(*CUSTOMER_KEYS, "line_id", *activity_cols, *FEATURES),
        batch_label,
    )


def recategorize(
    raw_df: DataFrame,
    old_mapping_df: DataFrame,
    new_mapping_df: DataFrame,
    features_table: Table,
    report_path: str,
) -> Table:
    """Update ``features_table``, built with ``old_mapping_df``, to reflect ``new_mapping_df``.

    Only customers with an open line whose category changed are inserted, updated or deleted. The
    table written to ``report_path`` lists those customers with their new features.
    """
    spark = raw_df.sparkSession
    layout = plan_layout(raw_df, CUSTOMER_KEYS, LINE_ORDER)
    candidates_table = Table(spark, new_scratch_path(spark, "suspects"))
    candidates_table.replace(
        _find_affected_customers(raw_df, old_mapping_df, new_mapping_df)
    )
    lines_df = skew_aware_join(
        raw_df, candidates_table.read(), "customer_id", LINE_ORDER, "left_semi"
    )
    open_lines_df = (
        build_training_ledger(lines_df, new_mapping_df, layout)
        .filter("is_open")
        .drop("raw_line")
    )
    with cached(
        with_training_category(
            open_lines_df, old_mapping_df, LINE_ORDER, "old_category"
        )
    ) as ledger_df:
        affected_df = (
            ledger_df.groupBy(*CUSTOMER_KEYS)
            .agg(
                F.expr("count(old_category) AS old_line_count"),
                F.expr("bool_and(old_category <=> category) AS unchanged"),
            )
            .filter("NOT unchanged")
        )
        recomputed_df = build_latest_feature_rows(
            select_ledger_entries(ledger_df), "line_id"
        )
        changes_df = affected_df.join(recomputed_df, "customer_id", "left")
        change_kind_sql = """CASE WHEN line_id IS NULL THEN 'delete' WHEN old_line_count = 0 THEN 'insert'
                       ELSE 'update' END AS change_kind"""
        report_table = Table(spark, report_path)
        report_table.replace(
            changes_df.selectExpr("* EXCEPT (unchanged)", change_kind_sql)
        )
    updates_df = report_table.read().drop("old_line_count", "change_kind")
    features_table.upsert(updates_df, delete=F.col("line_id").isNull())
    return report_table


def _find_affected_customers(
    raw_df: DataFrame, old_mapping_df: DataFrame, new_mapping_df: DataFrame
) -> DataFrame:
    """Return the customers with at least one line whose description changed category."""
    grouped_mappings = (
        old_mapping_df.unionByName(new_mapping_df)
        .filter("category IS NOT NULL")
        .groupBy("lookup_key", "category")
    )
    changed_keys_df = grouped_mappings.count().filter("count = 1").select("lookup_key")
    keyed_lines_df = raw_df.select(
        "line_id", "customer_id", lookup_key("description").alias("lookup_key")
    )
    affected_lines_df = skew_aware_join(
        keyed_lines_df, changed_keys_df, "lookup_key", LINE_ORDER, "left_semi"
    )
    return affected_lines_df.select("customer_id").distinct()
