"""Serving feature pipeline: builds a running feature history per customer from live lines.

It intentionally differs from training, because deployed models expect these values: each purchase
is counted independently at twice its quantity, cancellations are ignored, and descriptions are
looked up untrimmed with 0 as the default category. See ``accumulated_history`` for the
cumulative alternative.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import line_amount
from tillflow.functions.times import convert_timestamp
from tillflow.operators.categories import with_serving_category
from tillflow.operators.cleaning import drop_missing, is_any_missing
from tillflow.operators.features import (
    CUSTOMER_KEYS,
    CustomerState,
    extract_customer_state,
    add_running_totals,
)
from tillflow.operators.positions import INVOICE_ITEM_KEYS, add_running_positions
from tillflow.operators.running import RunningAggregate
from tillflow.operators.skew import PartitionLayout, plan_layout
from tillflow.plans.outputs import BatchWriter
from tillflow.plans.training import build_feature_rows, build_latest_feature_rows
from tillflow.schemas import LIVE_LINES, require_schema
from tillflow.session import cached, run_concurrently
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import Table

EVENT_ORDER = ("event_id",)


def filter_purchases(live_df: DataFrame) -> DataFrame:
    """Keep complete lines with a positive quantity, which contribute to the serving features."""
    return drop_missing(live_df).filter("quantity > 0")


def build_serving_entries(
    live_df: DataFrame, mapping: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``amount`` and ``category`` to every live line; both are null for non-purchases."""
    is_purchase = ~is_any_missing() & (F.col("quantity") > 0)
    return _with_timestamps(
        with_serving_category(live_df, mapping, EVENT_ORDER)
    ).select(
        "event_id",
        "customer_id",
        "invoice_date",
        "feature_ts",
        F.when(is_purchase, line_amount("unit_price", "quantity") * 2).alias("amount"),
        F.when(is_purchase, F.col("category")).alias("category"),
        *extra_cols,
    )


def serving_history(live_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build one feature record per purchase, accumulating totals in arrival order."""
    layout = plan_layout(live_df, CUSTOMER_KEYS, EVENT_ORDER)
    totals = add_running_totals(
        build_serving_entries(filter_purchases(live_df), mapping), layout
    )
    return build_feature_rows(totals, EVENT_ORDER)


def accumulated_history(live_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build serving features from running positions per invoice and item, without doubling."""

    def build_history(lines: DataFrame, layout: PartitionLayout) -> DataFrame:
        first_line_cols = ("unit_price", "invoice_date")
        open_df = add_running_positions(
            drop_missing(lines), layout, first_line_cols, INVOICE_ITEM_KEYS
        ).filter("is_open")
        entries = _with_timestamps(
            with_serving_category(open_df, mapping, EVENT_ORDER, like=lines)
        )
        priced_df = entries.withColumn("amount", line_amount("unit_price", "bought"))
        return build_feature_rows(add_running_totals(priced_df, layout), EVENT_ORDER)

    return plan_layout(live_df, CUSTOMER_KEYS, EVENT_ORDER).apart(
        live_df, build_history
    )


def compute_current_serving_features(
    live_df: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute each customer's latest serving features without building the full history."""
    return build_latest_feature_rows(
        build_serving_entries(filter_purchases(live_df), mapping), "event_id"
    )


def backfill_serving_features(
    live_df: DataFrame, mapping: DataFrame, output: str
) -> Table:
    """Overwrite ``<output>/history`` with the full serving history."""
    history = serving_history(require_schema(live_df, LIVE_LINES), mapping)
    return Table(live_df.sparkSession, f"{output}/history").replace(history)


class ServingFlow:
    """Incremental serving pipeline. Each batch resumes from the totals in ``<output>/state``."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._totals = KeyedTable(spark, f"{output}/state/totals", CUSTOMER_KEYS)

    def advance(
        self, live_df: DataFrame, mapping: DataFrame, label: str, writer: BatchWriter
    ) -> None:
        """Add running customer totals to the next batch, pass it to ``writer`` and save the state.

        ``feature_event_id`` identifies the latest purchase included in a line's totals.
        """
        layout = plan_layout(live_df, CUSTOMER_KEYS, EVENT_ORDER)
        entries = build_serving_entries(live_df, mapping, "shard")
        prev_state = CustomerState(self._totals.before(label, matching=live_df))
        last_purchase = {
            "feature_event_id": RunningAggregate(
                "max", "if(amount IS NULL, NULL, event_id)"
            )
        }
        with cached(
            add_running_totals(entries, layout, prev_state, last_purchase)
        ) as totals:
            final_totals = extract_customer_state(
                totals, layout, list(last_purchase)
            ).totals
            save_state = partial(self._totals.upsert, final_totals, label)
            run_concurrently(self._spark, partial(writer, totals, label), save_state)


def _with_timestamps(live_df: DataFrame) -> DataFrame:
    return live_df.withColumns(
        {
            "invoice_date": convert_timestamp("invoice_date", "seconds"),
            "feature_ts": convert_timestamp("current_ts", "millis"),
        }
    )
