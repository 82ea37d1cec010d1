"""Customer features from entries: rows with a ``customer_id``, an ``amount`` and a ``category``.

Features are derived from *totals*: counts, minima, maxima and exact sums. Totals merge across
slices and runs, so a backfill, a series of batch runs and a stream produce identical features.

``quantity_canceled`` sums the latest ``canceled`` value of each of a customer's descriptions.
Products that share a description overwrite each other's value, so the feature can decrease.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate, with_sql_columns
from tillflow.operators.running import (
    RunningAggregate,
    select_last_rows,
    get_latest_records,
    add_running_aggregates,
)
from tillflow.operators.skew import PartitionLayout
from tillflow.schemas import CATEGORIES
from tillflow.session import stored

CUSTOMER_KEYS = ("customer_id",)
CUSTOMER_PRODUCT_KEYS = ("customer_id", "description")

_AMOUNT_AGGREGATES = {
    "line_count": RunningAggregate("sum", "if(amount IS NULL, 0L, 1L)"),
    "lowest": RunningAggregate("min", "double(amount)"),
    "highest": RunningAggregate("max", "double(amount)"),
    "total": RunningAggregate("sum", "amount"),
}
_CATEGORY_AGGREGATES = {
    **{
        f"count_{c}": RunningAggregate("sum", f"if(category = {c}, 1L, 0L)")
        for c in CATEGORIES
    },
    **{
        f"total_{c}": RunningAggregate("sum", f"if(category = {c}, amount, NULL)")
        for c in CATEGORIES
    },
}
_AGGREGATES = {**_AMOUNT_AGGREGATES, **_CATEGORY_AGGREGATES}
_CANCELED_QUANTITY_CHANGED = "canceled != coalesce(canceled_before, 0)"

_AMOUNT_FEATURES = {
    "min_amount": "coalesce(lowest, 0D)",
    "max_amount": "greatest(highest, 0D)",
    "mean_amount": "if(line_count > 0, double(total) / line_count, 0D)",
    "sum_amount": "coalesce(double(total), 0D)",
}
_CATEGORY_FEATURES = {
    f"categ_{c}": f"if(count_{c} > 0, double(total_{c}) / count_{c}, 0D)"
    for c in CATEGORIES
}


class CustomerState(NamedTuple):
    """State from earlier runs: customer totals, and ``canceled`` per product with cancellations."""

    totals: DataFrame | None = None
    cancellations: DataFrame | None = None


EMPTY_STATE = CustomerState()


def add_running_stats(entries_df: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Add the running count, minimum, maximum (at least 0), mean and sum of ``amount``."""
    return with_sql_columns(
        add_running_aggregates(entries_df, _AMOUNT_AGGREGATES, layout), _AMOUNT_FEATURES
    )


def add_running_totals(
    entries_df: DataFrame,
    layout: PartitionLayout,
    initial_state: CustomerState = EMPTY_STATE,
    extra_aggs: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add the customer's running totals, up to and including each entry.

    A row with neither amount nor category receives the totals without changing them. The
    cancellation-tracking pass is skipped if there is no ``canceled`` column.
    """
    canceled_delta_sql = "0L"
    if "canceled" in entries_df.columns:
        prior_cancellations_df = initial_state.cancellations
        if prior_cancellations_df is not None:
            prior_cancellations_df = prior_cancellations_df.withColumnRenamed(
                "canceled", "canceled_before"
            )
        lag_aggs = {
            "canceled_before": RunningAggregate("last", "canceled", before=True)
        }
        entries_df = add_running_aggregates(
            entries_df, lag_aggs, layout, CUSTOMER_PRODUCT_KEYS, prior_cancellations_df
        )
        canceled_delta_sql = "canceled - coalesce(canceled_before, 0)"
    aggs = {
        **_AGGREGATES,
        "quantity_canceled": RunningAggregate("sum", canceled_delta_sql),
        **(extra_aggs or {}),
    }
    is_valid_sql = "rejection IS NULL" if "rejection" in entries_df.columns else "true"
    return add_running_aggregates(
        entries_df,
        aggs,
        layout,
        CUSTOMER_KEYS,
        initial_state.totals,
        "ends_customer",
        is_valid_sql,
    )


def is_state_row() -> Column:
    """Match the rows that ``extract_customer_state`` needs when cancellations are tracked."""
    return F.expr(f"ends_customer OR {_CANCELED_QUANTITY_CHANGED}")


def extract_customer_state(
    totals_df: DataFrame, layout: PartitionLayout, extra_cols: Sequence[str] = ()
) -> CustomerState:
    """Extract the final state per customer and changed product from ``add_running_totals`` output."""
    state_cols = [
        "invoice_date",
        "feature_ts",
        *_AGGREGATES,
        "quantity_canceled",
        *extra_cols,
    ]
    cancellations_df = None
    if "canceled" in totals_df.columns:
        changes_df = totals_df.filter(_CANCELED_QUANTITY_CHANGED)
        changes_df = changes_df.select(
            *CUSTOMER_PRODUCT_KEYS, *layout.order, "canceled"
        )
        cancellations_df = get_latest_records(
            changes_df, CUSTOMER_PRODUCT_KEYS, layout.order
        ).drop(*layout.order)
    return CustomerState(
        select_last_rows(totals_df, "ends_customer", layout, CUSTOMER_KEYS, state_cols),
        cancellations_df,
    )


def aggregate_customer_totals(entries_df: DataFrame, order_col: str) -> DataFrame:
    """Compute each customer's last ``add_running_totals`` row by aggregation, without sorting."""
    last_entry_exprs = [
        f"max({order_col}) AS {order_col}",
        f"max_by(invoice_date, {order_col}) AS invoice_date",
        f"max_by(feature_ts, {order_col}) AS feature_ts",
    ]
    group_keys = [*CUSTOMER_KEYS, "category"]
    canceled_sql = "0L"
    if "canceled" in entries_df.columns:
        group_keys = [*CUSTOMER_PRODUCT_KEYS, "category"]
        canceled_sql = f"max_by(canceled, {order_col})"
    partial_exprs = [
        f"{agg.how}({agg.value}) AS {name}" for name, agg in _AMOUNT_AGGREGATES.items()
    ]
    customer_exprs = [
        *[f"{agg.how}({name}) AS {name}" for name, agg in _AMOUNT_AGGREGATES.items()],
        *[f"sum(if(category = {c}, line_count, 0)) AS count_{c}" for c in CATEGORIES],
        *[f"sum(if(category = {c}, total, NULL)) AS total_{c}" for c in CATEGORIES],
        "sum(canceled) AS quantity_canceled",
    ]
    partials_df = aggregate(
        entries_df,
        group_keys,
        *last_entry_exprs,
        *partial_exprs,
        f"{canceled_sql} AS canceled",
    )
    return aggregate(partials_df, CUSTOMER_KEYS, *last_entry_exprs, *customer_exprs)


def aggregate_customer_state(
    entries_df: DataFrame, order_cols: Sequence[str], initial_state: CustomerState
) -> CustomerState:
    """Compute and materialize the customer state for entries with cancellations.

    The result matches ``extract_customer_state`` but uses only grouped aggregations.
    """
    # A numeric column allows hash aggregation, whereas a struct forces sort-based aggregation.
    has_single_order_col = len(order_cols) == 1
    entries_df = entries_df.withColumn(
        "_at", F.col(order_cols[0]) if has_single_order_col else F.struct(*order_cols)
    )
    order_projection = (
        F.col("_at").alias(order_cols[0]) if has_single_order_col else "_at.*"
    )

    products_df = entries_df.selectExpr(
        *CUSTOMER_PRODUCT_KEYS, "_at", "canceled", "0L AS canceled_before"
    )
    if initial_state.cancellations is not None:
        prior_cancellations_df = initial_state.cancellations.withColumnRenamed(
            "canceled", "canceled_before"
        )
        products_df = products_df.unionByName(
            prior_cancellations_df, allowMissingColumns=True
        )
    canceled_exprs = [
        "max_by(canceled, _at) AS canceled",
        "sum(canceled_before) AS canceled_before",
    ]
    changes_df = aggregate(products_df, CUSTOMER_PRODUCT_KEYS, *canceled_exprs).filter(
        _CANCELED_QUANTITY_CHANGED
    )
    changes_df = stored(changes_df, "cancellations")

    partials_df = aggregate_customer_totals(
        entries_df.drop("canceled"), "_at"
    ).unionByName(
        changes_df.selectExpr(
            *CUSTOMER_KEYS, "canceled - canceled_before AS quantity_canceled"
        ),
        allowMissingColumns=True,
    )
    if initial_state.totals is not None:
        partials_df = partials_df.unionByName(
            initial_state.totals, allowMissingColumns=True
        )
    merge_exprs = {
        **{name: f"max_by({name}, _at)" for name in ("invoice_date", "feature_ts")},
        **{name: f"{agg.how}({name})" for name, agg in _AGGREGATES.items()},
        "quantity_canceled": "sum(quantity_canceled)",
    }
    agg_exprs = [f"{expr} AS {name}" for name, expr in merge_exprs.items()]
    totals_df = aggregate(
        partials_df, CUSTOMER_KEYS, "max(_at) AS _at", *agg_exprs
    ).filter("_at IS NOT NULL")
    totals_df = stored(
        totals_df.select(*CUSTOMER_KEYS, order_projection, *merge_exprs), "totals"
    )
    return CustomerState(totals_df, changes_df.drop("canceled_before"))


def with_features(totals_df: DataFrame) -> DataFrame:
    """Derive the eleven features from the totals. Features with no observations default to 0."""
    return with_sql_columns(totals_df, {**_AMOUNT_FEATURES, **_CATEGORY_FEATURES})
