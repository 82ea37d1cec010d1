"""Positions: cumulative quantities bought and canceled per customer and product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import (
    aggregate,
    quote_column_names,
    with_sql_columns,
)
from tillflow.operators.running import (
    RunningAggregate,
    select_last_rows,
    add_running_aggregates,
)
from tillflow.operators.skew import PartitionLayout

ITEM_KEYS = ("customer_id", "stock_code")
INVOICE_ITEM_KEYS = ("customer_id", "invoice_no", "description")

_BOUGHT = "greatest(bigint(quantity), 0)"
_CANCELED = "greatest(-bigint(quantity), 0)"


def add_running_positions(
    lines_df: DataFrame,
    layout: PartitionLayout,
    first_line_cols: Sequence[str],
    item_keys: Sequence[str] = ITEM_KEYS,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add the item's running ``bought``, ``canceled`` and ``is_open`` values after each line.

    Neither sum is ever reset, so a closed position can reopen. ``first_line_cols`` are overwritten
    with values from the item's first line, even if that was a cancellation. Lines with a null
    quantity have no effect. ``start`` is the initial state, from ``extract_position_state``.
    """
    aggs = {
        "first_line": RunningAggregate(
            "first",
            f"if(quantity IS NULL, NULL, struct({quote_column_names(first_line_cols)}))",
        ),
        "bought": RunningAggregate("sum", _BOUGHT),
        "canceled": RunningAggregate("sum", _CANCELED),
    }
    column_exprs = _position_columns(first_line_cols) | {
        "first_line": "if(ends_item, first_line, NULL)"
    }
    return with_sql_columns(
        add_running_aggregates(
            lines_df, aggs, layout, item_keys, start, mark_end="ends_item"
        ),
        column_exprs,
    )


def extract_position_state(
    positions_df: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Extract each item's final state, open or closed, from ``add_running_positions`` output."""
    return select_last_rows(
        positions_df,
        "ends_item",
        layout,
        ITEM_KEYS,
        ["first_line", "bought", "canceled"],
    )


def upsert_positions(existing_df: DataFrame | None, updates_df: DataFrame) -> DataFrame:
    """Upsert into the existing position state. Only the keys of ``updates_df`` are shuffled."""
    if existing_df is None:
        return updates_df
    old_keys = [F.col(name) for name in ITEM_KEYS]
    new_keys = [F.col(f"new_{name}") for name in ITEM_KEYS]
    update_keys_df = updates_df.selectExpr(
        *[f"{name} AS new_{name}" for name in ITEM_KEYS]
    )
    # The hash comes first because Spark derives its sort prefix from the first join key only.
    join_condition = [
        F.xxhash64(*old_keys) == F.xxhash64(*new_keys),
        *map(F.equal_null, old_keys, new_keys),
    ]
    return updates_df.unionByName(
        existing_df.join(update_keys_df.hint("merge"), join_condition, "anti")
    )


def aggregate_final_positions(lines_df: DataFrame) -> DataFrame:
    """Aggregate parsed lines to one row per item. As a grouped aggregation, it supports streaming."""
    return lines_df.groupBy(*ITEM_KEYS).agg(
        F.expr("min(line_id) AS first_line_id"),
        F.expr("min_by(description, line_id) AS description"),
        F.expr("min_by(unit_price, line_id) AS unit_price"),
        F.expr(f"sum({_BOUGHT}) AS bought"),
        F.expr(f"sum({_CANCELED}) AS canceled"),
        F.expr("max(line_id) AS last_line_id"),
    )


def aggregate_position_state(
    lines_df: DataFrame, first_line_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute the position state as a streaming aggregation backed by Spark's state store.

    Lines are ordered by micro-batch first, then by ``order_cols``.
    """
    arrival_order = F.struct(F.current_timestamp().alias("batch_time"), *order_cols)
    return aggregate(
        lines_df.filter("quantity IS NOT NULL").withColumn("_arrival", arrival_order),
        ITEM_KEYS,
        f"min_by(struct({quote_column_names(first_line_cols)}), _arrival) AS first_line",
        f"sum({_BOUGHT}) AS bought",
        f"sum({_CANCELED}) AS canceled",
    )


def derive_initial_positions(
    lines_df: DataFrame, final_state_df: DataFrame, base_state_df: DataFrame | None
) -> DataFrame:
    """Derive each item's position before ``lines_df`` by subtracting those lines' quantities.

    ``final_state_df`` is the ``aggregate_position_state`` output that includes those lines.
    ``base_state_df`` is the position state from before the stream started.
    """
    reversals_df = lines_df.selectExpr(
        *ITEM_KEYS, f"-{_BOUGHT} AS bought", f"-{_CANCELED} AS canceled"
    )
    partials_df = final_state_df.withColumn("era", F.lit(1)).unionByName(
        reversals_df, allowMissingColumns=True
    )
    if base_state_df is not None:
        # An item with only unparsable lines has no position yet.
        valid_base_df = base_state_df.filter("first_line IS NOT NULL").withColumn(
            "era", F.lit(0)
        )
        partials_df = partials_df.unionByName(valid_base_df, allowMissingColumns=True)
    sum_exprs = ["sum(bought) AS bought", "sum(canceled) AS canceled"]
    return aggregate(
        partials_df, ITEM_KEYS, "min_by(first_line, era) AS first_line", *sum_exprs
    )


def reconstruct_running_positions(
    lines_df: DataFrame,
    layout: PartitionLayout,
    final_state_df: DataFrame,
    base_state_df: DataFrame | None,
) -> DataFrame:
    """Reconstruct running positions from the same inputs as ``derive_initial_positions``.

    When an item is processed by a single task, the window that computes its running sums also
    recovers its initial position. Only sliced keys need their initial positions precomputed.
    """
    first_line_schema = final_state_df.schema["first_line"].dataType
    lines_df = lines_df.drop(*first_line_schema.names)
    first_line_agg = RunningAggregate(
        "first", f"CAST(NULL AS {first_line_schema.simpleString()})"
    )
    sum_aggs = {
        "bought": RunningAggregate("sum", _BOUGHT),
        "canceled": RunningAggregate("sum", _CANCELED),
    }
    aggs = {"first_line": first_line_agg, **sum_aggs}
    if layout.is_split:
        positions_df = add_running_aggregates(
            lines_df,
            aggs,
            layout,
            ITEM_KEYS,
            derive_initial_positions(lines_df, final_state_df, base_state_df),
        )
        return with_sql_columns(
            positions_df, _position_columns(first_line_schema.names)
        )

    helper_aggs = {
        f"new_{name}": agg._replace(whole=True) for name, agg in sum_aggs.items()
    }
    adjustment_exprs = {name: f"{name} - new_{name}" for name in sum_aggs}
    start = with_sql_columns(final_state_df, dict.fromkeys(helper_aggs, "0L"))
    if base_state_df is not None:
        base_state_df = base_state_df.withColumnRenamed("first_line", "base_line")
        start = start.unionByName(base_state_df, allowMissingColumns=True)
        helper_aggs["base_line"] = first_line_agg
        adjustment_exprs["first_line"] = "coalesce(base_line, first_line)"
    positions_df = with_sql_columns(
        add_running_aggregates(lines_df, aggs | helper_aggs, layout, ITEM_KEYS, start),
        adjustment_exprs,
    )
    return with_sql_columns(
        positions_df.drop(*helper_aggs), _position_columns(first_line_schema.names)
    )


def _position_columns(first_line_cols: Sequence[str]) -> dict[str, str]:
    column_exprs = {name: f"first_line.{name}" for name in first_line_cols}
    return column_exprs | {"is_open": "quantity IS NOT NULL AND bought > canceled"}
