"""Skew-aware running aggregates per key that can resume from saved state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import quote_column_names, with_sql_columns
from tillflow.operators.skew import SLICE_COLUMN, PartitionLayout
from tillflow.session import stored


class RunningAggregate(NamedTuple):
    """A running aggregate over the SQL expression ``value``. Nulls are ignored.

    With ``before``, the window frame excludes the current row. With ``whole``, it covers all of
    the key's rows, which requires a layout without slices.
    """

    how: Literal["sum", "min", "max", "first", "last"]
    value: str
    before: bool = False
    whole: bool = False


def add_running_aggregates(
    rows: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    layout: PartitionLayout,
    keys: Sequence[str] | None = None,
    start: DataFrame | None = None,
    mark_end: str | None = None,
    end_filter: str = "true",
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add one column per running aggregate in ``aggs``, computed per key in layout order.

    ``keys`` defaults to the layout's keys and must include them. ``start`` holds the aggregate
    state from before ``rows``; for a ``first`` or ``last`` aggregate, it may have only one non-null
    value per key. ``mark_end`` names a flag column that ``select_last_rows`` uses to extract the
    state for the next call, which is the last row that satisfies ``end_filter``.

    Each key or slice is preceded by a seed row that aggregates the saved state and all earlier
    slices. One ordinary window per slice therefore gives exact results, with no join for a hot key
    to skew. The result can be passed to the next call without another shuffle. A null in any
    ordering column fails the job.

    Aggregating the slices recomputes ``rows``. If that is expensive, pass a cheaper ``summary``
    that has the slice column and yields the same aggregate values at the end of each slice.
    """
    keys = list(layout.keys if keys is None else keys)
    if not set(layout.keys) <= set(keys):
        raise ValueError(
            f"keys {keys} must include the layout's keys {list(layout.keys)}"
        )
    if layout.is_split and any(agg.whole for agg in aggs.values()):
        raise ValueError("a fold over a whole key cannot be computed in slices")

    if layout.staged:
        rows = stored(rows.drop(SLICE_COLUMN), "heavy-keys")
    order_not_null_sql = " AND ".join(
        f"{quote_column_names([name])} IS NOT NULL" for name in layout.order
    )
    order_error_sql = (
        f"raise_error('cannot order a row whose {' or '.join(layout.order)} is null')"
    )
    value_exprs = {name: agg.value for name, agg in aggs.items()}
    input_exprs = value_exprs | {
        "_is_row": f"if({order_not_null_sql}, true, {order_error_sql})"
    }
    is_partitioned = SLICE_COLUMN in rows.columns
    sliced_df = rows if is_partitioned else layout.with_slices(rows)
    values_df = with_sql_columns(
        sliced_df if is_partitioned else layout.distribute(sliced_df), input_exprs
    )
    seed_df = (
        None
        if start is None
        else start.select(*keys, *aggs, F.lit(0).alias(SLICE_COLUMN))
    )
    if layout.is_split:
        summary = with_sql_columns(
            sliced_df if summary is None else summary, value_exprs
        )
        seed_df = _compute_slice_offsets(summary, seed_df, aggs, layout, keys)
    if seed_df is not None:
        values_df = values_df.unionByName(
            layout.distribute(seed_df), allowMissingColumns=True
        )

    # Seed rows have null ordering columns, so they sort first.
    window_spec = _build_window_spec(layout.group(keys), layout.order)
    window_exprs = {
        name: _build_window_expr(agg, name, window_spec) for name, agg in aggs.items()
    }
    if mark_end is not None:
        window_exprs[mark_end] = (
            f"lead(if({end_filter}, 1, NULL)) IGNORE NULLS OVER ({window_spec}) IS NULL"
        )
    return with_sql_columns(values_df, window_exprs).filter("_is_row").drop("_is_row")


def select_last_rows(
    rows: DataFrame,
    flag_col: str,
    layout: PartitionLayout,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Select the keys, ordering columns and ``value_cols`` of each key's last row.

    ``flag_col`` is the ``mark_end`` column added by ``add_running_aggregates``.
    """
    last_rows_df = rows.filter(flag_col).select(*keys, *layout.order, *value_cols)
    if not layout.is_split:
        return last_rows_df
    hot_rows_df = get_latest_records(
        last_rows_df.filter(layout.is_hot()), keys, layout.order
    )
    return last_rows_df.filter(~layout.is_hot()).unionByName(hot_rows_df)


def add_row_numbers(rows: DataFrame, name: str, layout: PartitionLayout) -> DataFrame:
    """Add a zero-based row number per key, in layout order."""
    numbered_df = add_running_aggregates(
        rows, {name: RunningAggregate("sum", "1L")}, layout
    )
    return numbered_df.withColumn(name, F.col(name) - 1).drop(SLICE_COLUMN)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, using partial aggregation before the shuffle."""
    value_cols_sql = quote_column_names(
        name for name in rows.columns if name not in keys
    )
    latest_record = F.expr(
        f"max_by(struct({value_cols_sql}), struct({quote_column_names(order)})) AS newest"
    )
    return rows.groupBy(*keys).agg(latest_record).select(*keys, "newest.*")


def _compute_slice_offsets(
    values_df: DataFrame,
    saved: DataFrame | None,
    aggs: Mapping[str, RunningAggregate],
    layout: PartitionLayout,
    keys: Sequence[str],
) -> DataFrame:
    """Compute the aggregate values at the start of each slice, treating saved state as slice -1."""
    hot_rows_df = values_df.filter(layout.is_hot())
    if saved is not None:
        hot_state_df = saved.filter(layout.is_hot()).withColumn(SLICE_COLUMN, F.lit(-1))
        hot_rows_df = hot_rows_df.unionByName(hot_state_df, allowMissingColumns=True)
    slice_totals_df = hot_rows_df.groupBy(*keys, SLICE_COLUMN).agg(
        *[_build_aggregate_expr(agg, name, layout.order) for name, agg in aggs.items()]
    )
    window_spec = _build_window_spec(keys, [SLICE_COLUMN])
    offset_exprs = {
        n: _build_window_expr(agg._replace(before=True), n, window_spec)
        for n, agg in aggs.items()
    }
    seed_df = with_sql_columns(slice_totals_df, offset_exprs).filter(
        " OR ".join(f"`{n}` IS NOT NULL" for n in aggs)
    )
    if saved is None or layout.staged:
        return seed_df
    return seed_df.unionByName(saved.filter(~layout.is_hot()))


def _build_aggregate_expr(
    agg: RunningAggregate, name: str, order: Sequence[str]
) -> Column:
    if agg.how in ("sum", "min", "max"):
        return F.expr(f"{agg.how}(`{name}`) AS `{name}`")
    agg_function = "min_by" if agg.how == "first" else "max_by"
    sort_key_sql = f"if(`{name}` IS NULL, NULL, struct({quote_column_names(order)}))"
    return F.expr(f"{agg_function}(`{name}`, {sort_key_sql}) AS `{name}`")


def _build_window_expr(agg: RunningAggregate, name: str, window_spec: str) -> str:
    nulls_clause = " IGNORE NULLS" if agg.how in ("first", "last") else ""
    frame_end = (
        "UNBOUNDED FOLLOWING"
        if agg.whole
        else "1 PRECEDING" if agg.before else "CURRENT ROW"
    )
    return f"{agg.how}(`{name}`){nulls_clause} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _build_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    # Spark's sort prefix uses only the first column, so lead with a key hash, which rarely ties.
    partition_clause = (
        f"PARTITION BY xxhash64({quote_column_names(keys)}), {quote_column_names(keys)} "
        if keys
        else ""
    )
    return f"{partition_clause}ORDER BY {quote_column_names(order)}"
