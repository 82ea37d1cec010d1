"""Small helpers for building projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_column_names(names: Iterable[str]) -> str:
    """Format column names as a backtick-quoted, comma-separated SQL list."""
    return ", ".join("`{}`".format(name.replace("`", "``")) for name in names)


def with_sql_columns(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, all evaluated against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def aggregate(
    df: DataFrame, keys: Iterable[ColumnOrName], *agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters use it.

    Predicate pushdown normally copies the column's expression into the filter, which doubles the
    cost of a parser. Wrapping the expression in a generator (``explode``) blocks the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))
