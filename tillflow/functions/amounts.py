"""Money arithmetic and the placeholder label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName, as_column


def line_amount(unit_price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return price times quantity as an exact decimal, so sums do not depend on row order."""
    amount = as_column(unit_price) * as_column(quantity).cast("decimal(19,0)")
    return amount.cast("decimal(38,4)")


def placeholder_label(*key_columns: ColumnOrName, seed: int = 0) -> Column:
    """Hash the seed and key columns into a deterministic 0/1 label with no predictive signal."""
    return (F.md5(F.concat_ws(":", F.lit(seed), *key_columns)) >= "8").cast("int")
