"""Validation and type conversion of raw invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import (
    quote_column_names,
    with_column_no_pushdown,
    with_sql_columns,
)
from tillflow.functions.parsing import parse_int, parse_price, parse_timestamp
from tillflow.functions.text import is_missing, strip_cancel_prefix
from tillflow.schemas import RAW_LINE_BODY

REQUIRED_FIELDS = ("description", "customer_id")


class RejectedRowError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def is_any_missing(fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return a condition that is true when any of ``fields`` is missing."""
    return reduce(or_, map(is_missing, fields))


def drop_missing(
    lines_df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop lines that are missing any of the required ``fields``."""
    return lines_df.filter(~is_any_missing(fields))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse quantity, price and date, and strip the cancellation prefix from the invoice number.

    No lines are dropped. A line that fails to parse gets a rejection ``reason``, its original
    fields in ``raw_line``, and nulls for all three values, so that aggregates ignore it.
    """
    parsed_fields = F.struct(
        parse_int("quantity").alias("quantity"),
        parse_price("unit_price").alias("unit_price"),
        parse_timestamp("invoice_date").alias("invoice_date"),
    )
    reason_sql = """CASE WHEN _parsed.quantity IS NULL THEN 'bad_quantity'
                     WHEN _parsed.unit_price IS NULL THEN 'bad_price'
                     WHEN _parsed.invoice_date IS NULL THEN 'bad_date' END"""
    validated_df = with_sql_columns(
        with_column_no_pushdown(lines_df, "_parsed", parsed_fields),
        {"reason": reason_sql},
    )
    column_exprs = {
        name: f"if(reason IS NULL, _parsed.{name}, NULL)"
        for name in ("quantity", "unit_price", "invoice_date")
    }
    column_exprs["raw_line"] = (
        f"if(reason IS NULL, NULL, struct({quote_column_names(RAW_LINE_BODY.names)}))"
    )
    typed_df = with_sql_columns(validated_df, column_exprs).drop("_parsed")
    return typed_df.withColumn("invoice_no", strip_cancel_prefix("invoice_no"))


def filter_valid(lines_df: DataFrame) -> DataFrame:
    """Return the lines that have no rejection ``reason``."""
    return lines_df.filter("reason IS NULL").drop("reason", "raw_line")


def rejection() -> Column:
    """Return a struct of a line's quarantine fields, or null if it has no rejection ``reason``."""
    description = F.coalesce("raw_line.description", "description").alias("description")
    details = F.struct("reason", "customer_id", "stock_code", description, "raw_line")
    return F.when(F.col("reason").isNotNull(), details)


def to_quarantine_records(
    lines_df: DataFrame, id_cols: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Build quarantine records for the lines that have a rejection ``reason``."""
    rejected_df = lines_df.filter("reason IS NOT NULL").withColumn(
        "rejection", rejection()
    )
    return rejected_df.select(*id_cols, "rejection.*")


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Parse raw lines into typed columns, dropping incomplete or unparsable lines."""
    return filter_valid(parse_lines(drop_missing(raw_df)))


def fail_on_any(rejects: DataFrame) -> None:
    """Raise ``RejectedRowError`` with an example row, unless ``rejects`` is empty."""
    example = rejects.first()
    if example is not None:
        raise RejectedRowError(f"{example.reason}: {example.asDict(recursive=True)}")
