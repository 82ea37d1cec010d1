"""Strict parsers for text fields. Each returns null for invalid input.

Spark's casts trim whitespace and accept exponents and partial dates, so every parser validates the
format with a regex first and relies on the cast only for the range check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_PRICE_PATTERN = r"\A[+-]?\d{1,9}(?:\.\d+)?\z"
_DASHED_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
_SLASHED_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d?)\z"


def parse_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: ColumnOrName) -> Column:
    """Parse a signed price with up to nine integer digits, rounded HALF_UP to four decimals."""
    text = as_column(text)
    return F.when(text.rlike(_PRICE_PATTERN), text.try_cast("decimal(18,4)"))


def parse_dashed_timestamp(text: ColumnOrName) -> Column:
    """A UTC time written like ``2023-03-07 09:05:00``. Zero padding is optional."""
    text = as_column(text)
    return F.when(
        text.rlike(_DASHED_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """A UTC time written like ``2023-03-07 09:05:00`` or like ``3/7/2023 9:05``."""
    normalized = F.regexp_replace(text, _SLASHED_TIMESTAMP_PATTERN, "$3-$1-$2 $4:0")
    return F.coalesce(parse_dashed_timestamp(text), parse_dashed_timestamp(normalized))
