"""Deterministic synthetic data generated from column rules, for load tests.

Values are derived from a hash of the seed, column name and row number, so a row is identical
across tasks, micro-batches and retries.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import skew_aware_join
from tillflow.operators.running import add_row_numbers
from tillflow.operators.skew import plan_layout
from tillflow.sources.tables import Table

_FRACTION_BITS = 53

# A Column seed lets multiple senders generate independent values for the same row numbers.
Seed = int | Column


class Rule(Protocol):
    """A rule for generating the values of one column."""

    def add(self, df: DataFrame, name: str, seed: Seed) -> DataFrame:
        """Add the column ``name`` to ``df``, which must have a ``row_no`` column."""


def _random_int(seed: Seed, name: str, upper_bound: int) -> Column:
    """Return a uniform integer in ``[0, upper_bound)``, sampled independently for each name."""
    return F.pmod(
        F.xxhash64(F.concat_ws(":", F.lit(seed), F.lit(name)), "row_no"),
        F.lit(upper_bound),
    )


@dataclass(frozen=True)
class Sequence:
    """An arithmetic sequence: ``start``, ``start + step``, and so on."""

    start: float = 0
    step: float = 1
    type: str = "bigint"

    def add(self, df: DataFrame, name: str, seed: Seed) -> DataFrame:
        return df.withColumn(
            name, (F.col("row_no") * self.step + self.start).cast(self.type)
        )


@dataclass(frozen=True)
class Range:
    """A number sampled uniformly from ``[low, high)``."""

    low: float
    high: float
    type: str = "bigint"

    def __post_init__(self):
        if self.low >= self.high:
            raise ValueError(f"the range from {self.low} to {self.high} is empty")

    def add(self, df: DataFrame, name: str, seed: Seed) -> DataFrame:
        width = self.high - self.low
        if self.type in ("float", "double"):
            offset = _random_int(seed, name, 1 << _FRACTION_BITS) * (
                width / (1 << _FRACTION_BITS)
            )
        else:
            offset = _random_int(seed, name, width)
        return df.withColumn(name, (offset + self.low).cast(self.type))


@dataclass(frozen=True)
class Choice:
    """A value sampled from a short list of scalars, lists or maps.

    Choices with the same length and ``draw`` name select the same index, so their values can form
    one consistent record.
    """

    values: tuple
    type: str = "string"
    draw: str | None = None

    def __post_init__(self):
        if not self.values:
            raise ValueError("a choice needs at least one value")

    def add(self, df: DataFrame, name: str, seed: Seed) -> DataFrame:
        options = F.from_json(F.lit(json.dumps(self.values)), f"array<{self.type}>")
        index = _random_int(seed, self.draw or name, len(self.values)).cast("int")
        return df.withColumn(name, F.get(options, index))


@dataclass(frozen=True)
class Pool:
    """A value sampled from a column's distinct non-null values, or null if it has none."""

    values: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, column: str, path: str) -> Pool:
        """Build a pool by indexing the sorted distinct values and storing them at ``path``."""
        distinct_df = df.select(F.col(column).alias("_value")).dropna().distinct()
        numbered_df = add_row_numbers(
            distinct_df, "_pick", plan_layout(distinct_df, [], ["_value"])
        )
        stored_df = Table(df.sparkSession, path).replace(numbered_df).read()
        return cls(stored_df, stored_df.count())

    def add(self, df: DataFrame, name: str, seed: Seed) -> DataFrame:
        indexed_df = df.withColumn("_pick", _random_int(seed, name, max(self.size, 1)))
        lookup_df = self.values.withColumnRenamed("_value", name)
        return skew_aware_join(indexed_df, lookup_df, "_pick", ["row_no"]).drop("_pick")


@dataclass(frozen=True)
class Digits:
    """A prefix followed by ``fewest`` to ``most`` random digits, with no leading zero."""

    prefix: str
    fewest: int
    most: int
    zeros: bool = True

    def add(self, df: DataFrame, name: str, seed: Seed) -> DataFrame:
        lower_bounds = [
            int(position == 0 or not self.zeros) for position in range(self.most)
        ]
        digits = [
            _random_int(seed, f"{name}:{i}", 10 - low) + low
            for i, low in enumerate(lower_bounds)
        ]
        length = (
            _random_int(seed, name, self.most - self.fewest + 1).cast("int")
            + self.fewest
        )
        text = F.concat(F.lit(self.prefix), F.left(F.concat_ws("", *digits), length))
        return df.withColumn(name, text)


@dataclass(frozen=True)
class Record:
    """A nested struct with one rule per field."""

    fields: Mapping[str, Rule]

    def add(self, df: DataFrame, name: str, seed: Seed) -> DataFrame:
        columns = {field: f"{name}/{field}" for field in self.fields}
        for field, rule in self.fields.items():
            df = rule.add(df, columns[field], seed)
        struct_col = F.struct(
            *[F.col(column).alias(field) for field, column in columns.items()]
        )
        return df.withColumn(name, struct_col).drop(*columns.values())


def fill_rows(
    df: DataFrame, rules: Mapping[str, Rule], seed: Seed, *passthrough_cols: str
) -> DataFrame:
    """Generate a synthetic row for each ``row_no`` in ``df``."""
    for name, rule in rules.items():
        df = rule.add(df, name, seed)
    return df.select("row_no", *passthrough_cols, *rules)
