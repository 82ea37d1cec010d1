"""Jobs that generate synthetic tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import run_concurrently
from tillflow.sources.presets import resolve_rules, live_line_rules
from tillflow.sources.synthetic import Pool, Rule, fill_rows
from tillflow.sources.tables import Table

DEFAULT_SEED = 42


def infer_live_line_rules(live_df: DataFrame, pool_dir: str) -> dict[str, Rule]:
    """Build live line rules that sample descriptions, customers and countries from a real table."""
    columns = ("description", "customer_id", "country")
    builders = [
        partial(Pool.of, live_df, column, f"{pool_dir}/{column}") for column in columns
    ]
    return live_line_rules(*run_concurrently(live_df.sparkSession, *builders))


def write_synthetic_table(
    spark: SparkSession,
    output: str,
    rows: int,
    *,
    rules: Mapping[str, Rule] | None = None,
    preset: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Table:
    """Overwrite ``<output>/rows`` with ``rows`` records generated from ``rules`` or ``preset``."""
    synthetic_df = fill_rows(
        spark.range(rows).toDF("row_no"), resolve_rules(rules, preset), seed
    )
    return Table(spark, f"{output}/rows").replace(synthetic_df)
