"""Lookup from product descriptions to categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.parsing import parse_int
from tillflow.functions.text import lookup_key
from tillflow.operators.joins import skew_aware_join


def build_category_mapping(entries_df: DataFrame) -> DataFrame:
    """Deduplicate the entries of a category file to one row per trimmed description.

    Later entries override earlier ones, even when their value is invalid. ``category`` is null
    unless ``category_text`` is an integer.
    """
    entry = F.struct("entry_no", F.col("category").alias("category_text"))
    return (
        entries_df.filter("description IS NOT NULL")
        .groupBy(lookup_key("description").alias("lookup_key"))
        .agg(F.max_by(entry, "entry_no").alias("entry"))
        .select(
            "lookup_key", "entry.*", parse_int("entry.category_text").alias("category")
        )
    )


def with_training_category(
    lines_df: DataFrame,
    mapping_df: DataFrame,
    id_cols: Sequence[str],
    output_col: str = "category",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the category for the trimmed description, or null if it is unmapped or invalid."""
    return _with_category(
        lines_df, mapping_df, lookup_key("description"), id_cols, output_col, like
    )


def with_serving_category(
    lines_df: DataFrame,
    mapping_df: DataFrame,
    id_cols: Sequence[str],
    output_col: str = "category",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the category for the exact, untrimmed description, defaulting to 0."""
    joined_df = _with_category(
        lines_df, mapping_df, F.col("description"), id_cols, output_col, like
    )
    return joined_df.fillna({output_col: 0})


def _with_category(
    lines_df: DataFrame,
    mapping_df: DataFrame,
    join_key: Column,
    id_cols: Sequence[str],
    output_col: str,
    like: DataFrame | None,
) -> DataFrame:
    lookup_df = mapping_df.selectExpr(
        "lookup_key AS _key", f"category AS `{output_col}`"
    )
    like = None if like is None else like.withColumn("_key", join_key)
    return skew_aware_join(
        lines_df.withColumn("_key", join_key), lookup_df, "_key", id_cols, like=like
    ).drop("_key")
