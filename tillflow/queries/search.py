"""Fuzzy search over feature names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.search import get_first_table_entries, fuzzy_search
from tillflow.queries.inputs import load


def feature_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature names that fuzzy-match each search request, ranked by similarity."""
    catalog_df = get_first_table_entries(load(spark, data_dir, "feature_catalog"))
    return fuzzy_search(load(spark, data_dir, "search_requests"), catalog_df)
