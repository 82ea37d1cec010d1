"""Input loaders and defaults shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.models.segments import SegmentModel
from tillflow.operators.categories import build_category_mapping
from tillflow.schemas import CATEGORY_ENTRIES, SEGMENT_CENTRES
from tillflow.streaming.replay import Feed

CURRENT_MODEL = "current"


def load(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, using its stored schema by default."""
    return spark.read.load(f"{data_dir}/{table_name}.parquet", "parquet", schema)


def load_feed(spark: SparkSession, data_dir: str, table_name: str) -> Feed:
    """Load a table as a feed for stream replay, ordered by its first column."""
    df = load(spark, data_dir, table_name)
    return Feed(df, df.columns[0])


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category mapping from the stored category entries."""
    return build_category_mapping(
        load(spark, data_dir, "category_entries", CATEGORY_ENTRIES)
    )


def load_segment_model(
    spark: SparkSession, data_dir: str, name: str = CURRENT_MODEL
) -> SegmentModel:
    """Load a stored segmentation model by name."""
    return SegmentModel.named(
        load(spark, data_dir, "segment_centres", SEGMENT_CENTRES), name
    )
