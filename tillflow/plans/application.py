"""End-to-end pipeline that ingests invoice files, builds features and scores live lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.features import CUSTOMER_KEYS
from tillflow.operators.running import get_latest_records
from tillflow.operators.scoring import Model, join_latest_features
from tillflow.plans.ingest import ingest_folder, load_categories, with_listed_times
from tillflow.plans.training import backfill_training_features
from tillflow.schemas import FEATURES, LIVE_LINES, require_schema
from tillflow.session import run_concurrently
from tillflow.sources.csv_folder import FILE_ORDER, with_file_order
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import Table


def run_application(
    input_dir: str,
    category_entries_df: DataFrame,
    live_df: DataFrame,
    model: Model,
    output: str,
    manifest_df: DataFrame | None = None,
) -> Table:
    """Ingest ``input_dir``, build features from its files (oldest first), and score ``live_df``.

    Each stage overwrites or upserts its own table under ``output``, so the pipeline is safe to
    rerun after a failure at any point. For ``manifest_df``, see ``with_listed_times``.
    """
    spark = require_schema(live_df, LIVE_LINES).sparkSession
    ingest_outputs, categories_table = run_concurrently(
        spark,
        lambda: ingest_folder(spark, input_dir, f"{output}/ingest"),
        lambda: load_categories(category_entries_df, f"{output}/categories"),
    )

    raw_df = with_listed_times(ingest_outputs.result.read(), manifest_df)
    history_table = backfill_training_features(
        with_file_order(raw_df),
        categories_table.read(),
        f"{output}/features",
        order=FILE_ORDER,
    ).result

    online_table = KeyedTable(spark, f"{output}/online", CUSTOMER_KEYS)
    online_table.upsert(
        get_latest_records(history_table.read(), CUSTOMER_KEYS, FILE_ORDER)
    )

    features_df = online_table.read().select(
        *CUSTOMER_KEYS, F.lit(True).alias("stored"), *FEATURES
    )
    predictions_df = model.predict(
        join_latest_features(live_df, features_df)
    ).selectExpr(
        "event_id",
        "customer_id",
        "stored IS NOT NULL AS has_features",
        *FEATURES,
        "prediction",
    )
    return Table(spark, f"{output}/predictions").replace(predictions_df)
