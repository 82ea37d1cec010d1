"""Customer feature lookup and segment prediction for live invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame

from tillflow.functions.expressions import with_sql_columns
from tillflow.functions.times import convert_timestamp, wall_clock_millis
from tillflow.operators.features import CUSTOMER_KEYS
from tillflow.operators.joins import asof_join, skew_aware_join
from tillflow.operators.running import get_latest_records
from tillflow.schemas import LIVE_LINE_BODY, STORED_FEATURES

PUSH_ORDER = ("pushed_at", "push_id")


class Model(Protocol):
    """Interface for models that predict a segment from the six model inputs."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the segment number as a double."""


def get_latest_pushes(
    pushes_df: DataFrame, features: Sequence[str] = STORED_FEATURES
) -> DataFrame:
    """Return the ``features`` from each customer's most recently produced push."""
    selected_df = pushes_df.select(*CUSTOMER_KEYS, *PUSH_ORDER, *features)
    return get_latest_records(selected_df, CUSTOMER_KEYS, PUSH_ORDER).drop(*PUSH_ORDER)


def join_latest_features(lines_df: DataFrame, store: DataFrame) -> DataFrame:
    """Left join ``store`` (one row per customer). Features default to 0 for unknown customers."""
    return fill_null_features(
        skew_aware_join(lines_df, store, "customer_id", ["event_id"])
    )


def join_features_asof(
    lines_df: DataFrame, pushes_df: DataFrame, features: Sequence[str] = STORED_FEATURES
) -> DataFrame:
    """Join each line to the latest push as of its ``current_ts``. Missing features default to 0."""
    joined_df = asof_join(
        lines_df,
        pushes_df.select("customer_id", "push_id", "pushed_at", *features),
        "customer_id",
        event_time=convert_timestamp("current_ts", "millis"),
        event_id="event_id",
        history_time="pushed_at",
        history_id="push_id",
    )
    return fill_null_features(joined_df)


def fill_null_features(df: DataFrame) -> DataFrame:
    """Replace null features with 0. Unlike ``fillna``, this preserves NaN."""
    feature_cols = set(df.columns).intersection(STORED_FEATURES)
    return with_sql_columns(df, {name: f"coalesce({name}, 0)" for name in feature_cols})


def score_lines(
    lines_df: DataFrame,
    store: DataFrame,
    model: Model,
    *passthrough_cols: str,
    clock: Column | None = None,
) -> DataFrame:
    """Score live lines, adding stored customer features, the predicted segment and scoring time."""
    scored_df = model.predict(
        join_latest_features(lines_df, store.select(*CUSTOMER_KEYS, *STORED_FEATURES))
    )
    return scored_df.withColumn(
        "invoice_date", convert_timestamp("invoice_date", "seconds")
    ).select(
        "event_id",
        *LIVE_LINE_BODY.names,
        *STORED_FEATURES,
        "prediction",
        (wall_clock_millis() if clock is None else clock).alias("prediction_ts"),
        *passthrough_cols,
    )
