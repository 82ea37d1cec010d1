"""Streaming jobs that maintain the online feature store and score live lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.models.segments import SegmentModel
from tillflow.operators.features import CUSTOMER_KEYS, with_features
from tillflow.operators.running import get_latest_records
from tillflow.operators.scoring import (
    PUSH_ORDER,
    Model,
    join_features_asof,
    score_lines,
)
from tillflow.plans.monitoring import as_scoring_times
from tillflow.plans.serving import ServingFlow
from tillflow.schemas import (
    FEATURE_PUSHES,
    LIVE_LINES,
    MODEL_INPUTS,
    STORED_FEATURES,
    require_schema,
)
from tillflow.session import run_concurrently
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.tables import Table, TableSource, read_table
from tillflow.streaming.monitoring import LateLineMonitor, LatencyMonitor
from tillflow.streaming.runner import start_foreach_batch

_STORE_COLUMNS = (
    "customer_id",
    "push_id",
    "pushed_at",
    "invoice_date",
    *STORED_FEATURES,
)
_PUSH_INPUTS = ("customer_id", "push_id", "pushed_at", *MODEL_INPUTS)


class RegisteredModel:
    """A named model whose latest version is reloaded from the registry for every batch."""

    def __init__(self, spark: SparkSession, models: TableSource, name: str):
        self._spark = spark
        self._models = models
        self._name = name
        self.load()

    def load(self) -> SegmentModel:
        """Load the latest version. Raises ``UnknownModelError`` if there is none."""
        return SegmentModel.named(read_table(self._spark, self._models), self._name)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the latest model version."""
        return self.load().predict(df)


def start_online_store(
    pushes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest push into ``<output>/store``, regardless of arrival order."""
    store = KeyedTable(
        pushes.sparkSession, f"{output}/store", CUSTOMER_KEYS, PUSH_ORDER
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        store.upsert(
            get_latest_records(batch_df, CUSTOMER_KEYS, PUSH_ORDER), batch_label
        )

    stream = require_schema(pushes, FEATURE_PUSHES).select(*_STORE_COLUMNS)
    return start_foreach_batch(stream, process_batch, output, interval)


def start_scoring(
    live: DataFrame,
    store: TableSource,
    model: Model,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every live line, with its stored features and segment, to ``<output>/predictions``.

    A ``store`` given by its path is read anew for every batch, so updates need no restart.
    """
    predictions_table = Table(live.sparkSession, f"{output}/predictions")

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        predictions_table.append(_score_batch(lines, store, model), batch_label)

    return start_foreach_batch(
        require_schema(live, LIVE_LINES), process_batch, output, interval
    )


def start_measured_scoring(
    live: DataFrame,
    store: TableSource,
    model: Model,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``start_scoring``, but also monitor the job's own latency in ``<output>/windows``.

    ``current_ts`` is overwritten with each line's ingestion time.
    """
    predictions_table = Table(live.sparkSession, f"{output}/predictions")
    monitor = LatencyMonitor(live.sparkSession, output)

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        scored_df = predictions_table.append(
            _score_batch(lines, store, model), batch_label
        ).written_by(batch_label)
        monitor.advance(as_scoring_times(scored_df, "event_id"), batch_label)

    ingestion_ms = F.unix_millis(F.current_timestamp())
    timestamped_df = require_schema(live, LIVE_LINES).withColumn(
        "current_ts", ingestion_ms
    )
    return start_foreach_batch(timestamped_df, process_batch, output, interval)


def start_features_and_scores(
    live: DataFrame,
    categories: TableSource,
    model: Model,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each live line with serving features computed up to and including that line."""
    spark = live.sparkSession
    flow = ServingFlow(spark, output)
    predictions_table = Table(spark, f"{output}/predictions")

    def write_predictions(totals: DataFrame, batch_label: str) -> None:
        features = with_features(totals).select(
            "event_id", "customer_id", "feature_event_id", "line_count", *MODEL_INPUTS
        )
        predictions_table.append(model.predict(features), batch_label)

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        flow.advance(
            lines, read_table(spark, categories), batch_label, write_predictions
        )

    return start_foreach_batch(
        require_schema(live, LIVE_LINES), process_batch, output, interval
    )


def start_fresh_scoring(
    live: DataFrame,
    pushes: DataFrame,
    model: Model,
    output: str,
    interval: str | None = None,
    disorder: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Score each live line using an as-of join against the feature pushes received so far.

    Pushes may run arbitrarily far ahead of the lines. A push is evicted only when a newer one is
    behind the watermark, which trails the live lines by ``disorder``. Lines behind the watermark
    are scored against the remaining state and recorded in ``<output>/late_lines``.
    """
    spark = live.sparkSession
    predictions_table = Table(spark, f"{output}/predictions")
    late_monitor = LateLineMonitor(spark, output, disorder)
    state_table = KeyedTable(
        spark,
        f"{output}/state/pushes",
        [*CUSTOMER_KEYS, "push_id"],
        bucket_by=CUSTOMER_KEYS,
    )
    line_columns = ["event_id", "customer_id", "current_ts"]

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        lines = batch_df.filter("event_id IS NOT NULL").select(*line_columns)
        available_pushes = batch_df.filter("push_id IS NOT NULL").select(*_PUSH_INPUTS)
        if (
            stored_pushes := state_table.before(batch_label, matching=batch_df)
        ) is not None:
            available_pushes = available_pushes.unionByName(stored_pushes)

        def write_predictions() -> None:
            scored_df = model.predict(
                join_features_asof(lines, available_pushes, MODEL_INPUTS)
            )
            predictions_table.append(
                scored_df.select("event_id", *CUSTOMER_KEYS, "push_id", "prediction"),
                batch_label,
            )

        def update_state() -> None:
            is_before_watermark = F.unix_millis("pushed_at") < late_monitor.horizon(
                batch_label
            )
            latest_before_watermark = get_latest_records(
                available_pushes.filter(is_before_watermark), CUSTOMER_KEYS, PUSH_ORDER
            )
            state_table.refill(
                latest_before_watermark.unionByName(
                    available_pushes.filter(~is_before_watermark).distinct()
                ),
                batch_df,
                batch_label,
            )

        run_concurrently(
            spark,
            write_predictions,
            update_state,
            lambda: late_monitor.advance(lines, lines, batch_label),
        )

    feature_updates = require_schema(pushes, FEATURE_PUSHES).select(*_PUSH_INPUTS)
    events = require_schema(live, LIVE_LINES).select(*line_columns)
    combined_df = events.unionByName(feature_updates, allowMissingColumns=True)
    return start_foreach_batch(combined_df, process_batch, output, interval)


def _score_batch(lines: DataFrame, store: TableSource, model: Model) -> DataFrame:
    return score_lines(
        lines, read_table(lines.sparkSession, store, matching=lines), model
    )
