"""Resumable streams that generate a fixed number of synthetic rows or messages."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate
from tillflow.functions.times import wall_clock_millis
from tillflow.plans.synthesis import DEFAULT_SEED
from tillflow.schemas import TOPIC_RECORDS
from tillflow.sources import avro
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.messages import (
    LIVE_AVRO_SCHEMA_ID,
    build_sender_headers,
    record_key,
    extract_sender_headers,
)
from tillflow.sources.presets import resolve_rules
from tillflow.sources.synthetic import Rule, fill_rows
from tillflow.sources.tables import Table
from tillflow.streaming.runner import start_foreach_batch, create_heartbeat_stream


def emit_synthetic_rows(
    spark: SparkSession,
    output: str,
    rows: int,
    rows_per_batch: int,
    *,
    rules: Mapping[str, Rule] | None = None,
    preset: str | None = None,
    seed: int = DEFAULT_SEED,
    max_batches: int | None = None,
) -> Table:
    """Append rule-generated rows to ``<output>/rows`` in batches until the total reaches ``rows``.

    ``current_ts`` is set to each row's emission time. If the job is interrupted or reaches
    ``max_batches``, another call resumes from the next row.
    """
    rules = resolve_rules(rules, preset)

    def generate_rows(iterations: DataFrame) -> DataFrame:
        return fill_rows(iterations, rules, seed).withColumn(
            "current_ts", wall_clock_millis()
        )

    def extract_iterations(written_df: DataFrame) -> DataFrame:
        return written_df.selectExpr(
            "0L task_id", "0L task_generation", "row_no current_iteration"
        )

    producer = _SyntheticRowProducer(
        Table(spark, f"{output}/rows"), output, generate_rows, extract_iterations
    )
    return producer.run(1, rows, rows_per_batch, max_batches)


def send_generated_messages(
    spark: SparkSession,
    output: str,
    rules: Mapping[str, Rule],
    *,
    tasks: int,
    messages_per_task: int,
    messages_per_batch: int,
    key_field: str | None = None,
    seed: int = DEFAULT_SEED,
    topic: str = "live_avro",
    schema_id: int = LIVE_AVRO_SCHEMA_ID,
    max_batches: int | None = None,
) -> Table:
    """Append keyed, framed Avro messages from multiple producer tasks to ``<output>/messages``.

    Each record has the fields in ``rules`` followed by its emission time. Null strings are written
    as the literal ``"null"``. Each task has its own random seed and shard, and sends
    ``messages_per_batch`` messages at a time. Another call resumes every task from its next
    iteration and increments its generation.
    """
    key = record_key(key_field, [*rules, "current_ts"])

    def generate_messages(iterations: DataFrame) -> DataFrame:
        task_seed = F.concat_ws(":", F.lit(seed), "task_id")
        lines = fill_rows(
            iterations, rules, task_seed, "task_id", "task_generation"
        ).fillna("null")
        lines = lines.withColumn("current_ts", wall_clock_millis())
        return lines.select(
            F.col("row_no") * tasks + F.col("task_id"),
            F.lit(topic),
            F.col("task_id").cast("int"),
            F.timestamp_millis("current_ts"),
            key,
            avro.encode(lines.select(*rules, "current_ts").schema, schema_id),
            build_sender_headers("task_id", "task_generation", "row_no"),
        ).toDF(*TOPIC_RECORDS.names)

    def extract_iterations(written_df: DataFrame) -> DataFrame:
        return written_df.select(*extract_sender_headers())

    producer = _SyntheticRowProducer(
        Table(spark, f"{output}/messages"),
        output,
        generate_messages,
        extract_iterations,
    )
    return producer.run(tasks, messages_per_task, messages_per_batch, max_batches)


class _SyntheticRowProducer:
    """Runs producer tasks in lockstep and checkpoints their offsets based on the rows written."""

    def __init__(
        self,
        table: Table,
        output: str,
        generate_rows: Callable,
        extract_iterations: Callable,
    ):
        self._table = table
        self._output = output
        self._make = generate_rows
        self._turns_of = extract_iterations
        self._positions = KeyedTable(
            table.spark, f"{output}/state/positions", ["task_id"]
        )

    def run(
        self, tasks: int, rows_per_task: int, batch_size: int, max_batches: int | None
    ) -> Table:
        spark, finished = self._table.spark, threading.Event()
        self._table.create(self._make(self._turns(tasks, 0, 0, 0)).schema)
        offset, generation = self._next_position(tasks)
        batch_count = 0

        def process_batch(_: DataFrame, batch_label: str) -> None:
            nonlocal offset, batch_count
            if finished.is_set() or self._positions.has(batch_label):
                return
            if offset < rows_per_task or self._table.has(batch_label):
                iterations = self._turns(
                    tasks, offset, min(offset + batch_size, rows_per_task), generation
                )
                self._table.append(self._make(iterations), batch_label)
                offset, batch_count = self._save_positions(batch_label), batch_count + 1
            if offset >= rows_per_task or batch_count == max_batches:
                finished.set()

        query = start_foreach_batch(
            create_heartbeat_stream(spark),
            process_batch,
            self._output,
            interval="50 milliseconds",
        )
        try:
            while query.isActive and not finished.wait(0.2):
                pass
        finally:
            query.stop()
        if not finished.is_set():
            query.awaitTermination()
        return self._table

    def _turns(
        self, tasks: int, start_offset: int, end_offset: int, generation: int
    ) -> DataFrame:
        return self._table.spark.range(
            start_offset * tasks, end_offset * tasks
        ).selectExpr(
            f"id % {tasks} AS task_id",
            f"{generation}L AS task_generation",
            f"id div {tasks} AS row_no",
        )

    def _next_position(self, tasks: int) -> tuple[int, int]:
        if not self._positions.exists():
            return 0, 0
        state_summary = self._positions.read().selectExpr(
            "count(*)", "max(sent)", "max(generation) + 1"
        )
        saved_task_count, *position = state_summary.first()
        if saved_task_count != tasks:
            raise ValueError(
                f"{self._output} was begun with {saved_task_count} tasks, not {tasks}"
            )
        return tuple(position)

    def _save_positions(self, batch_label: str) -> int:
        task_offsets = aggregate(
            self._turns_of(self._table.written_by(batch_label)),
            ["task_id"],
            "max(current_iteration) + 1 AS sent",
            "max(task_generation) AS generation",
        )
        return self._positions.upsert(task_offsets, batch_label).read().first().sent
