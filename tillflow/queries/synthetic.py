"""Queries that generate load-test traffic resembling the live lines."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.messaging import DECODERS
from tillflow.plans.synthesis import infer_live_line_rules, write_synthetic_table
from tillflow.queries.inputs import load
from tillflow.schemas import LIVE_LINE_BODY
from tillflow.session import new_scratch_path
from tillflow.sources.messages import extract_sender_headers
from tillflow.streaming.synthetic import emit_synthetic_rows, send_generated_messages


def synthesize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic, rule-based table with the same row count as ``live_lines``."""
    lines_df = load(spark, data_dir, "live_lines")
    output_path = new_scratch_path(spark, "synthetic")
    rules = infer_live_line_rules(lines_df, f"{output_path}/pools")
    return write_synthetic_table(
        spark, output_path, lines_df.count(), rules=rules
    ).read()


def synthesize_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Emit the rows of ``synthesize_table`` as a stream, timestamping each row."""
    lines_df = load(spark, data_dir, "live_lines")
    output_path = new_scratch_path(spark, "synthetic")
    rules = infer_live_line_rules(lines_df, f"{output_path}/pools")
    row_count = lines_df.count()
    rows_per_batch = max(1, math.ceil(row_count / num_batches))
    return emit_synthetic_rows(
        spark, output_path, row_count, rows_per_batch, rules=rules
    ).read()


def generated_traffic_stream(
    spark: SparkSession, data_dir: str, tasks: int = 10
) -> DataFrame:
    """Generate keyed Avro live lines from producers that restart halfway, then decode them."""
    lines_df = load(spark, data_dir, "live_lines")
    output_path = new_scratch_path(spark, "traffic")
    messages_per_task = math.ceil(lines_df.count() / tasks)
    send_messages = partial(
        send_generated_messages,
        spark,
        output_path,
        infer_live_line_rules(lines_df, f"{output_path}/pools"),
        tasks=tasks,
        messages_per_task=messages_per_task,
        messages_per_batch=math.ceil(messages_per_task / 2),
        key_field="customer_id",
    )
    send_messages(max_batches=1)
    task, generation, iteration = extract_sender_headers()
    decoded_df = DECODERS["live_avro"](send_messages().read())
    return decoded_df.select(
        task, iteration, generation, "record_key", *LIVE_LINE_BODY.names
    )
