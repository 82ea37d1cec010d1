"""Helpers shared by all message formats: keys, sender headers, schema ids and decode status."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import with_column_no_pushdown
from tillflow.operators.running import add_row_numbers
from tillflow.operators.skew import plan_layout

# Schema registry ids for each message schema.
RAW_AVRO_SCHEMA_ID = 21
RAW_PROTOBUF_SCHEMA_ID = 22
LIVE_AVRO_SCHEMA_ID = 23
FEATURE_AVRO_SCHEMA_ID = 31
PUSH_AVRO_SCHEMA_ID = 32
PREDICTION_AVRO_SCHEMA_ID = 41

# Sender headers that identify a message, keyed by output column name.
SENDER_HEADERS = {
    "task_id": "task.id",
    "task_generation": "task.generation",
    "current_iteration": "current.iteration",
}


def to_keyed_records(
    df: DataFrame,
    value: Column,
    order_by: str,
    key_field: str | None = None,
    generation: int = 0,
) -> DataFrame:
    """Build one message per row, numbered from 0 by ``order_by`` within each shard (sender task).

    The key is ``key_field`` cast to a string, or null if no key field is given.
    """
    key = record_key(key_field, df.columns)
    numbered_df = add_row_numbers(
        df, "_iteration", plan_layout(df, ["shard"], [order_by])
    )
    headers = build_sender_headers("shard", str(int(generation)), "_iteration")
    return numbered_df.select(
        order_by, "shard", key, value.alias("record_value"), headers
    )


def record_key(key_field: str | None, fields: list[str]) -> Column:
    """Return ``key_field`` (one of ``fields``) cast to a string, or null if it is None."""
    if key_field is not None and key_field not in fields:
        raise ValueError(f"the key field {key_field!r} is not one of {fields}")
    return (
        (F.lit(None) if key_field is None else F.col(key_field))
        .cast("string")
        .alias("record_key")
    )


def build_sender_headers(task: str, generation: str, iteration: str) -> Column:
    """Build the array of three sender headers from SQL expressions."""
    headers = ", ".join(
        f"named_struct('name', '{name}', 'number', bigint({expr}))"
        for name, expr in zip(
            SENDER_HEADERS.values(), (task, generation, iteration), strict=True
        )
    )
    return F.expr(f"array({headers}) AS headers")


def extract_sender_headers() -> list[Column]:
    """Extract the three sender headers as columns, using the last entry for duplicate names."""
    return [
        F.expr(
            f"try_element_at(filter(headers, h -> h.name = '{name}'), -1).number AS {column}"
        )
        for column, name in SENDER_HEADERS.items()
    ]


def get_distinct_payloads(records_df: DataFrame, topic: str) -> DataFrame:
    """Return the id and payload of each message in a topic, deduplicating redeliveries."""
    return (
        records_df.filter(F.col("topic") == topic)
        .select("message_id", "payload")
        .distinct()
    )


def with_decode_status(
    df: DataFrame,
    passthrough_cols: list[str],
    valid_expr: str,
    fields: Mapping[str, str],
) -> DataFrame:
    """Select ``passthrough_cols``, ``status`` (ok, empty or bad) and fields (null unless ok)."""
    status = f"CASE WHEN payload IS NULL THEN 'empty' WHEN {valid_expr} THEN 'ok' ELSE 'bad' END"
    struct_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    result = F.expr(
        f"named_struct('status', {status}, 'fields', named_struct({struct_args}))"
    )
    return with_column_no_pushdown(df, "_outcome", result).selectExpr(
        *passthrough_cols,
        "_outcome.status",
        *[
            f"if(_outcome.status = 'ok', _outcome.fields.{name}, NULL) AS {name}"
            for name in fields
        ],
    )


def damaged(decoded_df: DataFrame) -> DataFrame:
    """Return quarantine records for messages that failed to decode."""
    return decoded_df.filter("status = 'bad'").select("message_id", "payload")
