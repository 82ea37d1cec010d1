"""Codec for flat Avro records without unions. Does not require the spark-avro module."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillflow.schemas import INT
from tillflow.sources import wire
from tillflow.sources.messages import with_decode_status

# Maps each column type to (Avro storage type, SQL encode template, SQL decode template).
_STORAGE_TYPES = {
    "string": ("binary", "binary({})", "try_validate_utf8(string({}))"),
    "double": ("double", "{}", "{}"),
    "bigint": ("bigint", "{}", "{}"),
    "int": ("bigint", "{}", "try_cast({} AS int)"),
    "timestamp": (
        "bigint",
        "unix_millis({})",
        "timestamp_micros(try_multiply({}, 1000))",
    ),
}


def is_encodable(schema: StructType) -> Column:
    """Return a predicate checking that no field is null and every ``int`` field fits in 32 bits."""
    cast_exprs = [
        f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
        for field in schema
    ]
    return F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in cast_exprs))


def encode(schema: StructType, schema_id: int | None = None) -> Column:
    """Encode the columns of ``schema`` as an Avro record, with a schema prefix if an ID is given.

    The job fails if any row does not satisfy ``is_encodable``.
    """
    prefix = wire.build_schema_prefix(schema_id)

    @F.arrow_udf("binary")
    def to_avro(*columns: pa.Array) -> pa.Array:
        for field, column in zip(schema, columns):
            int_values = wire.integers(column) if field.dataType == INT else np.zeros(0)
            if column.null_count or (int_values != int_values.astype(np.int32)).any():
                raise ValueError(f"the Avro field {field.name} is null or out of range")
        return wire.concat_binary(prefix, *map(_write, columns))

    return to_avro(
        *[
            F.expr(_get_storage_type(field)[1].format(f"`{field.name}`"))
            for field in schema
        ]
    )


def decode(
    messages: DataFrame, schema: StructType, schema_id: int | None = None
) -> DataFrame:
    """Decode each message's ``payload``, adding ``status`` and the fields of ``schema``.

    A message is invalid if it has the wrong schema prefix, is truncated or contains invalid UTF-8.
    Trailing bytes after the record are ignored.
    """
    prefix = wire.build_schema_prefix(schema_id)
    storage_types = {f.name: _get_storage_type(f)[0] for f in schema}

    @F.arrow_udf(
        ", ".join(
            [
                "_sound boolean",
                *[f"`{name}` {dtype}" for name, dtype in storage_types.items()],
            ]
        )
    )
    def from_avro(payloads: pa.Array) -> pa.Array:
        reader = wire.PayloadReader(payloads, prefix)
        columns = [_read_field(reader, dtype) for dtype in storage_types.values()]
        return pa.StructArray.from_arrays(
            [reader.sound, *columns], ["_sound", *storage_types]
        )

    field_exprs = {
        f.name: _get_storage_type(f)[2].format(f"_record.`{f.name}`") for f in schema
    }
    is_valid_expr = " AND ".join(
        ["_record._sound", *[f"{expr} IS NOT NULL" for expr in field_exprs.values()]]
    )
    parsed_df = messages.withColumn("_record", from_avro("payload"))
    return with_decode_status(parsed_df, messages.columns, is_valid_expr, field_exprs)


def framed(record: Column, schema_id: int) -> Column:
    """Prepend the schema prefix to an unframed Avro record."""
    return F.concat(F.lit(wire.build_schema_prefix(schema_id)), record)


def _get_storage_type(field: StructField) -> tuple[str, str, str]:
    dtype = field.dataType.simpleString()
    if dtype not in _STORAGE_TYPES:
        raise TypeError(f"the {dtype} field {field.name} has no flat Avro encoding")
    return _STORAGE_TYPES[dtype]


def _write(column: pa.Array) -> pa.Array:
    if pa.types.is_floating(column.type):
        return wire.encode_doubles(column)
    if pa.types.is_integer(column.type):
        signed = wire.integers(column)
        return pc.if_else(
            column.is_valid(), wire.varints((signed << 1) ^ (signed >> 63)), None
        )
    return wire.concat_binary(_write(pc.binary_length(column)), column)


def _read_field(reader: wire.PayloadReader, dtype: str) -> np.ndarray | pa.Array:
    if dtype == "double":
        return reader.doubles()
    zigzag = reader.varints()
    signed = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    return reader.chunks(signed) if dtype == "binary" else signed
