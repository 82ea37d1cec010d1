"""Codec for plain JSON messages with string and 64-bit integer fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.expressions import with_column_no_pushdown
from tillflow.functions.json import parse_json_object
from tillflow.schemas import EXTERNAL_NAMES
from tillflow.sources.messages import with_decode_status

# The JSON value type accepted for each column type. Null is always accepted.
_ACCEPTED_TYPES = {"string": "STRING", "bigint": "BIGINT"}


def encode(schema: StructType, names: Mapping[str, str] = EXTERNAL_NAMES) -> Column:
    """Encode the columns of ``schema`` as a JSON object keyed by their external ``names``."""
    aliased_cols = ", ".join(
        f"`{name}` AS `{names.get(name, name)}`" for name in schema.names
    )
    return F.to_json(F.expr(f"struct({aliased_cols})"), {"ignoreNullFields": "false"})


def decode(
    messages: DataFrame, schema: StructType, names: Mapping[str, str] = EXTERNAL_NAMES
) -> DataFrame:
    """Decode each message's ``payload``, adding ``status`` and the fields of ``schema``.

    Missing fields are null and unknown fields are ignored. Unlike ``from_json``, this does not
    coerce types: a number in a string field, or a fractional value in an integer field, makes the
    message invalid.
    """
    json_keys = [names.get(name, name) for name in schema.names]
    field_exprs, checks = {}, ["_object IS NOT NULL"]
    for field, key in zip(schema, json_keys, strict=True):
        dtype = field.dataType.simpleString()
        value_expr = f"_object.`{key}`"
        if dtype not in _ACCEPTED_TYPES:
            raise TypeError(f"cannot read the {dtype} field {field.name} from JSON")
        field_exprs[field.name] = f"try_cast({value_expr} AS {dtype})"
        checks.append(
            f"nvl(schema_of_variant({value_expr}), 'VOID') IN ('VOID', '{_ACCEPTED_TYPES[dtype]}')"
        )
    text_df = messages.withColumn("_text", F.expr("try_validate_utf8(string(payload))"))
    parsed_df = with_column_no_pushdown(
        text_df, "_object", parse_json_object("_text", json_keys)
    )
    return with_decode_status(
        parsed_df, messages.columns, " AND ".join(checks), field_exprs
    )
