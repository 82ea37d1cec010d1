"""Strict parsing of JSON objects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_end_of_text"


def parse_json_object(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Extract ``keys`` as a struct of variants, or null unless the text is exactly one JSON object.

    Spark stops parsing after the first JSON value and would accept ``{}garbage``. To reject that,
    the text is wrapped in an array whose second element, a checksum sentinel, must parse and match.
    """
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_KEY}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}, {_SENTINEL_KEY}: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        F.array(parsed), lambda values: F.get(values, 1)[_SENTINEL_KEY] == checksum
    )
    return F.get(F.get(validated, 0), 0)


def variant_type(value: Column) -> Column:
    """Return a variant's type: ``VOID`` (null or absent), ``BIGINT``, ``STRING``, ``DOUBLE``, ..."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
