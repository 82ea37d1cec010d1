"""String checks and normalization for invoice fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName

# Placeholders for missing values in exports. Matching is exact: "NULL" and " " are not missing.
MISSING_VALUE_STRINGS = ("", "null")

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def is_missing(text: ColumnOrName) -> Column:
    """Return whether the text is null or a missing-value placeholder."""
    return F.coalesce(text, F.lit("")).isin(*MISSING_VALUE_STRINGS)


def lookup_key(description: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and control characters from the description."""
    return F.btrim(description, F.lit(_CONTROLS_AND_SPACE))


def strip_cancel_prefix(invoice_no: ColumnOrName) -> Column:
    """Remove a single leading ``C``, which marks a cancellation, from the invoice number."""
    return F.regexp_replace(invoice_no, "^C", "")


def lower_hex(data: ColumnOrName) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(data))
