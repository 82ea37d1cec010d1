"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def millis(duration: timedelta) -> int:
    """Return the duration in whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def convert_timestamp(value: ColumnOrName, unit_or_pattern: str) -> Column:
    """Convert epoch ``seconds``, epoch ``millis`` or UTC text in a Spark pattern to a timestamp."""
    if unit_or_pattern == "seconds":
        return F.timestamp_seconds(value)
    if unit_or_pattern == "millis":
        return F.timestamp_millis(value)
    return F.try_to_timestamp(
        F.concat(value, F.lit(" Z")), F.lit(f"{unit_or_pattern} X")
    )


def window_start(epoch_ms: ColumnOrName, size: timedelta = MINUTE) -> Column:
    """Return the start of the tumbling window containing ``epoch_ms``. Handles pre-1970 times."""
    return F.timestamp_millis(
        as_column(epoch_ms) - F.pmod(epoch_ms, F.lit(millis(size)))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_millis(timestamp) / millis(DAY)).cast("int")
    )


def iso_instant(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, such as ``2024-01-01T22:00:00Z``."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    utc_string = (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).cast("string")
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))


def wall_clock_millis() -> Column:
    """Return the executor's epoch milliseconds per row. ``current_timestamp`` is fixed per query."""
    return F.expr("bigint(reflect('java.lang.System', 'currentTimeMillis'))")
