"""Materialize intermediate tables in shared storage.

Materializing a step truncates its lineage, so a lost executor reruns one task instead of the job.
It also lets Spark split skewed join keys, which it cannot do while one side is a pending
aggregation. The operators here therefore materialize per-group results before joining them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import new_scratch_path
from tillflow.sources.files import Folder

# Maximum number of ids to broadcast when filtering rows, which avoids shuffling their text.
BROADCAST_IDS_SETTING = "spark.tillflow.broadcastIds"
_DEFAULT_MAX_BROADCAST_IDS = 2_000_000

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


class Workspace:
    """A new folder under ``spark.checkpoint.dir``. Leaving the block removes what was stored."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = new_scratch_path(spark, purpose)
        self._numbers = count()
        self._temporary: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        folder = Folder(self._spark, self._path)
        for table_name in self._temporary:
            folder.remove(table_name)

    def store(self, rows: DataFrame, name: str, *, keep: bool = False) -> DataFrame:
        """Write ``rows`` to Parquet and read them back. Set ``keep`` to retain the table on exit."""
        table_name = f"{next(self._numbers):03d}-{name}"
        if not keep:
            self._temporary.append(table_name)
        with frugal(self._spark):
            rows.write.parquet(f"{self._path}/{table_name}", compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(
            f"{self._path}/{table_name}"
        )


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size and clean up shuffle files as jobs finish."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_SETTINGS}
    try:
        for key, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def can_broadcast(ids: DataFrame) -> bool:
    """Return whether a materialized id table has at most ``spark.tillflow.broadcastIds`` rows."""
    return ids.count() <= int(
        ids.sparkSession.conf.get(
            BROADCAST_IDS_SETTING, str(_DEFAULT_MAX_BROADCAST_IDS)
        )
    )
