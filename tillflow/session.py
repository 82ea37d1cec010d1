"""Session settings, shared scratch space, and helpers for jobs with multiple outputs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.files import Folder

# These settings do not affect results, so jobs can also run in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_STORED: ContextVar[list[str]] = ContextVar("stored")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_scratch_dir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back to truncate lineage."""
    path = new_scratch_path(rows.sparkSession, prefix)
    _STORED.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories written by ``stored`` within this context."""
    token = _STORED.set(paths := [])
    try:
        yield
    finally:
        _STORED.reset(token)
        for root, name in (path.rsplit("/", 1) for path in paths):
            Folder(spark, root).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context.

    The cache is materialized eagerly so concurrent readers do not each populate it on different
    executors. Partitions lost with an executor are recomputed from lineage.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tillflow-")
