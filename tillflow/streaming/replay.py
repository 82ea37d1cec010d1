"""Replay stored tables through a streaming job for backtesting or testing restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.skew import repartition_small_input
from tillflow.session import run_concurrently, new_scratch_path
from tillflow.streaming.runner import await_all

# A delivery may come from only a few input splits. Small files let all cores read it in parallel.
_ROWS_PER_FILE = 100_000


class Feed(NamedTuple):
    """A table to replay and the integer SQL expression that defines its arrival order."""

    rows: DataFrame
    position: str


def replay(
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    *feeds: Feed,
    deliveries: int = 2,
    in_step: bool = False,
    ends: Sequence[int] | None = None,
    at_end: Callable[[], None] | None = None,
) -> None:
    """Split the feeds into ordered deliveries and restart the job after staging each one.

    ``start_job`` receives one file stream per feed, and its queries must stop once they have caught
    up. With ``in_step``, the feeds' positions are treated as comparable and share the same split
    points. ``ends`` sets the inclusive end position of every delivery except the last. ``at_end``
    is called after all rows are staged, before the job's final run.
    """
    spark = feeds[0].rows.sparkSession
    staging_paths = [new_scratch_path(spark, "inbox") for _ in feeds]
    if ends is not None:
        split_points, deliveries = [list(ends)] * len(feeds), len(ends) + 1
    elif in_step:
        split_points = [_compute_split_points(feeds, deliveries)] * len(feeds)
    else:
        split_points = [_compute_split_points([feed], deliveries) for feed in feeds]

    for index in range(deliveries):
        staging_args = zip(feeds, split_points, staging_paths, strict=True)
        streams = run_concurrently(
            spark, *[partial(_stage_delivery, index, *args) for args in staging_args]
        )
        if at_end is not None and index == deliveries - 1:
            at_end()
        await_all(start_job(*streams))


def _compute_split_points(feeds: Sequence[Feed], deliveries: int) -> list[int]:
    if deliveries == 1:
        return []
    positions = reduce(
        DataFrame.union, (f.rows.selectExpr(f"{f.position} AS at") for f in feeds)
    )
    quantiles = [index / deliveries for index in range(1, deliveries)]
    return positions.agg(F.percentile_approx("at", quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)


def _stage_delivery(number: int, feed: Feed, cuts: list[int], inbox: str) -> DataFrame:
    df, position = feed.rows, F.expr(feed.position)
    if number > 0:
        df = df.filter(position > cuts[number - 1])
    if number < len(cuts):
        df = df.filter((position <= cuts[number]) | position.isNull())
    writer = repartition_small_input(df, bytes_per_task=1 << 20).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.parquet(inbox, mode="append")
    return df.sparkSession.readStream.schema(df.schema).parquet(inbox)
