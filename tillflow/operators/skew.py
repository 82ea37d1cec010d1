"""Handle data skew by detecting hot keys and splitting them into ordered slices.

A window over ``partitionBy(key)`` sends all rows of a key to one task. This module range-partitions
each hot key on its ordering columns into slices that are processed in parallel. Sampling only
determines the slice boundaries: every row is processed, and results do not depend on the boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import quote_column_names

SLICE_COLUMN = "_slice"

# Row count above which a key is hot, provided that it would also fill half a partition.
HEAVY_KEY_SETTING = "spark.tillflow.heavyKeyRows"
_DEFAULT_HEAVY_KEY_ROWS = 50_000

# Keep slices much smaller than partitions so that hash partitioning balances the load.
_SLICES_PER_PARTITION = 8
_SLICES_PER_HEAVY_KEY = 4

# Together these cap the sample at about two million rows, regardless of input size.
_MAX_SLICES = 131_072
_SAMPLES_PER_SLICE = 16

_SAMPLES_PER_TASK = 50_000
_PARTITION_ROW_BOUNDS = (5_000, 4_000_000)
_SMALL_TASK_BYTES = 128 << 10
_LARGE_TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class PartitionLayout:
    """Describes how the rows of a DataFrame are partitioned across tasks.

    ``order`` must be non-null and unique within ``keys``. ``hot_hashes`` maps each hot key's hash
    to its estimated slice count, and ``cuts`` is a constant array holding the lower bound of each
    slice after the first. A ``staged`` layout covers only hot-key rows and makes each running
    aggregate materialize its input first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    partitions: int
    hot_hashes: Mapping[int, int] = field(default_factory=dict)
    cuts: Column | None = None
    slices: int = 1
    staged: bool = False

    @property
    def is_split(self) -> bool:
        """Whether any key is split into slices."""
        return self.slices > 1

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(
            f"{_key_hash(self.keys)} IN ({_format_long_literals(self.hot_hashes)})"
        )

    def lanes(self) -> Column:
        """Return the number of tasks to distribute each row's key across."""
        map_entries_sql = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.hot_hashes.items()
        )
        return F.when(
            self.is_hot(), F.expr(f"map({map_entries_sql})[{_key_hash(self.keys)}]")
        ).otherwise(1)

    def apart(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, PartitionLayout], DataFrame],
    ) -> DataFrame:
        """Apply chained running aggregates to regular and hot keys separately and union the results.

        A sliced aggregate reads its input twice, so chaining them would double the query plan at
        each step. Separating the keys lets regular keys share one shuffle, and only hot keys are
        materialized between steps.
        """
        if not self.is_split:
            return transform(rows, self)
        regular_df = transform(
            rows.filter(~self.is_hot()),
            PartitionLayout(self.keys, self.order, self.partitions),
        )
        return regular_df.unionByName(
            transform(rows.filter(self.is_hot()), replace(self, staged=True))
        )

    def group(self, keys: Sequence[str]) -> list[str]:
        """Return the grouping columns: ``keys``, plus the slice column if any key is split."""
        return [*keys, SLICE_COLUMN] if self.is_split else list(keys)

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the slice index column. All rows of a regular key are in slice 0."""
        return rows.withColumn(SLICE_COLUMN, self._slice())

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key and slice.

        Every downstream window whose partition keys include the layout's keys reuses this shuffle.
        """
        return rows.repartition(
            self.partitions, *(self.group(self.keys) or [SLICE_COLUMN])
        )

    def _slice(self) -> Column:
        """Return the slice index by binary search: the boundary count at or before a hot-key row."""
        if not self.is_split:
            return F.lit(0)
        sort_key = F.struct(*self.order)

        def binary_search_step(index: Column, step: Column) -> Column:
            boundary_reached = F.get(self.cuts, index + step - 1) <= sort_key
            return F.when(boundary_reached, index + step).otherwise(index)

        step_sizes = F.lit(
            [1 << bit for bit in reversed(range(self.slices.bit_length()))]
        )
        return F.when(
            self.is_hot(), F.aggregate(step_sizes, F.lit(0), binary_search_step)
        ).otherwise(0)


def plan_layout(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> PartitionLayout:
    """Detect hot keys in ``rows`` and choose their slice boundaries.

    This triggers a count and, for a large input, one scan of the key and ordering columns.
    """
    conf = rows.sparkSession.conf
    total = rows.count()
    num_partitions = _choose_partition_count(
        total, int(conf.get("spark.sql.shuffle.partitions"))
    )
    unsplit_layout = PartitionLayout(tuple(keys), tuple(order), num_partitions)
    rows_per_slice = max(
        1,
        int(conf.get(HEAVY_KEY_SETTING, str(_DEFAULT_HEAVY_KEY_ROWS)))
        / _SLICES_PER_HEAVY_KEY,
        total / min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES),
    )
    if total <= rows_per_slice * _SLICES_PER_HEAVY_KEY:
        return unsplit_layout

    stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    sort_keys_df = rows.selectExpr(
        f"{_key_hash(keys)} AS key", f"struct({quote_column_names(order)}) AS at"
    )
    sample_df = sort_keys_df.sample(stride / rows_per_slice, seed=0).persist()
    try:
        hot_keys_df = (
            sample_df.groupBy("key")
            .count()
            .filter(f"count > {stride * _SLICES_PER_HEAVY_KEY}")
        )
        if not (sample_counts := dict(hot_keys_df.collect())):
            return unsplit_layout
        hot_sample_df = sample_df.filter(
            f"key IN ({_format_long_literals(sample_counts)})"
        ).select("at")
        boundaries, num_slices = _compute_slice_boundaries(
            hot_sample_df, sum(sample_counts.values()), stride
        )
    finally:
        sample_df.unpersist()
    hot_hashes = {
        key_hash: count // stride for key_hash, count in sample_counts.items()
    }
    return replace(
        unsplit_layout, hot_hashes=hot_hashes, cuts=boundaries, slices=num_slices
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is very large without statistics."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(
    rows: DataFrame, bytes_per_task: int = _SMALL_TASK_BYTES
) -> DataFrame:
    """Repartition a small input, often a single split, to parallelize expensive downstream work.

    A large input already has many splits and is not shuffled.
    """
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(
        size_bytes // bytes_per_task, rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _LARGE_TASK_BYTES
        else rows
    )


def coalesce_small_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce small partitions to reduce task overhead without a shuffle."""
    size_bytes = estimate_size_bytes(rows)
    target_parallelism = min(
        size_bytes // _SMALL_TASK_BYTES,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    num_partitions = max(1, target_parallelism, size_bytes // _LARGE_TASK_BYTES)
    return rows.coalesce(num_partitions) if num_partitions <= _MAX_SLICES else rows


def _compute_slice_boundaries(
    sample_df: DataFrame, size: int, stride: int
) -> tuple[Column, int]:
    """Return every ``stride``-th sampled sort key as a boundary, and the resulting slice count.

    The sample is range-partitioned and sorted in parallel, so only the boundaries are collected.
    """
    partitioned_df = sample_df.repartitionByRange(
        math.ceil(size / _SAMPLES_PER_TASK), "at"
    )
    is_boundary = F.monotonically_increasing_id() % stride == stride - 1
    boundaries_df = partitioned_df.sortWithinPartitions("at").filter(is_boundary)
    boundaries_json, num_boundaries = boundaries_df.selectExpr(
        "to_json(collect_list(at))", "count(*)"
    ).first()
    return (
        F.sort_array(
            F.from_json(F.lit(boundaries_json), f"array<{sample_df.dtypes[0][1]}>")
        ),
        num_boundaries + 1,
    )


def _format_long_literals(hashes: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in hashes)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({quote_column_names(keys)})" if keys else "0L"


def _choose_partition_count(total: int, shuffle_partitions: int) -> int:
    min_rows, max_rows = _PARTITION_ROW_BOUNDS
    return max(
        2,
        min(shuffle_partitions, math.ceil(total / min_rows)),
        math.ceil(total / max_rows),
    )
