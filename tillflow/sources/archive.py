"""Parquet archives partitioned by shard or by time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import window_start
from tillflow.operators.running import add_row_numbers
from tillflow.operators.skew import plan_layout
from tillflow.sources.tables import Table

SMALL_FILE_ROWS = 100
LARGE_FILE_ROWS = 1_000_000


class ArchiveMismatchError(RuntimeError):
    """Raised when the row counts of a compacted archive differ from those of its source."""


@dataclass(frozen=True)
class TimeBuckets:
    """Timestamp bucketing. Consecutive buckets share a partition to limit the partition count."""

    column: str
    size: timedelta = timedelta(seconds=10)
    per_folder: int = 360

    FOLDER_COLUMN = "period_ms"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``bucket_start`` and the partition column, derived only from each row's timestamp."""
        timestamp = F.col(self.column)
        bucket_start = window_start(F.unix_millis(timestamp), self.size)
        return df.withColumns(
            {"bucket_start": bucket_start, self.FOLDER_COLUMN: self._folder(timestamp)}
        )

    def between(
        self, archive_df: DataFrame, start: datetime, end: datetime
    ) -> DataFrame:
        """Return the rows in ``[start, end)``, pruning partitions outside that range."""
        start = F.lit(start)
        end = F.lit(end)
        timestamp = F.col(self.column)
        inclusive_end = end - F.expr("INTERVAL 1 MICROSECOND")
        partition_filter = F.col(self.FOLDER_COLUMN).between(
            self._folder(start), self._folder(inclusive_end)
        )
        return archive_df.filter(
            partition_filter & timestamp.between(start, inclusive_end)
        )

    def _folder(self, timestamp: Column) -> Column:
        return F.unix_millis(
            window_start(F.unix_millis(timestamp), self.size * self.per_folder)
        )


def write_archive(
    df: DataFrame,
    path: str,
    partition_col: str = "shard",
    rows_per_file: int = LARGE_FILE_ROWS,
) -> None:
    """Write a new archive without a shuffle, so a skewed partition is written by many tasks."""
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy=partition_col
    )


def compact_archive(
    archive_df: DataFrame,
    path: str,
    sort_col: str,
    partition_col: str = "shard",
    rows_per_file: int = LARGE_FILE_ROWS,
) -> Table:
    """Compact an archive into the fewest files per partition, each a contiguous ``sort_col`` range.

    The output is published only after its row counts are validated. The source is not modified.
    """

    def validate_row_counts(compacted_df: DataFrame) -> None:
        weighted_df = archive_df.selectExpr(partition_col, "1 AS weight").union(
            compacted_df.selectExpr(partition_col, "-1")
        )
        count_diff_df = weighted_df.groupBy(partition_col).agg(
            F.sum("weight").alias("lost")
        )
        if (mismatch := count_diff_df.filter("lost <> 0").first()) is not None:
            raise ArchiveMismatchError(
                f"row counts differ after compaction: {mismatch}"
            )

    numbered_df = add_row_numbers(
        archive_df, "_row", plan_layout(archive_df, [partition_col], [sort_col])
    )
    repartitioned_df = numbered_df.repartition(
        partition_col, F.expr(f"_row div {rows_per_file}")
    )
    return Table(archive_df.sparkSession, path).replace(
        repartitioned_df.sortWithinPartitions(partition_col, sort_col).drop("_row"),
        validate_row_counts,
        partitionBy=partition_col,
        maxRecordsPerFile=rows_per_file,
    )


def build_compaction_report(source_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Summarize archived feature pushes per shard, with file counts before and after compaction."""
    file_count = F.count_distinct("_metadata.file_path")
    summary_df = compacted_df.groupBy("shard").agg(
        F.expr("count(*) AS pushes"),
        F.expr("count(DISTINCT customer_id) AS customers"),
        F.expr("min(push_id) AS first_id"),
        F.expr("max(push_id) AS last_id"),
        file_count.alias("files_after"),
    )
    source_counts_df = source_df.groupBy("shard").agg(file_count.alias("files_before"))
    return summary_df.join(source_counts_df, "shard").selectExpr(
        "* EXCEPT (files_after)", "files_after"
    )
