"""Parquet tables with upsert support, for state and stores that other jobs read."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.running import get_latest_records
from tillflow.operators.skew import estimate_size_bytes
from tillflow.sources.files import Folder
from tillflow.sources.tables import (
    Table,
    compute_bucket_id,
    validate_label,
    generate_unique_name,
    find_affected_buckets,
)

BUCKET_BYTES_SETTING = "spark.tillflow.bucketBytes"
_DEFAULT_BUCKET_BYTES = 16 << 20

# Retain a replaced bucket for this many further upserts so that in-flight readers can finish.
_RETAINED_VERSIONS = 8


class KeyedTable(Table):
    """A table with one row per key, chosen by highest ``newest_by`` and then by latest write.

    Rows are hash-bucketed on ``bucket_by`` (all keys by default), and each write reads and
    rewrites only the affected buckets. The bucket count increases when buckets exceed
    ``spark.tillflow.bucketBytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        bucket_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._newest_by = newest_by
        self._bucket_by = list(bucket_by or keys)
        self._written_here: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def has(self, label: str) -> bool:
        """Return whether the upsert with this label has been committed."""
        return self._number_of(label) is not None

    def before(self, label: str, matching: DataFrame | None = None) -> DataFrame | None:
        """Read the snapshot preceding ``label`` (stable on retry), or None if there is none."""
        latest_number = self._versions.highest_number()
        version_number = (self._number_of(label) or latest_number + 1) - 1
        return (
            self._scan(self._version(version_number), matching)
            if version_number
            else None
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the upsert with this label."""
        version = self._version(self._number_of(label))
        df = self._load(version["written"], StructType.fromJson(version["schema"]))
        return df.filter(F.col("_part") == label).drop("_part")

    def upsert(
        self, df: DataFrame, label: str | None = None, delete: Column | None = None
    ) -> KeyedTable:
        """Insert or update one row per key, deleting keys whose row satisfies ``delete``."""
        label, is_deleted = label or generate_unique_name(), F.lit(
            False if delete is None else delete
        )

        def merge(bucket_folders: list[str | None]) -> DataFrame:
            merged_df = df.withColumns(
                {"_part": F.lit(label), "_gone": is_deleted, "_new": F.lit(True)}
            )
            if any(bucket_folders):
                existing_df = self._load(bucket_folders, df.schema)
                merged_df = merged_df.unionByName(existing_df, allowMissingColumns=True)
                merged_df = get_latest_records(
                    merged_df, self._keys, [*self._newest_by, "_new"]
                )
            return merged_df.filter("_gone IS NOT TRUE").drop("_gone", "_new")

        return self._rewrite(df, merge, df.schema, label)

    def refill(self, df: DataFrame, matching: DataFrame, label: str) -> KeyedTable:
        """Overwrite the buckets selected by ``read(matching)`` with ``df``."""
        labelled_df = df.withColumn("_part", F.lit(label))
        return self._rewrite(matching, lambda _: labelled_df, df.schema, label)

    def _rewrite(
        self,
        matching: DataFrame,
        build_rows: Callable[[list], DataFrame],
        schema: StructType,
        label: str,
    ) -> KeyedTable:
        """Rewrite the buckets for ``matching`` by applying ``build_rows`` to their folders."""
        if self.has(label):
            return self
        previous = self._current() if self.exists() else {"folders": [None]}
        folders = list(previous["folders"])
        affected_buckets = find_affected_buckets(
            matching, self._bucket_by, len(folders)
        )
        written_bytes = self._write(
            build_rows([folders[bucket] for bucket in affected_buckets]),
            folders,
            affected_buckets,
        )
        max_bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        if written_bytes > max_bucket_bytes * len(affected_buckets):
            # Rebucket based on total table size, since more buckets would not split a hot key.
            table_df = self._load(folders, schema)
            if size_ratio := estimate_size_bytes(table_df) // (
                max_bucket_bytes * len(folders)
            ):
                affected_buckets = range(len(folders) << size_ratio.bit_length())
                self._write(
                    table_df,
                    folders := [None] * len(affected_buckets),
                    affected_buckets,
                )

        # The latest version records its own label, so only the previous one needs a marker file.
        if "label" in previous and not self._versions.has(
            marker := f"label-{previous['label']}"
        ):
            self._versions.publish_text(marker, str(previous["number"]))
        written_folders = [folders[bucket] for bucket in affected_buckets]
        self._publish(
            schema,
            folders,
            bucket_by=self._bucket_by,
            label=label,
            written=written_folders,
        )
        self._expire(set(folders))
        return self

    def _number_of(self, label: str) -> int | None:
        if self._versions.has(marker := f"label-{validate_label(label)}"):
            return int(self._versions.read_text(marker))
        latest = self._current() if self.exists() else {}
        return latest["number"] if latest.get("label") == label else None

    def _write(
        self, df: DataFrame, folders: list[str | None], buckets: Sequence[int]
    ) -> int:
        """Write the buckets, update ``folders`` in place, and return the bytes written."""
        self._versions.create()
        folder = Folder(
            self.spark, path := f"{self.path}/{(name := generate_unique_name())}"
        )
        if len(folders) == 1:
            df.write.parquet(f"{path}/_bucket=0")
        else:
            df = df.withColumn(
                "_bucket", compute_bucket_id(self._bucket_by, len(folders))
            )
            df.hint("rebalance", "_bucket").write.parquet(path, partitionBy="_bucket")
        for bucket in buckets:
            partition_dir = f"_bucket={bucket}"
            folders[bucket] = (
                f"{name}/{partition_dir}" if folder.has(partition_dir) else None
            )
        self._written_here |= {folders[bucket] for bucket in buckets} - {None}
        return folder.size()

    def _expire(self, active_folders: set[str | None]) -> None:
        """Delete buckets written by this instance that no retained version references."""
        self._replaced.append(self._written_here - active_folders)
        self._written_here &= active_folders
        if len(self._replaced) > _RETAINED_VERSIONS:
            root = Folder(self.spark, self.path)
            for bucket in self._replaced.popleft():
                root.remove(bucket)
