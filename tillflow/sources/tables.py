"""Versioned Parquet tables that stay consistent when a job is stopped, retried or rerun.

Each write goes to a new folder, and a numbered manifest lists the folders that make up the table,
so nothing is overwritten. Writes with a label, such as a micro-batch id, are idempotent. A table
supports one writer at a time and, like checkpoints, requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.expressions import quote_column_names
from tillflow.sources.files import Folder

TableSource = DataFrame | str


class Table:
    """A versioned table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._versions = Folder(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.has("1")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current version, pruning a keyed table to the buckets for ``matching``."""
        return self._scan(self._current(), matching)

    def read_stream(self) -> DataFrame:
        """Stream the existing rows and all future appends."""
        version = self._current()
        if version["bucket_by"]:
            raise ValueError(
                f"the table at {self.path} is updated in place and is no stream"
            )
        reader = self.spark.readStream.schema(StructType.fromJson(version["schema"]))
        return reader.parquet(
            f"{self.path}/{version['folders'][0]}", recursiveFileLookup=True
        )

    def create(self, schema: StructType) -> Table:
        """Create an empty table if none exists, so that readers need not wait for data."""
        return self if self.exists() else self.adopt(None, schema)

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None, **options
    ) -> Table:
        """Overwrite the table with ``df``. ``check`` gets the staged rows and may raise to abort.

        ``options`` are passed to Spark's Parquet writer, for example ``partitionBy``.
        """
        self._versions.create()
        df.write.save(
            staging_path := f"{self.path}/draft-{generate_unique_name()}",
            "parquet",
            **options,
        )
        if check is not None:
            check(self.spark.read.schema(df.schema).parquet(staging_path))
        return self.adopt(staging_path, df.schema)

    def adopt(self, staging_path: str | None, schema: StructType) -> Table:
        """Commit a folder staged by the caller as the full contents of the table."""
        folder = Folder(
            self.spark, f"{self.path}/{(name := generate_unique_name())}"
        ).create()
        if staging_path is not None:
            folder.move_in(staging_path, f"_part={name}")
        self._publish(schema, [name])
        return self

    def append(self, df: DataFrame, label: str) -> Table:
        """Append ``df`` unless a write with this label has already been committed."""
        if not self.create(df.schema).has(label):
            df.write.parquet(
                staging_path := f"{self.path}/draft-{generate_unique_name()}"
            )
            Folder(self.spark, self._parts()).move_in(staging_path, f"_part={label}")
        return self

    def has(self, label: str) -> bool:
        """Return whether the write with this label has been committed."""
        return Folder(self.spark, self._parts()).has(f"_part={validate_label(label)}")

    def written_by(self, label: str) -> DataFrame:
        """Return the rows added by the write with this label."""
        reader = self.spark.read.schema(StructType.fromJson(self._current()["schema"]))
        return reader.parquet(f"{self._parts()}/_part={label}")

    def _parts(self) -> str:
        return f"{self.path}/{self._current()['folders'][0]}"

    def _current(self) -> dict:
        if not (version_number := self._versions.highest_number()):
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self._version(version_number)

    def _version(self, version_number: int) -> dict:
        return json.loads(self._versions.read_text(str(version_number))) | {
            "number": version_number
        }

    def _publish(
        self, schema: StructType, folders: list[str | None], **metadata
    ) -> None:
        version = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "bucket_by": [],
        } | metadata
        self._versions.publish_text(
            str(self._versions.highest_number() + 1), json.dumps(version)
        )

    def _scan(self, version: dict, matching: DataFrame | None = None) -> DataFrame:
        folders, schema = version["folders"], StructType.fromJson(version["schema"])
        if matching is not None:
            folders = [
                folders[i]
                for i in find_affected_buckets(
                    matching, version["bucket_by"], len(folders)
                )
            ]
        return self._load(folders, schema).selectExpr(
            *[quote_column_names([name]) for name in schema.names]
        )

    def _load(self, folders: Sequence[str | None], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(StructType(list(schema)).add("_part", "string"))
        return reader.parquet(
            *[f"{self.path}/{folder}" for folder in folders if folder]
        )


def read_table(
    spark: SparkSession, source: TableSource, matching: DataFrame | None = None
) -> DataFrame:
    """Read a ``Table`` or plain Parquet from a path. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if Folder(spark, source).has("_versions"):
        return Table(spark, source).read(matching)
    return spark.read.parquet(source)


def stream_table(
    spark: SparkSession, path: str, fallback_schema: StructType
) -> DataFrame:
    """Stream a ``Table`` or a Parquet folder using its stored schema.

    ``fallback_schema`` is used only if the folder has no files yet.
    """
    if Folder(spark, path).has("_versions"):
        return Table(spark, path).read_stream()
    input_files = spark.read.schema(fallback_schema).parquet(path).inputFiles()
    schema = spark.read.parquet(path).schema if input_files else fallback_schema
    return spark.readStream.schema(schema).parquet(path)


def find_affected_buckets(
    df: DataFrame, bucket_by: Sequence[str], num_buckets: int
) -> list[int]:
    """Return the ids of the buckets that the keys in ``df`` hash to."""
    return (
        [0]
        if num_buckets == 1
        else df.agg(F.collect_set(compute_bucket_id(bucket_by, num_buckets))).first()[0]
    )


def compute_bucket_id(bucket_by: Sequence[str], num_buckets: int) -> Column:
    """Hash the ``bucket_by`` columns to a bucket id in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*bucket_by), F.lit(num_buckets))


def validate_label(label: str) -> str:
    """Return the label, or raise ValueError if it is not safe to use in a file name."""
    if not re.fullmatch(r"[\w-]+", label):
        raise ValueError(
            f"a label may hold letters, digits, '_' and '-', unlike {label!r}"
        )
    return label


def generate_unique_name() -> str:
    """Generate a unique folder name for a write."""
    return uuid.uuid4().hex[:12]
