"""Read every text file in a folder, including those with names that Spark treats specially.

Files are read as chunks: one per small file, or one per line for large files so that they can be
split across tasks. Spark's reader hides, cannot open or would decompress files with certain names.
Executors read these special files in byte ranges through Arrow's file systems instead.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.files import Folder

_SPECIAL_PATH_PATTERN = (
    r"(^|/)[_.]|:|\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
)
_WHOLE_FILE_BYTES = 4 << 20
_FILE_OPEN_COST_BYTES = 128 << 10
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
_LINES_SCHEMA = (
    "file_path string, modified_at timestamp, block long, is_whole boolean, text binary"
)


class TextFiles:
    """Reader for files ending in ``suffix``, directly in ``folder`` or anywhere in ``subfolder``.

    Chunks have ``file_path`` (relative to ``folder``), ``modified_at``, ``block`` (the block's byte
    offset), ``is_whole`` and ``text``. The lines of a block are read in order by a single task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, suffix: str = "", subfolder: str = ""
    ):
        self._spark = spark
        self._suffix = suffix
        self._subfolder = subfolder
        self._address = Folder(spark, folder).address().rstrip("/")
        self._block_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )

    def read(self) -> DataFrame:
        """Read all files as chunks."""
        chunks_df = self.read_ordinary()
        special_files_df = self.list_overlooked()
        return (
            chunks_df
            if special_files_df is None
            else chunks_df.union(self.read_overlooked(special_files_df))
        )

    def read_ordinary(self, stream: bool = False) -> DataFrame:
        """Read the files that Spark supports natively, filtering out the rest before opening."""
        path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
        is_small = F.col("_metadata.file_size") <= min(
            self._block_bytes, _WHOLE_FILE_BYTES
        )
        spark = self._watching_session() if stream else self._spark

        def scan(whole_file: bool) -> DataFrame:
            text_df = (spark.readStream if stream else spark.read).text(
                f"{self._address}/{self._subfolder}",
                wholetext=whole_file,
                lineSep="\n",
                pathGlobFilter=f"*{self._suffix}",
                recursiveFileLookup=True,
            )
            chunks_df = text_df.filter(is_small == whole_file).selectExpr(
                f"substring({path_expr}, {len(self._address) + 2}) AS file_path",
                "_metadata.file_modification_time AS modified_at",
                "_metadata.file_block_start AS block",
                f"{whole_file} AS is_whole",
                "value AS text",
            )
            exclude_pattern = (
                _SPECIAL_PATH_PATTERN
                if self._subfolder
                else f"/|{_SPECIAL_PATH_PATTERN}"
            )
            return chunks_df.filter(~F.col("file_path").rlike(exclude_pattern))

        combined_df = scan(whole_file=True).union(scan(whole_file=False))
        return _bind_to_session(combined_df, self._spark) if stream else combined_df

    def list_overlooked(self) -> DataFrame | None:
        """Return each special file's path, modification time and size, or None if none exist."""
        fs, root = _resolve_filesystem(self._address)
        base_dir = f"{root}/{self._subfolder}".rstrip("/")
        files = [
            {"file_path": name, "modified_at": entry.mtime, "size": entry.size}
            for entry in fs.get_file_info(
                FileSelector(base_dir, recursive=bool(self._subfolder))
            )
            if (name := entry.path[len(root) + 1 :]).endswith(self._suffix)
            and re.search(_SPECIAL_PATH_PATTERN, name)
            and entry.is_file
        ]
        return (
            self._spark.createDataFrame(pa.Table.from_pylist(files)) if files else None
        )

    def read_overlooked(self, files_df: DataFrame) -> DataFrame:
        """Read the files from ``list_overlooked``. A line belongs to the block it starts in."""
        uri = self._address
        block_bytes = self._block_bytes

        def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = _resolve_filesystem(uri)
            for batch in batches:
                for row_index, (name, start) in enumerate(
                    zip(batch["file_path"], batch["block"])
                ):
                    with fs.open_input_file(f"{root}/{name}") as file:
                        lines = _read_lines_in_range(
                            file, start.as_py(), start.as_py() + block_bytes
                        )
                    yield batch.take([row_index] * len(lines)).append_column(
                        "text", pa.array(lines)
                    )

        blocks_df = files_df.selectExpr(
            "file_path",
            "timestamp_millis(unix_millis(modified_at)) AS modified_at",
            f"explode(sequence(0L, size, {block_bytes}L)) AS block",
            "false AS is_whole",
        )
        repartitioned_df = blocks_df.repartition(
            self._spark.sparkContext.defaultParallelism
        )
        return repartitioned_df.mapInArrow(read_blocks, _LINES_SCHEMA).withColumn(
            "text", F.col("text").cast("string")
        )

    def _watching_session(self) -> SparkSession:
        """Return a copy of the session with defaults tuned for streaming many small files.

        Spark's defaults launch one task to stat each new file and one per 32 files read, and every
        task reports to the driver. The driver has just listed those files, so it also stats them
        when that needs no remote calls. A source reads its session's config on every micro-batch,
        so temporarily overriding the caller's settings would not work.
        """
        settings = {
            "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": 4
            * self._spark.sparkContext.defaultParallelism,
        }
        if self._address.startswith("file:"):
            settings[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = 2**31 - 1
        session = self._spark.newSession()
        inherited_conf = session.conf.getAll
        for name, value in (settings | self._spark.conf.getAll).items():
            if inherited_conf.get(name) != value:
                session.conf.set(name, value)
        return session


def _bind_to_session(stream: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a streaming DataFrame to ``spark`` so that its query belongs to that session."""
    stream.createGlobalTempView(view_name := f"files_{uuid.uuid4().hex}")
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri.removeprefix("file:")))


def _read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> list[bytes]:
    reader = io.BufferedReader(file)
    if start:
        reader.seek(start - 1)
        reader.readline()
    data = reader.read(max(0, end - reader.tell()))
    if data and not data.endswith(b"\n"):
        data += reader.readline()
    return (data if start else data.removeprefix("\ufeff".encode())).split(b"\n")
