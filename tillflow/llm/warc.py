"""A content-addressed web archive.

``payloads`` stores deduplicated payloads, keyed by SHA-256. ``headers`` stores the exact bytes that
precede the payload in each WARC record, including the HTTP header. Joining the two reconstructs the
records byte for byte. ``headers`` is written last, so its presence marks the archive as complete.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate
from tillflow.llm.batches import CHUNK_BYTES
from tillflow.llm.workspace import Workspace, frugal

# Defined by the WARC 1.1 standard.
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_SCHEMA = "header binary, payload_digest string, holds_payload boolean"
_PAYLOAD_SCHEMA = "payload_digest string, payload binary"
_SPLIT_RECORD_SCHEMA = "header binary, payload binary"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime,
    revisit_from_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row, with the UTF-8 HTML as its payload, to the new directory ``path``.

    Among duplicate payloads of at least ``revisit_from_bytes`` bytes, the page with the lowest id
    becomes the response record and the others become revisit records that reference it. Null HTML
    becomes an empty payload and a null URL becomes ``about:blank``; line breaks in a URL are
    percent-encoded. A page with a null id is a response that is never referenced. Duplicate rows
    produce duplicate records, payloads are never truncated, other columns are ignored, and empty
    input produces an empty archive.
    """
    payload = F.coalesce(html_column, F.lit("")).cast("binary")
    _write_payloads(pages.select(payload.alias("payload")), path)
    captures = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.coalesce(url_column, F.lit("about:blank")).alias("url"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.length(payload).alias("size"),
    )
    with Workspace(pages.sparkSession, "captures") as workspace:
        captures = workspace.store(captures, "captures")
        dedup_candidates = captures.filter(F.col("size") >= revisit_from_bytes)
        canonical_ids = aggregate(
            dedup_candidates,
            ["payload_digest"],
            "min(page_id) AS first_id",
            "count(*) AS n",
        )
        canonical_ids = workspace.store(
            canonical_ids.filter("n > 1").drop("n"), "firsts"
        )
        flagged_captures = captures.join(
            canonical_ids, "payload_digest", "left"
        ).withColumn("holds_payload", F.expr("(first_id < page_id) IS NOT TRUE"))
        header = _build_page_header(captured_at).cast("binary").alias("header")
        flagged_captures.select(
            header, "payload_digest", "holds_payload"
        ).write.parquet(f"{path}/headers")


def archive_files(spark: SparkSession, source: str, path: str) -> None:
    """Ingest ``.warc`` or ``.warc.gz`` files, one task per file. A corrupt file raises an error.

    A revisit is linked to the payload of the records that declare the same ``WARC-Payload-Digest``,
    in any hash algorithm. If there are none, or their bytes differ, its payload stays empty.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "content")
    records = files.mapInArrow(_split_files, _SPLIT_RECORD_SCHEMA)
    _write_payloads(records.select("payload"), path)
    is_revisit = header_field(F.col("header"), "WARC-Type").eqNullSafe("revisit")
    captures = records.select(
        "header",
        F.sha2("payload", 256).alias("payload_digest"),
        header_field(F.col("header"), "WARC-Payload-Digest").alias("stated"),
        (is_revisit & (F.length("payload") == 0)).alias("is_revisit"),
    )
    with Workspace(spark, "captures") as workspace:
        captures = workspace.store(captures, "captures")
        originals = captures.filter("NOT is_revisit")
        revisits = captures.filter("is_revisit")
        digest_lookup = aggregate(
            originals,
            ["stated"],
            "min(payload_digest) AS target",
            "max(payload_digest) AS other",
        )
        digest_lookup = workspace.store(
            digest_lookup.filter("target = other").drop("other"), "targets"
        )
        resolved_revisits = revisits.join(digest_lookup, "stated", "left")
        originals.unionByName(resolved_revisits, allowMissingColumns=True).selectExpr(
            "header",
            "nvl(target, payload_digest) AS payload_digest",
            "target IS NULL AS holds_payload",
        ).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return ``record`` (original bytes), ``header``, ``payload_digest`` and ``payload`` per record.

    A revisit resolves to the payload it references. The read fails if a payload is missing or no
    longer matches its digest.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    valid_payloads = payloads.filter("sha2(payload, 256) = payload_digest")
    payload_or_error = F.expr(
        "coalesce(payload, raise_error('lost or damaged payload ' || payload_digest))"
    )
    joined = headers.join(valid_payloads, "payload_digest", "left").withColumn(
        "payload", payload_or_error
    )
    record = F.concat(
        "header", F.expr("if(holds_payload, payload, x'')"), F.lit(_RECORD_END)
    )
    return joined.select(record.alias("record"), "header", "payload_digest", "payload")


def export_files(records: DataFrame, path: str) -> None:
    """Write records from ``read_archive`` as uncompressed WARC files, one per partition."""
    without_terminator = F.expr(
        f"string(substring(record, 1, length(record) - {len(_RECORD_END)}))"
    )
    records.select(without_terminator).write.text(path, lineSep=_RECORD_END.decode())


def header_field(record: Column, name: str) -> Column:
    """Extract a field from the WARC header at the start of ``record``, or null if missing."""
    fields = F.substring_index(record.cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``archive_pages``, or null if missing."""
    return F.regexp_extract(record_id, r"^<urn:x-page:(-?\d+):", 1).try_cast("long")


def _write_payloads(payloads: DataFrame, path: str) -> None:
    """Write payloads, deduplicating on bytes rather than digest so hash collisions are detected."""
    spark = payloads.sparkSession
    unique_payloads = payloads.distinct().selectExpr(
        "sha2(payload, 256) AS payload_digest", "payload"
    )
    with frugal(spark):
        unique_payloads.write.parquet(f"{path}/payloads", compression="zstd")
    stored = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    if (
        collision := stored.groupBy("payload_digest")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"different payloads have the digest {collision.payload_digest}"
        )


def _build_page_header(captured_at: datetime) -> Column:
    def format_field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit("\r\n"))

    def build_record_id(id_column: str) -> Column:
        return F.expr(
            f"'<urn:x-page:' || nvl(string({id_column}), '') || ':' || payload_digest || '>'"
        )

    is_revisit = ~F.col("holds_payload")
    http_header = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        format_field("Content-Type", "text/html; charset=utf-8"),
        format_field("Content-Length", F.col("size")),
        F.lit("\r\n"),
    )
    return F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        format_field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", build_record_id("page_id")),
        format_field(
            "WARC-Date", f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        format_field(
            "WARC-Target-URI",
            F.expr(r"replace(replace(url, '\r', '%0D'), '\n', '%0A')"),
        ),
        format_field("WARC-Payload-Digest", F.expr("'sha256:' || payload_digest")),
        F.when(is_revisit, format_field("WARC-Profile", _REVISIT_PROFILE)),
        F.when(is_revisit, format_field("WARC-Refers-To", build_record_id("first_id"))),
        format_field("Content-Type", "application/http;msgtype=response"),
        format_field(
            "Content-Length",
            F.length(http_header) + F.expr("if(holds_payload, size, 0)"),
        ),
        F.lit("\r\n"),
        http_header,
    )


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for file_path, content in zip(batch["path"], batch["content"]):
            data = content.as_py()
            stream = (
                gzip.open(io.BytesIO(data))
                if data[:2] == b"\x1f\x8b"
                else io.BytesIO(data)
            )
            for header, payload in _split_records(stream, file_path.as_py()):
                buffer.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _split_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header (all bytes before the payload) and payload."""
    while header := stream.readline():
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        block = (
            stream.read(int(length_match[1]))
            if length_match and header.startswith(b"WARC/")
            else None
        )
        if block is None or stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"damaged WARC record in {file_path}: {header[:200]!r}")
        is_http = re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header)
        payload_offset = (
            block.index(_RECORD_END) + len(_RECORD_END)
            if is_http and _RECORD_END in block
            else 0
        )
        yield header + block[:payload_offset], block[payload_offset:]
