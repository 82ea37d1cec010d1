import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, make_df
from tillflow.llm import queries, queries_sql, warc

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)

# Synthetic pages. One attempts WARC header injection through its URL and body.
HUNDRED, NINETY_NINE = "é" * 50, "x" * 99
ROWS = [
    (7, "http://example.org/a", HUNDRED),
    (-3, "http://example.org/b", HUNDRED),
    (9, None, HUNDRED),
    (1, "http://example.org/c", NINETY_NINE),
    (2, "http://example.org/d", NINETY_NINE),
    (4, "http://example.org/e", None),
    (5, "http://example.org/f", ""),
    (
        6,
        "http://example.org/\r\nWARC-Refers-To: <urn:x-page:1:>",
        "\r\n\r\nWARC-Type: revisit\r\n",
    ),
    (8, "http://example.org/long", "<p>long</p>" * 200_000),
]


def test_archived_pages_query_matches_reference_sql(spark, medium_data, output):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, ROWS + ROWS[:2]), "payload", "size", "header"
    )
    pages_df.write.parquet(f"{output}/pages.parquet")
    for data_dir in (medium_data, output):
        assert_matches_sql(
            queries.archived_pages(spark, data_dir),
            queries_sql.ARCHIVED_PAGES,
            data_dir,
        )


def test_payloads_are_deduplicated_and_exported_files_round_trip(spark, tmp_path):
    archive_dir, export_dir, reimport_dir = (
        str(tmp_path / name) for name in ("first", "files", "second")
    )
    warc.archive_pages(
        make_df(spark, PAGE_SCHEMA, [*ROWS, (None, None, HUNDRED)]),
        archive_dir,
        captured_at=NOON,
    )
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 5
    records = sorted(
        row.record for row in warc.read_archive(spark, archive_dir).collect()
    )
    for record in records:
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-01T12:00:00Z" in header
        )
        assert (
            block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
    assert (
        sum(record.startswith(b"WARC/1.1\r\nWARC-Type: revisit") for record in records)
        == 2
    )

    warc.export_files(warc.read_archive(spark, archive_dir), export_dir)
    warc.archive_files(spark, export_dir, reimport_dir)
    before, after = (
        sorted(warc.read_archive(spark, path).collect())
        for path in (archive_dir, reimport_dir)
    )
    assert after == before


def test_imported_revisit_resolves_payload_only_for_unique_digest_match(
    spark, tmp_path, output
):
    # Synthetic records and digests: (record type, declared digest, block, expected payload).
    cases = [
        (b"response", b"sha1:A", b"page", b"page"),
        (b"revisit", b"sha1:A", b"", b"page"),
        (b"response", b"sha1:B", b"one", b"one"),
        (b"response", b"sha1:B", b"another", b"another"),
        (b"revisit", b"sha1:B", b"", b""),
        (b"revisit", b"sha1:C", b"", b""),
    ]
    header_template = b"WARC/1.0\r\nWARC-Type: %b\r\nWARC-Payload-Digest: %b\r\nContent-Length: %d\r\n\r\n"
    expected = {
        header_template % (record_type, declared_digest, len(block))
        + block
        + b"\r\n\r\n": payload
        for record_type, declared_digest, block, payload in cases
    }
    (tmp_path / "a.warc").write_bytes(b"".join(expected))
    warc.archive_files(spark, str(tmp_path / "a.warc"), output)
    assert (
        dict(warc.read_archive(spark, output).select("record", "payload").collect())
        == expected
    )


def test_imported_records_are_preserved_byte_for_byte(spark, tmp_path, output):
    # Synthetic records with unusual header casing and whitespace, and a binary payload.
    image = bytes(range(256))
    blocks = {
        b"application/http": b"HTTP/1.0 200 OK\r\nX:  y\r\n\r\n" + image,
        b"image/png": image,
    }
    records = [
        b"WARC/1.0\r\ncontent-type:%b\r\nCONTENT-LENGTH:\t%d\r\n\r\n%b\r\n\r\n"
        % (content_type, len(block), block)
        for content_type, block in blocks.items()
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.archive_files(spark, str(tmp_path / "a.warc.gz"), output)
    archived_rows = warc.read_archive(spark, output).collect()
    assert sorted(row.record for row in archived_rows) == records
    assert {row.payload_digest for row in archived_rows} == {
        hashlib.sha256(image).hexdigest()
    }

    (tmp_path / "cut.warc").write_bytes(records[0][:-9])
    with pytest.raises(Exception, match="damaged WARC record"):
        warc.archive_files(spark, str(tmp_path / "cut.warc"), f"{output}-cut")


def test_read_archive_fails_on_corrupt_payload(spark, output):
    warc.archive_pages(
        make_df(spark, PAGE_SCHEMA, ROWS[:1]), f"{output}/good", captured_at=NOON
    )
    spark.read.parquet(f"{output}/good/headers").write.parquet(f"{output}/bad/headers")
    payloads_df = spark.read.parquet(f"{output}/good/payloads")
    payloads_df.withColumn("payload", F.lit(b"altered")).write.parquet(
        f"{output}/bad/payloads"
    )
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{output}/bad").collect()


def test_empty_archive_round_trips(spark, output):
    warc.archive_pages(make_df(spark, PAGE_SCHEMA, []), output, captured_at=NOON)
    assert warc.read_archive(spark, output).collect() == []
