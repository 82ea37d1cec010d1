"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. Tokenizer files are loaded from ``$TOKENIZER_DIR``, and
output files are written to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import zlib
from datetime import datetime, timezone
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import warc
from tillflow.llm.decontamination import with_contamination
from tillflow.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tillflow.llm.jaccard import cluster_near_duplicates
from tillflow.llm.line_dedup import remove_duplicate_blocks
from tillflow.llm.mixing import mix_sources, cyclic_weights
from tillflow.llm.subwords import SubwordModel
from tillflow.llm.token_counts import token_count
from tillflow.llm.token_store import read_token_store, write_token_store
from tillflow.llm.toxicity import fit_toxicity, toxicity_score
from tillflow.operators.skew import repartition_small_input
from tillflow.queries.inputs import load
from tillflow.session import new_scratch_path

SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])
TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 2048


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1."""
    mix = mix_sources(load(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.documents.drop("fingerprint")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return remove_duplicate_blocks(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored_df = _texts(spark, data_dir).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        toxicity_score("text", toxicity_model(spark, data_dir)).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the stored labels, excluding the held-out set."""
    train_labels_df = load(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return fit_toxicity(load(spark, data_dir, "documents"), train_labels_df)


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the deterministic 25% test split that is excluded from training."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    path = new_scratch_path(spark, "web-archive")
    warc.archive_pages(
        load(spark, data_dir, "pages"), path, captured_at=datetime.now(timezone.utc)
    )
    record = F.col("record")
    return warc.read_archive(spark, path).select(
        warc.extract_page_id(warc.header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        warc.header_field(record, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def exported_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as token ids, then read them back and return per-document metadata."""
    return export_and_describe(load(spark, data_dir, "documents"))


def export_and_describe(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store with EOS id 0 and read back each document's offset, length and CRC32."""

    @F.arrow_udf("long")
    def checksum(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        spans = pairwise(token_lists.offsets.to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in spans], pa.int64()
        )

    path = path or new_scratch_path(documents.sparkSession, "token-store")
    write_token_store(documents, path, "byte_bpe_50k.json", end_id=0)
    return read_token_store(documents.sparkSession, path).select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with each match's item, location and similarity."""
    contamination_df = with_contamination(
        load(spark, data_dir, "documents").select("doc_id", "text"),
        load(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "leaks"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(remove_whitespace("text"), 256).alias("text_sha256")
    return find_exact_duplicates(load(spark, data_dir, "documents"), carry=[digest])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts_df = _texts(spark, data_dir).select(
        "doc_id",
        F.expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        token_count("text", "word_bpe_49k.json").alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
