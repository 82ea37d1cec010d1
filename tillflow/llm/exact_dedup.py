"""Exact deduplication by progressive filtering on length, prefix hash and full-text hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName, aggregate, as_column
from tillflow.llm.workspace import Workspace, can_broadcast
from tillflow.operators.skew import repartition_small_input


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all spaces, tabs, LF, VT, FF and CR. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(as_column(text), F.lit("")), r"[\x20\x09-\x0D]+", ""
    )


def find_exact_duplicates(
    documents: DataFrame,
    *,
    prefix_chars: int = 64,
    carry: Sequence[Column] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and select one per group to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each input row, followed by the
    ``carry`` columns, which are computed in the first scan. The text with the most characters is
    kept, with ties broken by lowest id (nulls last). Null, empty and blank texts are treated as
    equal. Texts are compared in full regardless of length. Duplicate rows each count toward the
    group size, and are all marked ``kept`` if their id is selected. Other columns are ignored, and
    empty input produces empty output.

    Texts are never shuffled. Only candidates that pass the cheap length and prefix filters are
    hashed with SHA-256, unless there are too many to broadcast. In that case it is cheaper to hash
    every text map-side and filter the digests.
    """
    doc_id = F.col(id_column).alias("doc_id")
    text = F.coalesce(text_column, F.lit(""))
    normalized = repartition_small_input(documents).select(
        doc_id,
        F.length(text).alias("chars"),
        F.xxhash64(text).alias("version"),
        remove_whitespace(text).alias("bare"),
        F.struct(F.lit(True).alias("kept"), *carry).alias("carried"),
    )
    key_columns = {
        "length": F.octet_length("bare"),
        "prefix": F.xxhash64(F.substring("bare", 1, prefix_chars)),
    }
    with Workspace(documents.sparkSession, "exact-dedup") as workspace:
        df = workspace.store(
            normalized.withColumns(key_columns).drop("bare"), "outlines", keep=True
        )
        candidates = _keep_duplicate_keys(
            _keep_duplicate_keys(df, ["length"], workspace),
            ["length", "prefix"],
            workspace,
        )
        candidates = workspace.store(
            aggregate(candidates, ["doc_id", "version", "chars"], "count(*) AS copies"),
            "suspects",
        )
        texts = documents.select(doc_id, text.alias("text"))
        digests = workspace.store(
            _with_digests(candidates, texts), "digests", keep=True
        )
        groups = aggregate(
            digests,
            ["digest"],
            "min(struct(-chars, doc_id IS NULL, doc_id)).doc_id AS keep_id",
            "sum(copies) AS group_size",
        )
        groups = workspace.store(groups.filter("group_size > 1"), "groups", keep=True)

    duplicates = digests.join(groups, "digest").select(
        "doc_id", "version", "keep_id", "group_size"
    )
    keep_id = F.expr("if(group_size IS NULL, doc_id, keep_id)")
    result = _join_on_id_and_hash(df, duplicates, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("carried")
        .withField("kept", keep_id.eqNullSafe(F.col("doc_id")))
        .alias("carried"),
    )
    return result.select("doc_id", "keep_id", "group_size", "carried.*")


def _keep_duplicate_keys(
    df: DataFrame, keys: list[str], workspace: Workspace
) -> DataFrame:
    """Return the rows whose ``keys`` occur more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return df.join(
        workspace.store(duplicate_keys, f"shared-{keys[-1]}"), keys, "left_semi"
    )


def _with_digests(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    if can_broadcast(candidates):
        id_hashes = F.broadcast(candidates.selectExpr("xxhash64(doc_id) AS wanted"))
        texts = texts.join(id_hashes, F.expr("xxhash64(doc_id) = wanted"), "left_semi")
    digests = texts.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.unhex(F.sha2(remove_whitespace("text"), 256)).alias("digest"),
    )
    return _join_on_id_and_hash(candidates, digests.distinct(), "inner")


def _join_on_id_and_hash(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the id (null-safe) and the text hash, which distinguishes texts that share an id."""
    right = right.withColumnsRenamed({"doc_id": "of_id", "version": "of_version"})
    join_condition = F.expr("doc_id <=> of_id AND version = of_version")
    return left.join(right, join_condition, how).drop("of_id", "of_version")
