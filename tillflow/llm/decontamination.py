"""Detect documents that contain exact or approximate matches of benchmark items."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import sanitize_utf8, apply_text_udf
from tillflow.llm.cgk import CONTAMINATION_SCHEMA, BenchmarkIndex
from tillflow.operators.skew import repartition_small_input
from tillflow.session import stored


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    edit_share: float = 0.15,
    recall: float = 0.99,
    block_chars: int = 4_000_000,
    seed: int = 0,
    text_column: str = "text",
    leaks_column: str = "leaks",
) -> DataFrame:
    """Add or replace a column listing the ``benchmark`` items (item_id, text) found in each text.

    Texts are tokenized into case-insensitive alphanumeric words. An item matches a span of text if
    their word-level edit distance is at most ``edit_share`` times the item's word count. Each match
    contains the ``item_id``, the minimum number of ``edits``, and the ``end_word`` of the first
    such span. All matches are verified and exact matches are always found; ``recall`` is the
    detection rate at the maximum edit distance.

    Each text is searched in full, row by row and without a shuffle, so duplicate rows and null ids
    need no special handling. Null or empty texts and items with no words never match. Duplicate
    items count once. Items are indexed and broadcast in blocks of ``block_chars`` characters, and
    each additional block costs another pass over the documents. An empty benchmark produces empty
    arrays.
    """
    if not (0 <= edit_share < 1 and 0 < recall < 1):
        raise ValueError("edit_share and recall must lie between 0 and 1")
    df = repartition_small_input(documents).select(
        F.struct("*").alias("document"),
        F.array().cast(CONTAMINATION_SCHEMA).alias("leaks"),
    )
    for block_idx, (item_ids, texts) in enumerate(
        _iter_benchmark_blocks(benchmark, block_chars)
    ):
        if block_idx:
            df = stored(df, "leaks")
        index = BenchmarkIndex(item_ids, texts, edit_share, recall, seed)
        matches = _search_index(index, F.col("document")[text_column])
        df = df.withColumn("leaks", F.concat("leaks", matches))
    passthrough_names = [name for name in documents.columns if name != leaks_column]
    passthrough_columns = [
        F.col("document")[name].alias(name) for name in passthrough_names
    ]
    return df.select(*passthrough_columns, F.sort_array("leaks").alias(leaks_column))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows in which ``with_contamination`` finds a match, leaving the rest unchanged."""
    temp_column = "leaks" + "_" * max(map(len, documents.columns))
    annotated = with_contamination(
        documents, benchmark, leaks_column=temp_column, **options
    )
    return annotated.filter(F.size(temp_column) == 0).drop(temp_column)


def _search_index(index: BenchmarkIndex, text: Column) -> Column:
    return apply_text_udf(text, CONTAMINATION_SCHEMA, lambda: index)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[tuple[list, list[str]]]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    item_ids, texts, total_chars = [], [], 0
    for item_id, text in items.distinct().orderBy("item_id", "text").toLocalIterator():
        if texts and total_chars + len(text) > block_chars:
            yield item_ids, texts
            item_ids, texts, total_chars = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        total_chars += len(text) + 1
    if texts:
        yield item_ids, texts
