"""Toxicity scoring with a subword classifier trained on labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName, aggregate
from tillflow.llm.batches import sanitize_utf8, apply_text_udf
from tillflow.llm.subwords import SubwordModel, train


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    max_chars: int = 16_000_000,
    epochs: int = 30,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SubwordModel:
    """Train on the full text of a deterministic, stratified sample of the labelled documents.

    The sample is capped at ``max_examples`` texts (half per class) and ``max_chars`` characters, so
    training fits in one task. Sample weights restore the original class distribution. Null ids and
    null labels are skipped, null text is treated as empty, rows are deduplicated, and conflicting
    labels resolve to toxic. Without toxic examples, no text scores above 0.1.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"), sanitize_utf8(text_column).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_column).alias("doc_id"),
        (F.col(label_column).cast("int") != 0).alias("label"),
    )
    doc_labels = aggregate(doc_labels.dropna(), ["doc_id"], "max(label) AS label")
    doc_labels = doc_labels.join(texts, "doc_id", "left_semi")
    doc_labels = doc_labels.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    class_counts = np.array(
        doc_labels.selectExpr("count_if(NOT label)", "count_if(label)").first()
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = []
        is_toxic = []
        remaining_chars = max_chars
        for batch in batches:
            for text, label in zip(map(str, batch["text"]), batch["label"].to_pylist()):
                if len(text) <= remaining_chars:
                    remaining_chars -= len(text)
                    sample.append(text)
                    is_toxic.append(label)
        classes = np.array(is_toxic, np.int64)
        sample_weights = (
            class_counts[classes] / np.bincount(classes, minlength=2)[classes]
        )
        model = train(
            pa.array(sample, pa.string()), classes == 1, sample_weights, epochs, seed
        )
        yield pa.record_batch({"arrays": [pickle.dumps(tuple(model))]})

    non_toxic, toxic = (
        doc_labels.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(max_examples // 2)
        for label in (False, True)
    )
    examples = texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id").distinct()
    training_data = examples.repartition(1).sortWithinPartitions("draw", "text")
    (result,) = training_data.mapInArrow(fit_partition, "arrays binary").collect() or [
        None
    ]
    if result is None:
        return train(
            pa.array([], pa.string()), np.zeros(0, bool), np.zeros(0), epochs, seed
        )
    return SubwordModel(*pickle.loads(result.arrays))


def toxicity_score(text: ColumnOrName, model: SubwordModel) -> Column:
    """Return the probability (0 to 1) that each full text is toxic, based only on its words.

    Null text, empty text and text without words get the model's base rate. Rows are scored
    independently without a shuffle, so duplicates, extra columns and empty input need no special
    handling.
    """
    return apply_text_udf(text, "double", model.scorer)
