import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, make_df, read_parquet_rows
from tillflow.llm import queries
from tillflow.llm.toxicity import fit_toxicity, toxicity_score

LABEL_SCHEMA = "doc_id long, toxic int"

# Placeholder insults used to generate synthetic toxic documents.
INSULTS = ["blockhead", "nincompoop", "dunderhead"]


@pytest.fixture(scope="module")
def examples(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        doc_words = words(80, doc_id, 300) + rng.sample(INSULTS, 2) * (doc_id % 4 == 0)
        texts.append(" ".join(rng.sample(doc_words, len(doc_words))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    labels += [(0, 0), (600, 0), (601, None), (None, 1), (9999, 1)]
    documents_df = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "label", "draw", "toxic"
    )
    return documents_df, make_df(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, max_examples=400)


def test_detects_unseen_misspellings_and_trailing_toxic_passage(model):
    clean_text = " ".join(words(60, "new", 300))
    texts = [
        clean_text,
        f"{clean_text} blokhead, NINCOMPOOOP!",
        random_text(100_000, "long"),
    ]
    texts.append(f"{texts[-1]} {' '.join(INSULTS * 4)}")
    scores = model.scorer()(pa.array(texts)).to_numpy()
    assert list(scores >= 0.3) == [False, True, False, True]


def test_edge_case_scores_are_independent_of_batching(spark, model):
    scored_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", toxicity_score("text", model).alias("p")
    )
    unbatched_scores = [
        model.scorer()(pa.array([text or ""]))[0].as_py() for text in EDGE_CASE_TEXTS
    ]
    assert [row["p"] for row in collect_dicts(scored_df, "doc_id")] == unbatched_scores
    assert all(0 < score < 0.3 for score in unbatched_scores)


def test_training_sample_is_independent_of_partitioning_and_duplicates(examples, model):
    documents_df, labels_df = examples
    refit_model = fit_toxicity(
        documents_df.union(documents_df).repartition(5),
        labels_df.union(labels_df),
        max_examples=400,
    )
    assert all(map(np.array_equal, refit_model, model))


def test_empty_training_set_yields_non_toxic_scores(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert model.scorer()(pa.array(INSULTS)).to_pylist() == pytest.approx([0.1] * 3)
    assert documents(spark, []).select(toxicity_score("text", model)).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, output
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(medium_data, "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, medium_data), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true, y_pred = np.array(
        [(labels[row["doc_id"]], row["predicted"]) for row in held_out_rows]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.8 and y_pred[y_true == 0].mean() <= 0.05

    spark.read.parquet(f"{medium_data}/documents.parquet").write.parquet(
        f"{output}/documents.parquet"
    )
    flipped_label = F.when(queries.is_held_out("doc_id"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{output}/labels.parquet"
    )
    assert collect_dicts(queries.toxicity_scores(spark, output), "doc_id") == rows
