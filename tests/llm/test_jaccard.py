import random
import re
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, make_df
from tillflow.llm import queries, queries_sql
from tillflow.llm.components import connected_components
from tillflow.llm.jaccard import (
    find_similar_pairs,
    cluster_near_duplicates,
    drop_near_duplicates,
)
from tillflow.llm.shingles import JaccardSimilarity
from tillflow.llm.workspace import Workspace


def shingle_set(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def all_links(texts, shingle_size, threshold):
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def brute_force_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_near_duplicate_corpus():
    """Build clusters and chains of variants above and below the thresholds, across size bands."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one\n", "a b", "A  B", "É", "é"]
    for length, num_variants, is_chain in [
        (9, 20, 0),
        (21, 30, 1),
        (48, 40, 1),
        (110, 150, 0),
    ]:
        base = words(length, length)
        for _ in range(num_variants):
            variant = base[: len(base) - rng.randrange(3)] + words(
                rng.randrange(3), rng.random()
            )
            for _ in range(rng.randrange(length // 25 + 2)):
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(variant))
            base = variant if is_chain else base
    texts += [f"{random_text(80, 'notice')} {random_text(n, n)}" for n in range(40)]
    texts += [
        random_text(30_000, "long"),
        random_text(29_000, "long"),
        random_text(20_000, "long"),
    ]
    rng.shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.near_copies(spark, medium_data), queries_sql.NEAR_COPIES, medium_data
    )


def test_clusters_match_brute_force_when_candidate_groups_are_split(
    spark, nothing_broadcast
):
    texts = make_near_duplicate_corpus()
    component_ids = brute_force_components(len(texts), all_links(texts, 3, 0.85))
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), shingle_words=3, threshold=0.85, block_texts=8
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, len(shingle_set(text, 3)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("size, threshold", [(5, 0.8), (1, 0.5)])
def test_finds_all_similar_pairs(spark, size, threshold):
    texts = make_near_duplicate_corpus()
    result = find_similar_pairs(
        documents(spark, texts), shingle_words=size, threshold=threshold, block_texts=64
    )
    canonical_ids = [texts.index(text) for text in texts]
    expected = {
        (a, b)
        for a, b in all_links(texts, size, threshold)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    }
    assert sorted(edge[:2] for edge in result.links.collect()) == sorted(expected)
    assert dict(result.copies.collect()) == {
        doc_id: canonical_id
        for doc_id, canonical_id in enumerate(canonical_ids)
        if canonical_id < doc_id and shingle_set(texts[doc_id], size)
    }


def test_keeps_lowest_id_per_cluster_with_inclusive_threshold(spark):
    # These have 100, 80 and 63 shingles: 80/100 meets the threshold, but 63/80 does not.
    long_text, medium_text, short_text = (
        " ".join(f"w{n}" for n in range(count + 4)) for count in (100, 80, 63)
    )
    docs = [
        (5, long_text),
        (2, medium_text),
        (2, medium_text),
        (7, short_text),
        (None, long_text),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, docs), "component_id", "size", "rank"
    )
    deduped_df = drop_near_duplicates(docs.select(*reversed(docs.columns)))
    assert deduped_df.columns == docs.columns[::-1]
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 2, 2, 7, 8, 9]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abAc"), min_size=1).map(" ".join),
        min_size=1,
        max_size=6,
    )
)
def test_jaccard_similarity_matches_brute_force(texts):
    is_similar, _ = JaccardSimilarity(2, Fraction(3, 5)).compare(pa.array(texts))
    assert {
        pair for pair in zip(*is_similar.nonzero()) if pair[0] < pair[1]
    } == all_links(texts, 2, 0.6)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [*zip(path, path[1:]), *[(99, leaf) for leaf in range(50, 60)], (70, 70)]
    with Workspace(spark, "test") as workspace:
        actual = dict(
            connected_components(
                make_df(spark, "a long, b long", edges), workspace
            ).collect()
        )
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys([99, *range(50, 60)], 50)


def test_signatures_are_counted_in_batches_and_deleted_before_texts_are_stored(
    spark, monkeypatch
):
    signature_files = []
    batch_counts = []
    remaining_files = []
    original_store = Workspace.store

    def spy_store(workspace, df, name, **options):
        if "text" in df.columns:
            remaining_files.append([file for file in signature_files if file.exists()])
        df = original_store(workspace, df, name, **options)
        if "signatures" in df.columns:
            signature_files.extend(
                Path(file.removeprefix("file:")) for file in df.inputFiles()
            )
        if "private" in df.columns:
            batch_counts.append(df.selectExpr("sum(private)").first()[0])
        return df

    monkeypatch.setattr(Workspace, "store", spy_store)
    rows = [(n, " ".join(words(200, n))) for n in range(30)]
    assert (
        drop_near_duplicates(make_df(spark, "doc_id long, text string", rows)).count()
        == 30
    )
    assert signature_files and remaining_files == [[]]
    assert max(batch_counts) < sum(batch_counts) / 3
