from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df
from tillflow.llm.mixing import (
    mix_sources,
    resample_documents,
    named_weights,
    cyclic_weights,
)

# Sources sort by code point as B, a, c, é, null, so their weights are 5, 2, 1, 5, 2.
DOC_SIZES_BY_SOURCE = {
    "B": [3, 4],
    "a": [40] * 30 + [900],
    "c": [25] * 20,
    "é": [0, 0],
    None: [50] * 6,
}
ROWS = [
    (
        100 * source_index + doc_index,
        random_text(size, (source, doc_index)) or None,
        source,
    )
    for source_index, (source, sizes) in enumerate(DOC_SIZES_BY_SOURCE.items())
    for doc_index, size in enumerate(sizes)
]


@pytest.fixture(scope="module")
def rows(spark):
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, ROWS), "size", "row", "copies", "document"
    )


@pytest.fixture(scope="module")
def mix(rows):
    return mix_sources(rows, cyclic_weights([5, 2, 1]), block_words=16)


def test_targets_are_capped_redistributed_and_met(mix):
    # B is capped at 21 and é at 0. Redistribution then caps null at 900; a and c split the other 1986.
    targets = {"B": 21, "a": 1986 * 2 / 3, "c": 1986 / 3, "é": 0, None: 900}
    sampled_words = Counter()
    for row in collect_dicts(mix.documents):
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["source_size"] == sum(DOC_SIZES_BY_SOURCE[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert mix.documents.count() == len(ROWS)


def test_blocks_are_full_and_every_schedule_prefix_is_proportional(mix):
    chunks_by_slot = defaultdict(list)
    word_offsets = Counter()
    for chunk in collect_dicts(mix.pieces, "slot", "position"):
        assert chunk["position"] == sum(
            prev_chunk["words"] for prev_chunk in chunks_by_slot[chunk["slot"]]
        )
        assert chunk["first_word"] == word_offsets[chunk["doc_id"], chunk["epoch"]]
        chunks_by_slot[chunk["slot"]].append(chunk)
        word_offsets[chunk["doc_id"], chunk["epoch"]] += chunk["words"]
    schedule = [chunks[0]["source"] for chunks in chunks_by_slot.values()]
    partial_block_sources = [
        chunks[0]["source"]
        for chunks in chunks_by_slot.values()
        if sum(c["words"] for c in chunks) != 16
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    for end in range(len(schedule)):
        for source in set(schedule):
            assert (
                abs(
                    schedule[:end].count(source)
                    - end * schedule.count(source) / len(schedule)
                )
                < 3
            )


def test_mix_is_independent_of_partitioning(rows, mix, nothing_broadcast):
    repartitioned_mix = mix_sources(
        rows.repartition(5), cyclic_weights([5, 2, 1]), block_words=16
    )
    assert collect_dicts(repartitioned_mix.pieces, "slot", "position") == collect_dicts(
        mix.pieces, "slot", "position"
    )


def test_resampling_repeats_whole_rows(rows, mix):
    resampled_df = resample_documents(rows, mix)
    expected_counts = {
        r.doc_id: int(r.taken / r.size + 0.5) for r in mix.documents.collect() if r.size
    }
    assert resampled_df.columns == rows.columns and set(resampled_df.collect()) <= set(
        rows.collect()
    )
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        expected_counts
    )
    assert "Python" not in resampled_df._jdf.queryExecution().executedPlan().toString()


def test_named_weights_with_duplicate_rows_and_null_ids(spark):
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [(1, "a b", "x"), (1, "a b", "x"), (None, "c d", "x")]
    )
    docs = docs.union(make_df(spark, DOCUMENT_SCHEMA, [(2, "e f g h i j", "unwanted")]))
    mix = mix_sources(docs, named_weights({"x": 1}))
    assert sorted(row.taken for row in mix.documents.collect()) == [0, 4, 4, 4]
    assert Counter(row.doc_id for row in resample_documents(docs, mix).collect()) == {
        1: 4,
        None: 2,
    }


def test_empty_input(spark):
    mix = mix_sources(documents(spark, []), cyclic_weights([1]))
    assert mix.pieces.collect() == mix.documents.collect() == []
