import random
import re

import pyarrow as pa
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
from tests.support import collect_dicts, make_df, read_parquet_rows
from tillflow.llm import queries
from tillflow.llm.cgk import BenchmarkIndex, find_best_match
from tillflow.llm.decontamination import with_contamination, drop_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_best_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_best_match_equals_brute_force(pattern, text):
    assert find_best_match(pattern, text) == brute_force_best_match(pattern, text)


def test_meets_recall_at_max_edit_distance_without_false_positives():
    rng = random.Random(5)
    items = [
        words(length, ("item", length), 400) for length in [*range(4, 64), 100, 250]
    ]
    texts, expected = [], set()
    for i in range(1200):
        item = items[i % len(items)]
        variant = list(item)
        max_edits = len(item) * 15 // 100
        for _ in range(max_edits + (i % 5 == 0)):
            pos, (num_deleted, num_inserted) = rng.randrange(len(variant)), rng.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            variant[pos : pos + num_deleted] = words(num_inserted, rng.random(), 400)
        doc_words = words(i % 3 * 7, i, 400) + variant + words(i % 2 * 7, -i, 400)
        texts.append(" ".join(doc_words))
        if (match := brute_force_best_match(item, doc_words))[0] <= max_edits:
            expected.add((i, i % len(items), *match))
    index = BenchmarkIndex(
        range(len(items)), list(map(" ".join, items)), 0.15, 0.99, seed=0
    )
    leaks = index(pa.array(texts)).to_pylist()
    actual = {
        (i, *leak.values()) for i, doc_leaks in enumerate(leaks) for leak in doc_leaks
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 900


def test_finds_edited_items_in_large_benchmark_covering_full_vocabulary():
    items = [words(20 + i % 30, ("item", i), 1000) for i in range(3000)]
    texts = []
    for i, item in enumerate(items[:500]):
        # Space the edits apart to break as many bigrams as possible.
        edit_positions = range(1, 6 * (len(item) * 15 // 100), 6)
        variant = [
            "other" if pos in edit_positions else word for pos, word in enumerate(item)
        ]
        texts.append(" ".join(words(40, i, 1000) + variant + words(40, -i, 1000)))
    index = BenchmarkIndex(
        range(len(items)), list(map(" ".join, items)), 0.15, 0.99, seed=0
    )
    matched_ids = [
        [leak["item_id"] for leak in doc_leaks]
        for doc_leaks in index(pa.array(texts)).to_pylist()
    ]
    assert all(item_ids in ([], [i]) for i, item_ids in enumerate(matched_ids))
    assert sum(map(len, matched_ids)) >= 0.99 * len(texts)


def test_query_finds_all_exact_matches_and_reports_correct_edit_distances(
    spark, medium_data
):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_parquet_rows(medium_data, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_parquet_rows(medium_data, "documents")
    }
    rows = queries.benchmark_leaks(spark, medium_data).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for doc_id, contaminated, leaks in rows:
        exact_match_ids = {
            item_id for item_id, item in items.items() if item in texts[doc_id]
        }
        assert {leak.item_id for leak in leaks if not leak.edits} == exact_match_ids
        assert contaminated == bool(leaks)
        for item_id, *match in leaks:
            assert brute_force_best_match(
                items[item_id].split(), texts[doc_id].split()
            ) == tuple(match)


def test_handles_edge_cases_with_multi_block_benchmark(spark):
    ascii_item = random_text(20, "first")
    cjk_item = "天地玄黄宇宙洪荒日月盈昃"
    items = [(1, ascii_item), (1, ascii_item), (None, cjk_item), (3, None), (4, " ?! ")]
    docs = [
        (1, f"{random_text(400_000, 'long')} {ascii_item}"),
        (2, ascii_item.upper().replace(" ", ",\n") + f"。{cjk_item}。"),
        (3, " ".join(ascii_item.split()[:10])),
        (4, " ".join(ascii_item.split()[10:])),
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, docs + docs[1:3]), "leaks", "document"
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    contaminated_df = with_contamination(docs, benchmark_df, block_chars=50).filter(
        "size(leaks) > 0"
    )
    row_with_both_leaks = (2, [(None, 0, 32), (1, 0, 20)])
    assert sorted(contaminated_df.select("doc_id", "leaks").collect()) == [
        (1, [(1, 0, 400_020)]),
        row_with_both_leaks,
        row_with_both_leaks,
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.columns == docs.columns
        and clean_df.count() == len(EDGE_CASE_TEXTS) + 3
    )


def test_empty_tables(spark):
    empty_benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "some text")])
    assert (
        collect_dicts(
            with_contamination(documents(spark, ["some text"]), empty_benchmark_df)
        )[0]["leaks"]
        == []
    )
    assert with_contamination(documents(spark, []), benchmark_df).collect() == []
    assert BenchmarkIndex([1], ["some text"], 0.15, 0.99, 0)(
        pa.array(["", "?"])
    ).to_pylist() == [[], []]
