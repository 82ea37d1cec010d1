import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, read_parquet_rows
from tillflow.llm import queries
from tillflow.llm.token_counts import (
    TokenCounter,
    token_count,
    find_single_token_pretokens,
)
from tillflow.llm.token_store import TokenEncoder, read_token_store, write_token_store
from tillflow.llm.tokenizing import StringCache, build_tokenizer, read_tokenizer

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000aZ1.'é\u0301Σ漢😀",
    "'s",
    "  ",
    "<|endoftext|>",
]


@cache
def tools(name):
    definition = read_tokenizer(name)
    tokenizer = build_tokenizer(definition)
    return (
        tokenizer,
        TokenEncoder(definition, 0),
        TokenCounter(definition, find_single_token_pretokens(tokenizer)),
    )


def reference_token_ids(text, name=BYTES):
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_encoder_and_counter_match_reference_tokenizer(name, texts):
    _, encoder, counter = tools(name)
    batch = pa.array(["a text before the slice", *texts], pa.string())[1:]
    assert encoder(batch).to_pylist() == [
        [*reference_token_ids(text, name), 0] for text in texts
    ]
    assert counter(batch).to_pylist() == [
        len(reference_token_ids(text, name)) for text in texts
    ]


def test_single_token_pretokens_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    single_token_pretokens = find_single_token_pretokens(tokenizer)
    assert single_token_pretokens == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(tokenizer.to_str(), single_token_pretokens)(
        pa.array(["abc ab"])
    ).to_pylist() == [3]


def test_rejects_tokenizer_with_tokens_spanning_whitespace(tmp_path):
    definition = json.loads(read_tokenizer(BYTES))
    definition["added_tokens"][0]["rstrip"] = True
    (tmp_path / "greedy.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(str(tmp_path / "greedy.json"))


@pytest.mark.parametrize(
    "max_bytes, computed", [(1 << 20, "a bb ccc"), (1, "a a bb ccc")]
)
def test_string_cache_computes_each_string_once_until_full(max_bytes, computed):
    cache_misses = []
    string_cache = StringCache(
        lambda batch: cache_misses.extend(batch.to_pylist()) or pc.utf8_length(batch),
        max_bytes,
    )
    assert string_cache(pa.array(["bb", "a"])).to_pylist() == [2, 1]
    assert string_cache(pa.array(["a", "ccc"])).to_pylist() == [1, 3]
    assert sorted(filter(None, cache_misses)) == computed.split()


def test_token_count_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(60_000, "long")]
    counts_df = documents(spark, texts).select(
        "doc_id", token_count("text", WORDS).alias("n")
    )
    assert [row["n"] for row in collect_dicts(counts_df, "doc_id")] == [
        len(reference_token_ids(t, WORDS)) for t in texts
    ]
    assert documents(spark, []).select(token_count("text", WORDS)).collect() == []


def test_token_queries_match_reference_tokenizers(spark, small_data):
    expected_counts = []
    expected_exports = []
    offset = 0
    for row in sorted(
        read_parquet_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    ):
        num_tokens = len(reference_token_ids(row["text"], WORDS))
        ids = np.array([*reference_token_ids(row["text"]), 0], "<u4")
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 2048)
        )
        expected_exports.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.token_counts(spark, small_data).collect()) == expected_counts
    assert (
        sorted(queries.exported_tokens(spark, small_data).collect()) == expected_exports
    )


def test_token_store_is_sorted_and_contiguous_across_files(
    spark, output, unmerged_partitions
):
    rows = [(10 - 3 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "nameless"),
        (50, "twice"),
        (50, "twice"),
        (60, random_text(20_000, "long")),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "shard", "tie", "start"
    )
    write_token_store(documents_df, output, BYTES, end_id=7)
    expected, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        expected.append(
            (
                doc_id,
                offset,
                len(reference_token_ids(text)) + 1,
                [*reference_token_ids(text), 7],
            )
        )
        offset += expected[-1][2]
    assert read_token_store(spark, output).orderBy("start").collect() == expected
    files = sorted(Path(output, "tokens").glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [row[0] for row in expected]


def test_point_lookup_skips_row_groups_using_indexes_and_bloom_filters(spark, output):
    documents_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    write_token_store(
        documents_df, output, BYTES, end_id=0, stripe_bytes=1 << 16, index_stride=1000
    )
    assert (
        max(orc.ORCFile(file).nstripes for file in Path(output, "tokens").glob("*.orc"))
        > 1
    )

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = read_token_store(spark, output).filter(f"doc_id = {doc_id}")
        assert f"EqualTo(doc_id,{doc_id})" in lookup_df._jdf.queryExecution().toString()
        scan_df = spark.read.orc(f"{output}/tokens").filter(f"doc_id = {doc_id}")
        num_matched = len(scan_df.collect())
        scan_node = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan_node.metrics().apply("numOutputRows").value()

    num_matched, num_scanned = count_matched_and_scanned_rows(5000)
    assert num_matched == 1 and num_scanned <= 1024
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5001) == (0, 0)


def test_empty_token_store_round_trips(spark, output):
    write_token_store(documents(spark, []), output, BYTES, end_id=0)
    assert read_token_store(spark, output).collect() == []
