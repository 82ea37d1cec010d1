import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_conflicting_columns
from tests.support import collect_dicts, make_df, read_parquet_rows
from tillflow.llm import queries
from tillflow.llm.line_dedup import remove_duplicate_blocks
from tillflow.llm.patience import align


def lines(letters):
    """Build text with a ten-character line for each letter and a blank line for each dash."""
    return letters and "\n".join(
        letter * 10 if letter != "-" else "" for letter in letters
    )


def test_patience_diff_prefers_unique_line_over_longer_repeated_run():
    assert align("uxxxa", "bxxxu") == [(0, 4)]
    assert align("1x2x3", "0x1x2x3x") == [(0, 2), (1, 3), (2, 4), (3, 5), (4, 6)]
    assert align("abab", "cababd") == [(0, 1), (1, 2), (2, 3), (3, 4)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_is_strictly_increasing_with_no_matches_in_gaps(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    for (a, b), (c, d) in pairwise([(-1, -1), *pairs, (len(left), len(right))]):
        assert a < c and b < d and not set(left[a + 1 : c]) & set(right[b + 1 : d])


def test_removes_duplicate_blocks(spark, nothing_broadcast):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    single_line_texts = [f"the only line of document {i}" for i in range(5000)]
    cases = [
        (1, lines("abcdef"), lines("abcdef")),
        (1, lines("abcdef"), lines("abcdef")),
        (2, lines("gabch"), lines("gh")),
        (3, lines("iajbk"), lines("iajbk")),
        (4, lines("l-c-d-m"), lines("l--m")),
        (5, lines("efnab"), lines("n")),
        (6, lines("fdb"), lines("fdb")),
        (7, lines("gaefo"), lines("o")),
        (8, f" {'a' * 10}\r\n\t{'b' * 10} \nrest", "rest"),
        (9, lines("abcdef"), ""),
        (9, lines("abcdef"), ""),
        (10, lines("pqpq"), lines("pqpq")),
        (None, lines("abc"), lines("abc")),
        (11, None, None),
        (12, "", ""),
        (13, " \n\n", " \n\n"),
        (14, long_text, long_text),
        (15, f"head\n{long_text}\ntail", "head\ntail"),
        (16, lines("abcdefabcdef"), ""),
        *[(1000 + n, line, line) for n, line in enumerate(single_line_texts)],
        (9000, "\n".join(single_line_texts), ""),
        (99, lines("rs"), lines("rs")),
        *[(100 + n, f"own {n}\n{lines('rs')}", f"own {n}") for n in range(300)],
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, [case[:2] for case in cases])
    docs = with_conflicting_columns(docs, "version", "lines", "blocks")
    actual = remove_duplicate_blocks(docs, min_block_chars=20).collect()
    expected = [(doc_id, expected_text) for doc_id, _, expected_text in cases]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)
    assert [row[2:] for row in actual if row.doc_id == 7] == [
        (4, [(0, 1, 2), (2, 3, 1)])
    ]


def test_removal_of_moved_and_common_line_blocks_matches_brute_force(spark):
    rng = random.Random(3)
    line_pool = [
        "",
        *(letter * rng.choice([2, 5, 9, 25]) for letter in "abcdefghijklmnop"),
    ]
    texts = [lines(letters) for letters in ("uvwx", "wxuv", "y", "z", "yz", "qyzr")]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randrange(15))) for _ in range(300)
    ]
    seen_blocks, expected = set(), []
    for text in texts:
        doc_lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(doc_lines) if line]
        blocks = {
            (nonblank_indices[first], nonblank_indices[end - 1]): tuple(
                doc_lines[i] for i in nonblank_indices[first:end]
            )
            for first, end in combinations(range(len(nonblank_indices) + 1), 2)
        }
        duplicate_spans = [
            span for span, block in blocks.items() if block in seen_blocks
        ]
        removed_indices = {
            i for first, last in duplicate_spans for i in range(first, last + 1)
        }
        expected.append(
            "\n".join(
                line for i, line in enumerate(doc_lines) if i not in removed_indices
            )
        )
        seen_blocks.update(
            block for block in blocks.values() if sum(map(len, block)) >= 20
        )
    docs = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    actual = collect_dicts(remove_duplicate_blocks(docs, min_block_chars=20), "doc_id")
    assert [row["text"] for row in actual] == expected
    assert (expected[1], expected[5]) == ("", lines("qr"))


def test_query_removes_only_duplicate_blocks_and_all_long_duplicate_lines(
    spark, medium_data
):
    def normalize(raw_lines):
        return "\n".join(["", *filter(None, map(str.strip, raw_lines)), ""])

    lines_by_doc = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_parquet_rows(medium_data, "documents")
    }
    seen_lines = set()
    duplicate_count = 0
    removed_count = 0
    for row in collect_dicts(queries.deduplicated_lines(spark, medium_data), "doc_id"):
        doc_lines, removed_indices = lines_by_doc[row["doc_id"]], set()
        for first, last, source_id in map(dict.values, row["blocks"]):
            assert source_id < row["doc_id"]
            assert normalize(doc_lines[first : last + 1]) in normalize(
                lines_by_doc[source_id]
            )
            removed_indices.update(range(first, last + 1))
        assert row["text"] == "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )
        duplicate_indices = {
            i
            for i, line in enumerate(doc_lines)
            if line in seen_lines and len(line.strip()) >= 100
        }
        duplicate_count = duplicate_count + len(duplicate_indices)
        removed_count = removed_count + len(duplicate_indices & removed_indices)
        seen_lines.update(doc_lines)
    assert removed_count == duplicate_count > 0


def test_empty_input(spark):
    assert remove_duplicate_blocks(documents(spark, [])).collect() == []
