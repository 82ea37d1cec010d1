from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_conflicting_columns
from tests.support import assert_matches_sql, make_df
from tillflow.llm import queries, queries_sql
from tillflow.llm.exact_dedup import find_exact_duplicates


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.exact_copies(spark, medium_data)
    assert_matches_sql(result_df, queries_sql.EXACT_COPIES, medium_data)


def test_groups_duplicates_across_refinement_steps_and_edge_cases(
    spark, nothing_broadcast
):
    long_prefix = "ab " * 200_000
    cases = [
        # doc_id, text, keep_id, group_size
        (1, "a b", 2, 4),
        (2, "a \tb", 2, 4),
        (3, "ab\r\n", 2, 4),
        (None, "a  b", 2, 4),
        (4, "a\u00a0b", 4, 1),
        (5, "ba", 5, 1),
        (6, None, 8, 3),
        (7, "", 8, 3),
        (8, "\x0b", 8, 3),
        (9, long_prefix + "x", 11, 2),
        (10, long_prefix + "y", 10, 1),
        (11, long_prefix + " x", 11, 2),
        (12, "sent twice", 12, 2),
        (12, "sent twice", 12, 2),
        (12, "other text", 12, 1),
        (None, "nameless", None, 1),
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, [case[:2] for case in cases])
    result_df = find_exact_duplicates(
        with_conflicting_columns(docs, "length", "digest", "kept", "version")
    )
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, _, keep_id, size in cases
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
