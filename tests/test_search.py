import random

import pytest

from tests import brute_force
from tests.support import collect_dicts, make_df
from tillflow.operators.search import (
    find_candidate_pairs,
    get_first_table_entries,
    fuzzy_search,
)
from tillflow.queries.inputs import load

COLUMN_NAMES = [
    "sum_amount",
    "amount sum",
    "Größe🌿",
    "categ_0",
    "categ_1",
    "x",
    "__",
    "",
]


def search(spark, texts, names, **options):
    requests_df = make_df(
        spark, "request_id long, search_text string", list(enumerate(texts))
    )
    catalog_df = make_df(
        spark, "feature_no long, feature_name string", list(enumerate(names))
    )
    matches = collect_dicts(
        fuzzy_search(requests_df, catalog_df, **options), "request_id", "match_rank"
    )
    return [
        (row["request_id"], row["match_rank"], row["feature_no"], row["score"])
        for row in matches
    ]


def test_pruned_search_matches_brute_force(spark, any_size):
    rng = random.Random(0)
    random_strings = [
        "".join(rng.choices("abcÖ🌿 _", k=rng.randint(1, 9))) for _ in range(90)
    ]
    names = COLUMN_NAMES + random_strings[:25]
    texts = [
        "AMOUNT_sum",
        "sum____________amount",
        " größe",
        "x\ny",
        "no" * 400 + "categ_1",
        "",
    ]
    texts += ["categ"] * 40 + random_strings[25:]

    expected = []
    for request_id, text in enumerate(texts):
        scores = sorted(
            (-brute_force.similarity(text, name), n) for n, name in enumerate(names)
        )
        matches = [(n, float(-score)) for score, n in scores if score <= -50]
        expected += [
            (request_id, rank, *match) for rank, match in enumerate(matches, 1)
        ]
    assert search(spark, [*texts, None], names) == expected


def test_all_keyword_returns_full_catalog_only_when_nothing_matches(spark):
    assert search(spark, ["all", "ALL"], ["x", "y"]) == [
        (0, 1, 0, None),
        (0, 2, 1, None),
    ]
    assert search(spark, ["all"], ["x", "calls"]) == [(0, 1, 1, 90)]


def test_limit_and_cutoff(spark):
    assert search(spark, ["categ_1"], COLUMN_NAMES, limit=1) == [(0, 1, 4, 100)]
    assert search(spark, ["categ"], COLUMN_NAMES, cutoff=91) == []
    with pytest.raises(ValueError, match="cutoff"):
        search(spark, [], COLUMN_NAMES, cutoff=0)


def test_candidate_pairs_are_unique_and_under_half_of_cross_join(spark, medium_data):
    texts_df = (
        load(spark, medium_data, "search_requests").select("search_text").distinct()
    )
    names_df = get_first_table_entries(
        load(spark, medium_data, "feature_catalog")
    ).select("feature_no", "feature_name")
    pairs = (
        find_candidate_pairs(texts_df, names_df, 50)
        .select("search_text", "feature_no")
        .collect()
    )
    assert len(set(pairs)) == len(pairs) < texts_df.count() * names_df.count() / 2
