"""Batch fuzzy search of feature names over a DataFrame of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate, with_column_no_pushdown
from tillflow.functions.similarity import (
    min_required_overlap,
    character_multiset,
    similarity,
    similarity_upper_bound,
    sort_tokens,
)
from tillflow.operators.joins import skew_aware_join
from tillflow.operators.skew import repartition_small_input
from tillflow.session import run_concurrently, stored

MATCH_ALL_QUERY = "all"


def get_first_table_entries(catalog_df: DataFrame) -> DataFrame:
    """Return the catalog entries of the first registered feature table."""
    first_table_df = catalog_df.agg(
        F.min_by("feature_table", "feature_no").alias("feature_table")
    )
    return catalog_df.join(first_table_df, "feature_table", "left_semi")


def fuzzy_search(
    requests_df: DataFrame,
    catalog_df: DataFrame,
    cutoff: float = 50,
    limit: int | None = None,
) -> DataFrame:
    """Return the catalog names scoring at least ``cutoff`` for each request, ranked best first.

    Ties are broken by catalog order. If the query ``all`` has no fuzzy matches, it returns every
    name with a null score. Queries are deduplicated so that each is scored only once.
    """
    if cutoff <= 0:
        raise ValueError("the cutoff must be above 0")
    names_df = catalog_df.select("feature_no", "feature_name")
    queries_df = requests_df.select("search_text").dropna().distinct()
    match_all_df = names_df.withColumn("search_text", F.lit(MATCH_ALL_QUERY))
    matches_df = _find_matches(queries_df, names_df, cutoff).unionByName(
        match_all_df, allowMissingColumns=True
    )

    rank_window = Window.partitionBy("search_text").orderBy(
        F.desc("score"), "feature_no"
    )
    ranked_df = matches_df.withColumns(
        {
            "match_rank": F.row_number().over(rank_window),
            "best": F.max("score").over(rank_window),
        }
    ).filter("score IS NOT NULL OR best IS NULL")
    if limit is not None:
        ranked_df = ranked_df.filter(F.col("match_rank") <= limit)
    results_df = skew_aware_join(
        requests_df, ranked_df, "search_text", ["request_id"], "inner"
    )
    return results_df.select(
        "request_id", "feature_no", "feature_name", "score", "match_rank"
    )


def find_candidate_pairs(
    queries_df: DataFrame, names_df: DataFrame, cutoff: float
) -> DataFrame:
    """Return the distinct query-name pairs with enough character overlap to reach ``cutoff``.

    Uses prefix filtering, which has no false negatives: the shorter string of a matching pair can
    have only a limited number of unmatched characters, so at least one of its rarest few must be
    shared. Only those characters are used as join keys, and each pair is deduplicated by keeping
    the row for its rarest shared character.
    """
    char_counts_df = (
        _explode_characters(names_df, "feature_name").groupBy("character").count()
    )
    query_tokens_df, name_tokens_df = run_concurrently(
        queries_df.sparkSession,
        lambda: _with_search_tokens(queries_df, char_counts_df, "search_text", "text"),
        lambda: _with_search_tokens(names_df, char_counts_df, "feature_name", "name"),
    )

    def explode_join_keys(df: DataFrame, text_col: str, is_shorter: bool) -> DataFrame:
        characters = F.col(f"{text_col}_characters")
        max_unmatched = F.size(characters) - min_required_overlap(
            F.col(text_col), F.col(f"{text_col}_words"), cutoff
        )
        prefix = F.slice(characters, 1, F.greatest(max_unmatched + 1, F.lit(0)))
        return df.withColumn(
            "character", F.explode(prefix if is_shorter else characters)
        )

    def join_on_prefix(query_is_shorter: bool) -> DataFrame:
        join_inputs = explode_join_keys(
            query_tokens_df, "text", query_is_shorter
        ), explode_join_keys(name_tokens_df, "name", not query_is_shorter)
        joined_df = skew_aware_join(*join_inputs, "character", ["search_text"], "inner")
        return joined_df.filter(
            F.expr("length(text) <= length(name)") == query_is_shorter
        )

    shared_chars = F.array_intersect("text_characters", "name_characters")
    score_upper_bound = similarity_upper_bound(
        shared=F.size(shared_chars),
        shorter=F.expr("least(length(text), length(name))"),
        longer_words=F.expr("greatest(length(text_words), length(name_words))"),
    )
    is_candidate = (F.get(shared_chars, 0) == F.col("character")) & (
        score_upper_bound >= cutoff
    )
    return join_on_prefix(True).union(join_on_prefix(False)).filter(is_candidate)


def _find_matches(
    queries_df: DataFrame, names_df: DataFrame, cutoff: float
) -> DataFrame:
    score = similarity(*map(F.col, ("text", "name", "text_words", "name_words")))
    scored_df = with_column_no_pushdown(
        find_candidate_pairs(queries_df, names_df, cutoff), "score", score
    )
    return scored_df.filter(F.col("score") >= cutoff).select(
        "search_text", *names_df.columns, "score"
    )


def _explode_characters(df: DataFrame, input_col: str) -> DataFrame:
    return df.withColumn("character", F.explode(character_multiset(F.lower(input_col))))


def _with_search_tokens(
    df: DataFrame, char_counts_df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add the lowercased text, its sorted tokens, and its characters ordered rarest first.

    Characters that do not occur in any catalog name are omitted from the character array.
    """
    with_counts_df = skew_aware_join(
        _explode_characters(df, input_col),
        char_counts_df,
        "character",
        [input_col],
        "inner",
    )
    sorted_chars_sql = "sort_array(collect_list(struct(count, character))).character"
    tokenized_df = aggregate(
        with_counts_df, df.columns, f"{sorted_chars_sql} AS {output_col}_characters"
    ).withColumns(
        {
            output_col: F.lower(input_col),
            f"{output_col}_words": sort_tokens(F.lower(input_col)),
        }
    )
    return repartition_small_input(stored(tokenized_df, "search"), bytes_per_task=8192)
