"""Fuzzy matching of short strings, scored from 0 to 100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum score for each match type: full string, token sort and partial (substring).
FULL_MATCH_WEIGHT = 100
TOKEN_SORT_WEIGHT = 95
PARTIAL_MATCH_WEIGHT = 90


def sort_tokens(text: Column) -> Column:
    """Split the text on spaces and underscores, sort the tokens and join them with spaces."""
    return F.array_join(F.sort_array(F.array_remove(F.split(text, "[ _]"), "")), " ")


def _score(weight: int, matched: Column, length: Column) -> Column:
    # Divide integers only once, so equal fractions produce identical doubles and tie exactly.
    return weight * matched / F.greatest(length, F.lit(1))


def _full_match_score(weight: int, left: Column, right: Column) -> Column:
    length = F.greatest(F.length(left), F.length(right))
    return _score(weight, length - F.levenshtein(left, right), length)


def _partial_match_score(short: Column, long: Column) -> Column:
    length = F.length(short)
    starts = F.sequence(F.lit(1), F.length(long) - length + 1)
    distances = F.transform(
        starts, lambda start: F.levenshtein(short, long.substr(start, length))
    )
    return _score(PARTIAL_MATCH_WEIGHT, length - F.array_min(distances), length)


def similarity(
    left: Column, right: Column, left_sorted: Column, right_sorted: Column
) -> Column:
    """Return the best Levenshtein score: full string, token sort (``sort_tokens``) or partial."""
    partial_score = F.when(
        F.length(left) <= F.length(right), _partial_match_score(left, right)
    ).otherwise(_partial_match_score(right, left))
    return F.greatest(
        _full_match_score(FULL_MATCH_WEIGHT, left, right),
        _full_match_score(TOKEN_SORT_WEIGHT, left_sorted, right_sorted),
        partial_score,
    )


def character_multiset(text: Column) -> Column:
    """Return the characters tagged with their occurrence number: ``aba`` gives a1, a2, b1.

    The overlap of two such multisets is an upper bound on the characters any alignment can match.
    """

    def tag_occurrences(character: Column) -> Column:
        count = F.length(normalized) - F.length(F.replace(normalized, character))
        ordinals = F.sequence(F.lit(1), count)
        return F.transform(
            ordinals, lambda ordinal: F.concat(character, ordinal.cast("string"))
        )

    normalized = F.translate(text, "_", " ")
    characters = F.array_distinct(F.regexp_extract_all(normalized, F.lit("(?s)."), 0))
    return F.flatten(F.transform(characters, tag_occurrences))


def min_required_overlap(text: Column, sorted_tokens: Column, cutoff: float) -> Column:
    """Return the character multiset overlap needed with a longer string to score ``cutoff``."""
    chars_per_point = F.least(
        F.length(text) / FULL_MATCH_WEIGHT, F.length(sorted_tokens) / TOKEN_SORT_WEIGHT
    )
    return F.ceil(chars_per_point * cutoff - 1e-9).cast("int")


def similarity_upper_bound(
    shared: Column, shorter: Column, longer_words: Column
) -> Column:
    """Return an upper bound on similarity, given the character multiset overlap ``shared``.

    ``shorter`` is the length of the shorter string. ``longer_words`` is the length of the longer
    ``sort_tokens`` result, which never exceeds the length of the longer string.
    """
    return F.greatest(
        _score(FULL_MATCH_WEIGHT, shared, longer_words),
        _score(PARTIAL_MATCH_WEIGHT, shared, shorter),
    )
