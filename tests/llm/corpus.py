"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Edge cases for whitespace, Unicode and special token handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces \n\n and\tlines \n",
    "It's they'll 'd 12345 a1b2 --!? ",
    "no\u00a0break \u00a0 wide\u3000 \u2028 x\u0085  y\x1f  z",
    "ÉTÉ e\u0301te\u0301 \u0301 ΟΔΟΣ İstanbul ß",
    "漢字かな交じり文 😀😀 👩\u200d👩\u200d👧",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>c <|ENDOFTEXT|>",
    "nul\x00byte",
    "x" * 5000,
]


def words(count: int, seed: object, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def documents(spark, texts: list[str | None], num_partitions: int = 3):
    rows = [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df, *column_names: str):
    """Add extra columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in column_names])
