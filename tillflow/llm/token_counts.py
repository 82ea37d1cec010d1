"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from tillflow.functions.expressions import ColumnOrName
from tillflow.llm.batches import lengths_to_offsets, apply_text_udf
from tillflow.llm.tokenizing import (
    StringCache,
    build_tokenizer,
    split_before_spaces,
    read_tokenizer,
)


def token_count(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Count the tokens in each text using a ``tokenizer.json``, without a shuffle.

    No special tokens are added, and one that appears literally in a text counts as one token. Null
    and empty texts have 0 tokens, and long texts are not truncated. Rows are counted independently,
    so duplicate rows, extra columns and empty tables need no special handling.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    single_token_pretokens = find_single_token_pretokens(
        build_tokenizer(tokenizer_json)
    )
    return apply_text_udf(
        text, "long", lambda: TokenCounter(tokenizer_json, single_token_pretokens)
    )


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode as a single token, verified by tokenizing each once.

    Vocabulary membership is not sufficient: the BPE merge order may make an entry unreachable.
    """
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        token.removesuffix(suffix) for token in vocab if token.endswith(suffix)
    )
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts tokens in batches of texts, skipping BPE merges for the pre-tokens in ``whole``."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        self._tokenizer = tokenizer = build_tokenizer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._merge = tokenizer.model.tokenize
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._whole = whole
        self._memo = StringCache(self._count_pieces)

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces = split_before_spaces(texts)
        offsets = lengths_to_offsets(
            self._memo(pieces.spellings).to_numpy()[pieces.codes]
        )[pieces.starts]
        return pa.array(offsets[1:] - offsets[:-1])

    def _count_pieces(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count, pieces.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def _count(self, piece: str) -> int:
        normalized = (
            self._normalizer.normalize_str(piece)
            if self._normalizer is not None
            else piece
        )
        for special_token in self._specials:
            if special_token in piece or special_token in normalized:
                return len(self._tokenizer.encode(piece, add_special_tokens=False))
        count = 0
        for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
            count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count
