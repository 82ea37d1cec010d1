"""Vectorized text processing for Python workers, in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName, as_column

CHUNK_BYTES = 2 << 20

_Built = TypeVar("_Built")


class EncodedWords(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as indices into ``spellings``.

    Text ``i`` has the words ``codes[starts[i]:starts[i + 1]]``.
    """

    spellings: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Dictionary-encode a flat array of words, dropping empty strings."""
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = offsets.astype(np.int64)
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        if len(empty_idx):
            codes = np.delete(codes, empty_idx)
            offsets = offsets - np.searchsorted(empty_idx, offsets)
        return cls(encoded.dictionary, codes, offsets)

    def expand(self, expansions: pa.ListArray) -> pa.ListArray:
        """Map words to ``expansions`` (one list per dictionary entry) and concatenate per text."""
        expanded = expansions.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.starts), expanded.values
        )


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Tokenize on ASCII whitespace: space, tab, LF, VT, FF and CR."""
    word_lists = pc.ascii_split_whitespace(texts)
    return EncodedWords.of(word_lists.values, word_lists.offsets.to_numpy())


def split_normalized_words(texts: pa.Array) -> EncodedWords:
    """Tokenize into lowercase alphanumeric words. Each Han or kana character is its own word."""
    raw_words = split_on_whitespace(texts)
    normalized = pc.utf8_lower(raw_words.spellings)
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pN\pM]+", " ")
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    normalized_words = split_on_whitespace(normalized)
    words = raw_words.expand(
        pa.ListArray.from_arrays(normalized_words.starts, normalized_words.codes)
    )
    offsets = words.offsets.to_numpy().astype(np.int64)
    return EncodedWords(normalized_words.spellings, words.values.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes and each string's offset into it."""
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the row slice and texts of each chunk of about ``chunk_bytes``. No text is split."""
    lengths = pc.binary_length(texts).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // chunk_bytes)) + 1
    )
    for row_slice in map(slice, [0, *boundaries], [*boundaries, len(texts)]):
        yield row_slice, texts[row_slice].cast(pa.string())
    # Release unused memory, or the allocators keep the worker at peak usage for all later tasks.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], _Built]
) -> Callable[[], _Built]:
    """Return a getter that calls ``factory`` once per Python worker and caches across tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> _Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def apply_text_udf(
    text: ColumnOrName,
    result_type: str,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply a function to text chunks as a scalar Arrow UDF, building it once per worker."""
    get_function = cache_per_worker(SparkSession.active(), factory)

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([get_function()(chunk) for _, chunk in chunks(texts)])

    return apply(sanitize_utf8(text))
