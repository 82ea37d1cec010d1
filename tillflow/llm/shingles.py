"""Segment signatures and exact Jaccard similarity over the word shingles of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillflow.llm.batches import (
    split_on_whitespace,
    hash_strings,
    concat_ranges,
    splitmix64,
    lengths_to_offsets,
)

# The low bits of a signature encode its size band.
BAND_MASK = 63

_MIN_BAND_SIZE = 8
_BAND_GROWTH = Fraction(3, 2)
_MAX_MATRIX_CELLS = 4 << 20


class Segments(NamedTuple):
    """The shingle sets of the texts at indices ``rows``, each partitioned into ``counts`` segments.

    A similar set differs in fewer than ``needed`` shingles. ``sums`` and ``bands`` have one entry
    per segment, and ``homes`` holds the segment index of each hash in ``shingles``.
    """

    is_own_band: bool
    rows: np.ndarray
    sizes: np.ndarray
    needed: np.ndarray
    counts: np.ndarray
    bands: np.ndarray
    sums: np.ndarray
    shingles: np.ndarray
    homes: np.ndarray

    def signatures(self) -> np.ndarray:
        """Return one signature per segment, equal for texts with the same shingles in it."""
        return _compute_signatures(self.sums, self.bands)

    def deletion_signatures(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return _compute_signatures(
            self.sums[self.homes] - self.shingles, self.bands[self.homes]
        )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Such sets differ in at most ``(1 - threshold) / threshold`` times the smaller set's size. Sets
    are grouped into size bands, and each band hash-partitions shingles into more segments than that.
    """

    shingle_words: int
    threshold: Fraction

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )

    def segments(
        self, texts: pa.Array, only: np.ndarray | None = None
    ) -> Iterator[Segments]:
        """Yield segments for each text's own band, then for the band below if it could hold a match.

        ``only`` is an optional per-text bitmask of the bands to include.
        """
        shingles, sizes = self._hashed_sets(texts)
        upper_bounds = self._band_tops()
        own_bands = np.searchsorted(upper_bounds, sizes)
        numerator, denominator = self.threshold.as_integer_ratio()
        needs_lower_band = (own_bands > 0) & (
            sizes * numerator <= upper_bounds[own_bands - 1] * denominator
        )
        for bands, mask in (
            (own_bands, np.ones(len(own_bands), bool)),
            (own_bands - 1, needs_lower_band),
        ):
            if only is not None:
                mask = mask & (only >> np.maximum(bands, 0) & 1 == 1)
            rows = np.flatnonzero(mask)
            max_sizes = upper_bounds[bands[rows]]
            set_sizes = sizes[rows]
            hashes = shingles[np.repeat(mask, sizes)]
            diff_bounds = (
                np.minimum(set_sizes, max_sizes)
                * (denominator - numerator)
                // numerator
                + 1
            )
            # A few extra segments let a text skip those that are empty or very frequent.
            counts = np.where(
                set_sizes > 0,
                max_sizes * (denominator - numerator) // numerator * 17 // 16 + 2,
                0,
            )
            offsets = lengths_to_offsets(counts)
            segment_ids = (hashes >> 32).astype(np.int64) * np.repeat(
                counts, set_sizes
            ) >> 32
            segment_ids += np.repeat(offsets[:-1], set_sizes)
            segment_bands = np.repeat(bands[rows], counts).astype(np.uint64)
            sums = splitmix64(
                segment_bands << 32
                | concat_ranges(np.ones_like(counts), counts).astype(np.uint64)
            )
            np.add.at(sums, segment_ids, hashes)
            yield Segments(
                bands is own_bands,
                rows,
                set_sizes,
                diff_bounds,
                counts,
                segment_bands,
                sums,
                hashes,
                segment_ids,
            )

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise match mask and Jaccard similarity matrix of ``texts``.

        Every text must contain a word. Shingles are compared exactly, by words rather than hashes.
        """
        num_texts = len(texts)
        _, word_ids, starts, counts = self._places(texts)
        shingle_buffer = pa.py_buffer(
            sliding_window_view(word_ids, self.shingle_words)[starts]
        )
        shingle_type = pa.binary(self.shingle_words * word_ids.itemsize)
        codes = (
            pa.Array.from_buffers(shingle_type, len(starts), [None, shingle_buffer])
            .dictionary_encode()
            .indices
        )
        pair_keys = np.sort(
            codes.to_numpy() * np.int64(num_texts)
            + np.repeat(np.arange(num_texts), counts)
        )
        shingle_ids, text_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], num_texts
        )
        sizes = np.bincount(text_ids, minlength=num_texts)

        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        columns = lengths_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
        intersection = np.zeros((num_texts, num_texts), np.int64)
        step = _MAX_MATRIX_CELLS // num_texts
        for start in range(0, is_shared.sum(), step):
            chunk = slice(*np.searchsorted(columns, [start, start + step]))
            incidence = np.zeros(
                (num_texts, columns[chunk][-1] - start + 1), np.float32
            )
            incidence[text_ids[chunk], columns[chunk] - start] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = sizes[:, None] + sizes - intersection
        numerator, denominator = self.threshold.as_integer_ratio()
        return intersection * denominator >= union * numerator, intersection / union

    def _places(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary, word ids, shingle start offsets and shingle count per text.

        Non-empty texts shorter than one shingle are padded with an out-of-vocabulary id.
        """
        vocab, word_ids, offsets = split_on_whitespace(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        padding = np.where(lengths > 0, np.maximum(self.shingle_words - lengths, 0), 0)
        word_ids = np.insert(word_ids, np.repeat(offsets[1:], padding), len(vocab))
        counts = np.maximum(lengths + padding - self.shingle_words + 1, 0)
        return (
            vocab,
            word_ids,
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts),
            counts,
        )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocab, word_ids, shingle_starts, counts = self._places(texts)
        hashes = np.append(hash_strings(vocab), np.uint64(1))[word_ids]
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = shingles * 0x9E3779B97F4A7C15 + hashes[offset:][shingle_starts]
        shingles = splitmix64(shingles)
        text_offsets = lengths_to_offsets(counts)
        for start, end in zip(text_offsets.tolist(), text_offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[text_offsets[:-1][counts > 0]] = True
        return shingles[is_first], np.diff(lengths_to_offsets(is_first)[text_offsets])

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        upper_bounds = [_MIN_BAND_SIZE]
        while upper_bounds[-1] < 1 << 30:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_BAND_GROWTH, 1 / self.threshold)) + 1
            )
        return np.array(upper_bounds)


def _compute_signatures(sums: np.ndarray, bands: np.ndarray) -> np.ndarray:
    return (splitmix64(sums) & ~np.uint64(BAND_MASK) | bands).view(np.int64)
