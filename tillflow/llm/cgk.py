"""Find passages within a small edit distance of benchmark items, using CGK embedding and LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each step
emits the current word, then advances or stays based on a hash of the step and that word. Two walks
tend to resynchronize after an edit, so similar windows get embeddings with a small Hamming distance.
Bit sampling then hashes a few positions into a key that similar windows are likely to share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.batches import (
    split_normalized_words,
    concat_ranges,
    splitmix64,
    lengths_to_offsets,
)

# Each item uses the widest window that fits within it. Longer items span several windows.
_WINDOW_WIDTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)

_POSITIONS_PER_KEY = 4
_KEYS_PER_WALK = 6
_WALK_COUNTS = (1, 2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_CALIBRATION_TRIALS = 2000

# All out-of-vocabulary words (those in no benchmark item) map to this symbol.
_UNKNOWN_SYMBOL = 0

_MAX_BATCH_CELLS = 1 << 19
_BITS_PER_HASH = 32

_CONTAMINATION_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("edits", pa.int32()), ("end_word", pa.int64())]
)
CONTAMINATION_SCHEMA = "array<struct<item_id: long, edits: int, end_word: long>>"


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    symbols: np.ndarray
    max_edits: int


class BenchmarkIndex:
    """Index for finding the benchmark items in each text, within each item's edit distance limit."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        max_edit_ratio: float,
        recall: float,
        seed: int,
    ):
        self._vocabulary, codes, offsets = split_normalized_words(
            pa.array(texts, pa.string())
        )
        items_by_width: dict[int, list[_BenchmarkItem]] = {}
        for item_id, symbols in zip(item_ids, np.split(codes + 1, offsets[1:-1])):
            if len(symbols):
                width = max(width for width in _WINDOW_WIDTHS if width <= len(symbols))
                item = _BenchmarkItem(
                    item_id, symbols, int(max_edit_ratio * len(symbols) + 1e-9)
                )
                items_by_width.setdefault(width, []).append(item)
        self._tables = [
            _build_tables_for_recall(
                recall, items, width, len(self._vocabulary) + 1, seed
            )
            for width, items in sorted(items_by_width.items())
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        dictionary, codes, offsets = split_normalized_words(texts)
        symbols = (
            pc.index_in(dictionary, self._vocabulary).fill_null(-1).to_numpy() + 1
        )[codes]
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for tables in self._tables:
            best_matches: dict[tuple[int, int], tuple[int, int]] = {}
            for text_idx, item_idx, start, end in tables.candidates(symbols, offsets):
                item = tables.items[item_idx]
                edits, match_end = find_best_match(
                    item.symbols.tolist(), symbols[start:end].tolist()
                )
                if (
                    edits
                    < best_matches.get((text_idx, item_idx), [item.max_edits + 1])[0]
                ):
                    best_matches[text_idx, item_idx] = (
                        edits,
                        start + match_end - offsets[text_idx],
                    )
            for (text_idx, item_idx), match in best_matches.items():
                matches[text_idx].append((tables.items[item_idx].item_id, *match))
        return pa.array(matches, pa.list_(_CONTAMINATION_ARROW_TYPE))


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers's bit-parallel algorithm, which stores a distance matrix column in two bit vectors.
    ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal deltas.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, edits = full_mask, 0, len(pattern)
    best = edits, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vn
        diagonal_zero = ((match_mask & vp) + vp ^ vp) | match_mask
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        edits += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vn = hp << 1 & diagonal_zero & full_mask
        vp = (hn << 1 | ~(hp << 1 | diagonal_zero)) & full_mask
        if edits < best[0]:
            best = edits, end
    return best


class _BitmapFilter:
    """A single-hash Bloom filter on the high bits of 64-bit hashes. May give false positives."""

    def __init__(self, hashes: np.ndarray):
        address_bits = (_BITS_PER_HASH * max(len(hashes), 1 << 12)).bit_length()
        self._shift = 64 - address_bits
        bitmap = np.zeros(1 << address_bits, bool)
        bitmap[hashes >> self._shift] = True
        self._bytes = np.packbits(bitmap, bitorder="little")

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit_idx = (hashes >> self._shift).view(np.int64)
        return (
            self._bytes.take(bit_idx >> 3) >> (bit_idx.astype(np.uint8) & 7) & 1
        ).view(bool)


class _LshTables:
    """LSH tables built from several random walks, for items with the same window width."""

    def __init__(
        self,
        items: list[_BenchmarkItem],
        width: int,
        vocab_size: int,
        num_walks: int,
        seed: int,
    ):
        rng = np.random.default_rng([seed, width])
        num_steps = -(-3 * width // 2)
        self.items = items
        self._width = width
        self._coins = (
            rng.integers(1 << 64, size=(num_steps, num_walks, 1), dtype=np.uint64) | 1
        )
        # Use stratified sampling along the walk, since adjacent positions often repeat a word.
        shape = (_POSITIONS_PER_KEY, _KEYS_PER_WALK, num_walks)
        samples = np.arange(_POSITIONS_PER_KEY)[:, None, None] + rng.random(shape)
        positions = (samples * num_steps / _POSITIONS_PER_KEY).astype(
            np.int64
        ) * num_walks + np.arange(num_walks)
        self._places = positions.reshape(_POSITIONS_PER_KEY, -1)
        self._mixers = (
            rng.integers(1 << 64, size=(*self._places.shape, 1), dtype=np.uint64) | 1
        )

        # Pigeonhole principle: one of an item's disjoint windows has at most the average edit count.
        self._max_strangers = max(
            item.max_edits // (len(item.symbols) // width) for item in items
        )
        self._lengths = np.array([len(item.symbols) for item in items])
        self._margins = np.array([item.max_edits + width for item in items])
        symbols = np.concatenate([item.symbols for item in items])
        self._is_known = np.bincount(symbols, minlength=vocab_size) > 0
        self._known_pairs = _BitmapFilter(
            _hash_bigrams(symbols, np.arange(len(symbols) - 1))
        )

        window_counts = -(-self._lengths // width)
        self._owners = np.repeat(np.arange(len(items)), window_counts)
        offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * width
        self._offsets = np.minimum(offsets, self._lengths[self._owners] - width)
        self._fill(
            symbols, lengths_to_offsets(self._lengths)[self._owners] + self._offsets
        )

    def candidates(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return (text index, item index, start, end) spans of ``symbols`` around LSH collisions."""
        hits = [np.empty(0, np.int64)]
        for window_starts, keys, _ in self._embed(symbols, self._worthwhile(symbols)):
            table_idx, window_idx = np.nonzero(self._known_keys.may_hold(keys))
            bucket_starts = np.searchsorted(self._keys, keys[table_idx, window_idx])
            counts = (
                np.searchsorted(self._keys, keys[table_idx, window_idx], side="right")
                - bucket_starts
            )
            pairs = self._windows[
                concat_ranges(bucket_starts, counts)
            ] << 32 | np.repeat(window_starts[window_idx], counts)
            hits.append(np.unique(pairs))
        window_idx, position = np.divmod(np.concatenate(hits), 1 << 32)
        item_idx = self._owners[window_idx]
        item_start = position - self._offsets[window_idx]
        midpoint = np.minimum(position + (self._width - 1) // 2, len(symbols) - 1)
        text_idx = np.searchsorted(text_offsets, midpoint, side="right") - 1
        start = np.maximum(item_start - self._margins[item_idx], text_offsets[text_idx])
        end = np.minimum(
            item_start + self._lengths[item_idx] + self._margins[item_idx],
            text_offsets[text_idx + 1],
        )
        return _merge_overlapping_spans(
            sorted(
                zip(text_idx.tolist(), item_idx.tolist(), start.tolist(), end.tolist())
            )
        )

    def _worthwhile(self, symbols: np.ndarray) -> np.ndarray:
        """Prefilter windows before embedding, returning the start offsets of those that can match.

        Each edit introduces at most one word and two bigrams that appear in no item.
        """
        width, num_symbols = self._width, len(symbols)
        is_known = np.append(self._is_known[symbols], np.zeros(width, bool))
        is_known_bigram = is_known[:-1] & is_known[1:]
        positions = np.flatnonzero(is_known_bigram)
        is_known_bigram[positions] = self._known_pairs.may_hold(
            _hash_bigrams(symbols, positions)
        )
        word_cumsum = lengths_to_offsets(is_known)
        bigram_cumsum = lengths_to_offsets(is_known_bigram)
        starts = np.flatnonzero(
            word_cumsum[width:-1] - word_cumsum[:num_symbols]
            >= width - self._max_strangers
        )
        known_bigram_counts = bigram_cumsum[starts + width - 1] - bigram_cumsum[starts]
        return starts[known_bigram_counts >= width - 1 - 2 * self._max_strangers]

    def _fill(self, symbols: np.ndarray, window_starts: np.ndarray) -> None:
        """Index the items' windows, skipping keys that sample too few words to be selective."""
        keys, windows, batch_offset = [], [], 0
        for batch, batch_keys, paths in self._embed(symbols, window_starts):
            num_distinct = 1 + (np.diff(paths[self._places], axis=0) > 0).sum(axis=0)
            table_idx, window_idx = np.nonzero(
                num_distinct >= num_distinct.max(axis=0).clip(max=_POSITIONS_PER_KEY)
            )
            keys.append(batch_keys[table_idx, window_idx])
            windows.append(batch_offset + window_idx)
            batch_offset += len(batch)
        order = np.argsort(np.concatenate(keys))
        self._keys, self._windows = (
            np.concatenate(keys)[order],
            np.concatenate(windows)[order],
        )
        self._known_keys = _BitmapFilter(self._keys)

    def _embed(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Embed windows in batches, yielding their start offsets, per-table keys and walk paths."""
        num_steps, num_walks, _ = self._coins.shape
        word_hashes = splitmix64(
            np.append(symbols, np.full(num_steps, _UNKNOWN_SYMBOL)).astype(np.uint64)
            + 1
        )
        batch_size = max(1, _MAX_BATCH_CELLS // (num_steps * num_walks))
        for batch_offset in range(0, len(window_starts), batch_size):
            batch = window_starts[batch_offset : batch_offset + batch_size]
            paths = np.empty((num_steps + 1, num_walks, len(batch)), np.int64)
            embedding = np.empty((num_steps, num_walks, len(batch)), np.uint64)
            paths[0] = batch
            for step, multipliers in enumerate(self._coins):
                word_hashes.take(paths[step], out=embedding[step], mode="clip")
                advances = embedding[step] * multipliers >> 63
                np.add(paths[step], advances.view(np.int64), out=paths[step + 1])
            sampled = embedding.reshape(-1, len(batch))[self._places] * self._mixers
            yield batch, sampled.sum(axis=0), paths.reshape(-1, len(batch))


def _hash_bigrams(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return splitmix64(
        symbols[starts].astype(np.uint64) << 32 | symbols[starts + 1].astype(np.uint64)
    )


def _build_tables_for_recall(
    recall: float, items: list[_BenchmarkItem], width: int, vocab_size: int, seed: int
) -> _LshTables:
    """Build LSH tables with enough walks to reach ``recall`` on items with the maximum edits.

    The walk count is calibrated empirically because the embedding's theoretical bound is far too
    loose. The trial miss rate must be at most half of ``1 - recall``, to allow for sampling error.
    """
    rng = np.random.default_rng([seed, width, 1])
    sample = [
        items[item_idx]
        for item_idx in rng.permutation(len(items))[:_CALIBRATION_TRIALS]
    ]
    variants = [
        _apply_random_edits(sample[trial % len(sample)], width, rng)
        for trial in range(_CALIBRATION_TRIALS)
    ]
    symbols = np.concatenate(variants)
    offsets = lengths_to_offsets([len(variant) for variant in variants])
    for num_walks in _WALK_COUNTS:
        candidates = _LshTables(sample, width, vocab_size, num_walks, seed).candidates(
            symbols, offsets
        )
        matched_trials = {
            trial
            for trial, item_idx, *_ in candidates
            if item_idx == trial % len(sample)
        }
        if 1 - len(matched_trials) / _CALIBRATION_TRIALS <= (1 - recall) / 2:
            return _LshTables(items, width, vocab_size, num_walks, seed)
    raise ValueError(f"a recall of {recall} is out of reach with so many edits")


def _apply_random_edits(
    item: _BenchmarkItem, padding: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad with unknown symbols."""
    symbols = item.symbols.tolist()
    for position_draw, operation_draw in rng.random((item.max_edits, 2)).tolist():
        position = int(position_draw * len(symbols))
        num_deleted, num_inserted = ((1, 1), (0, 1), (1, 0))[int(3 * operation_draw)]
        symbols[position : position + num_deleted] = [_UNKNOWN_SYMBOL] * num_inserted
    return np.array([_UNKNOWN_SYMBOL] * padding + symbols + [_UNKNOWN_SYMBOL] * padding)


def _merge_overlapping_spans(spans: list[tuple[int, ...]]) -> Iterator[tuple[int, ...]]:
    """Merge overlapping spans for the same text and item. The input must be sorted."""
    current = None
    for text_idx, item_idx, start, end in spans:
        if current and current[:2] == (text_idx, item_idx) and start <= current[3]:
            current = text_idx, item_idx, current[2], max(end, current[3])
            continue
        if current:
            yield current
        current = text_idx, item_idx, start, end
    if current:
        yield current
