"""Remove blocks of lines that already appear in an earlier document.

A duplicate block must lie within a *run* of consecutive lines that all occur in earlier documents.
In each window of a run that is long enough to remove, the rarest line selects a candidate source
(``partner_id``): the first document containing that line. The run is then aligned with each source
using patience diff. This avoids the need for a line frequency cap, and the number of pairs grows
linearly rather than quadratically with the number of documents that share a passage.

Alignment misses reordered blocks and blocks whose lines each first appeared in some other document.
The unmatched parts of each run are therefore looked up in a second pass, by the combined hash of
their lines, so that no duplicate block remains.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate, with_column_no_pushdown
from tillflow.llm.batches import lengths_to_offsets
from tillflow.llm.patience import align
from tillflow.llm.workspace import Workspace
from tillflow.operators.skew import repartition_small_input

_HASH_BYTES = 16
_PAIRS_PER_BATCH = 1000

# Documents are keyed by id and a text hash, which distinguishes texts that share an id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_PAIR_SCHEMA = (
    "doc_id long, version long, partner_id long, partner_version long, first long, end long,"
    " hashes binary, lines array<long>, chars array<long>"
)
_BLOCK_SCHEMA = (
    "doc_id long, version long, first_line long, last_line long, copied_from long"
)
_PASSAGE_SCHEMA = (
    "doc_id long, version long, first_line long, last_line long, digest binary"
)


def remove_duplicate_blocks(
    documents: DataFrame,
    *,
    min_block_chars: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove blocks of consecutive lines that also appear in a document with a lower id.

    Returns ``doc_id``, the remaining ``text``, ``lines_removed`` and the removed ``blocks`` for
    each input row. Reported blocks may overlap.

    Lines are split on LF, numbered from 0 and trimmed before comparison. Every duplicate block with
    at least ``min_block_chars`` characters is removed. Blank lines are ignored when matching, and
    removed if they fall inside a block. Alignment uses the original texts, so the first occurrence
    is always kept.

    Null, empty and blank texts and rows with a null id are left unchanged. Texts are processed in
    full regardless of length. Rows that share an id are not deduplicated against each other, so
    duplicate rows produce duplicate results. Other columns are ignored, and empty input produces
    empty output.
    """
    if min_block_chars < 1:
        raise ValueError("a block needs at least one character")
    texts = repartition_small_input(
        documents.select(
            F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)
        )
    ).toDF("doc_id", "text")
    texts = texts.withColumn("version", F.xxhash64("text"))
    with Workspace(documents.sparkSession, "line-dedup") as workspace:
        fingerprints = workspace.store(
            _fingerprint_lines(texts), "outlines"
        ).withColumn("count", F.size("lines"))
        lines = fingerprints.selectExpr(
            *_DOCUMENT_KEYS, "count", "posexplode(lines) AS (place, line)"
        )
        lines = lines.select(*_DOCUMENT_KEYS, "count", "place", "line.*")
        origins = aggregate(
            lines,
            ["hash"],
            "count(*) AS uses",
            "min(struct(doc_id, version, place, count)) AS origin",
            "max(doc_id) AS last_id",
        )
        origins = workspace.store(
            origins.filter("origin.doc_id < last_id").drop("last_id"), "origins"
        )
        duplicate_lines = aggregate(
            lines.join(origins, "hash").filter("origin.doc_id < doc_id"),
            _DOCUMENT_KEYS,
            "sort_array(collect_set(struct(place, number, chars, hash, uses, origin))) AS seen",
        )
        duplicate_chars = F.expr("aggregate(seen, 0L, (sum, line) -> sum + line.chars)")
        duplicate_lines = workspace.store(
            duplicate_lines.filter(duplicate_chars >= min_block_chars), "seen"
        )
        pairs = _with_partner_lines(
            _find_candidate_pairs(duplicate_lines, min_block_chars), fingerprints
        )
        blocks = workspace.store(
            _find_aligned_blocks(pairs, min_block_chars), "blocks", keep=True
        )
        unmatched = workspace.store(
            _passages(_with_removed_lines(duplicate_lines, blocks), min_block_chars),
            "doubtful",
        )
        if not unmatched.isEmpty():
            missed_blocks = _find_passages_in_earlier_docs(
                unmatched, fingerprints, min_block_chars, workspace
            )
            blocks = blocks.union(
                workspace.store(missed_blocks, "overlooked", keep=True)
            )
    return _remove_blocks(texts, blocks)


def _fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Compute the line number, length and hash of each non-blank line."""
    fingerprints = (
        r"transform(transform(split(text, '\n'), line -> btrim(line, ' \t\r\u000B\u000C')),"
        " (line, number) -> struct(number AS number, length(line) AS chars,"
        f" substring(unhex(sha2(line, 256)), 1, {_HASH_BYTES}) AS hash))"
    )
    lines = f"filter({fingerprints}, line -> line.chars > 0) AS lines"
    return texts.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        *_DOCUMENT_KEYS, lines
    )


def _find_candidate_pairs(
    duplicate_lines: DataFrame, min_block_chars: int
) -> DataFrame:
    """Pair spans of duplicate lines with the source documents and line ranges to align against."""

    def iter_pairs(document: dict) -> Iterator[dict]:
        indexed_lines = enumerate(document.pop("seen"))
        for _, group in groupby(
            indexed_lines, lambda entry: entry[1]["place"] - entry[0]
        ):
            run = [line for _, line in group]
            for source, span, positions in _iter_candidate_spans(run, min_block_chars):
                yield document | {
                    "partner_id": source[0],
                    "partner_version": source[1],
                    "first": max(0, min(positions) - len(span)),
                    "end": max(positions) + len(span),
                    "hashes": b"".join(line["hash"] for line in span),
                    "lines": [line["number"] for line in span],
                    "chars": [line["chars"] for line in span],
                }

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            pair for document in _rows(batches) for pair in iter_pairs(document)
        )

    return duplicate_lines.mapInArrow(generate_pairs, _PAIR_SCHEMA)


def _iter_candidate_spans(
    run: list[dict], min_chars: int
) -> Iterator[tuple[tuple, list[dict], list[int]]]:
    """Yield (source document key, span of the run, anchor line positions in the source).

    Anchors are the rare lines that selected the source. A span extends no further from its anchors
    than the source does, so a long run that quotes many short documents is not paired in full with
    each of them.
    """
    spans_by_source = defaultdict(list)
    for idx in set(_iter_rarest_lines(run, min_chars)):
        doc_id, version, pos, count = run[idx]["origin"].values()
        spans_by_source[doc_id, version].append(
            (max(0, idx - pos), idx - pos + count, [pos])
        )
    for source, spans in spans_by_source.items():
        (start, end, positions), *remaining = sorted(spans)
        for next_start, next_end, next_positions in remaining:
            if next_start >= end:
                yield source, run[start:end], positions
                start, positions = next_start, []
            end = max(end, next_end)
            positions += next_positions
        yield source, run[start:end], positions


def _iter_rarest_lines(run: list[dict], min_chars: int) -> Iterator[int]:
    """Yield the index of the rarest line in each minimal window of ``min_chars`` characters."""
    min_queue: deque[int] = deque()
    left = window_chars = 0
    for right, line in enumerate(run):
        while min_queue and run[min_queue[-1]]["uses"] >= line["uses"]:
            min_queue.pop()
        min_queue.append(right)
        window_chars += line["chars"]
        while window_chars >= min_chars and min_queue:
            yield min_queue[0]
            window_chars -= run[left]["chars"]
            left += 1
            if min_queue[0] < left:
                min_queue.popleft()


def _with_partner_lines(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    sources = fingerprints.selectExpr(
        "doc_id AS partner_id", "version AS partner_version", "lines.hash AS theirs"
    )
    joined = pairs.join(sources.distinct(), ["partner_id", "partner_version"])
    return joined.withColumn("theirs", F.expr("slice(theirs, first + 1, end - first)"))


def _find_aligned_blocks(pairs: DataFrame, min_block_chars: int) -> DataFrame:
    def iter_blocks(pair: dict) -> Iterator[dict]:
        hashes = pair["hashes"]
        lines = pair["lines"]
        chars = pair["chars"]
        line_hashes = [
            hashes[i : i + _HASH_BYTES] for i in range(0, len(hashes), _HASH_BYTES)
        ]
        alignment = enumerate(align(line_hashes, pair["theirs"]))
        matches = (
            (doc_pos - idx, source_pos - idx, doc_pos)
            for idx, (doc_pos, source_pos) in alignment
        )
        for _, block in groupby(matches, lambda match: match[:2]):
            positions = [pos for *_, pos in block]
            if sum(chars[pos] for pos in positions) >= min_block_chars:
                yield {
                    "doc_id": pair["doc_id"],
                    "version": pair["version"],
                    "first_line": lines[positions[0]],
                    "last_line": lines[positions[-1]],
                    "copied_from": pair["partner_id"],
                }

    def generate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            block for pair in _rows(batches) for block in iter_blocks(pair)
        )

    return pairs.mapInArrow(generate_blocks, _BLOCK_SCHEMA)


def _with_removed_lines(duplicate_lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each document's duplicate ``lines`` and removed line numbers (``gone``)."""
    removed = "flatten(collect_list(sequence(first_line, last_line))) AS gone"
    joined = duplicate_lines.join(
        aggregate(blocks, _DOCUMENT_KEYS, removed).hint("merge"), _DOCUMENT_KEYS, "left"
    )
    return joined.selectExpr(
        *_DOCUMENT_KEYS, "seen AS lines", "nvl(gone, array()) AS gone"
    )


def _find_passages_in_earlier_docs(
    candidates: DataFrame, fingerprints: DataFrame, min_chars: int, workspace: Workspace
) -> DataFrame:
    """Return a block for each candidate passage that also occurs in a document with a lower id."""
    corpus = fingerprints.selectExpr(
        *_DOCUMENT_KEYS,
        "transform(lines, (line, place) ->"
        " struct(place AS place, line.number, line.chars, line.hash)) AS lines",
        "CAST(array() AS array<long>) AS gone",
    )
    digests = workspace.store(candidates.select("digest").distinct(), "digests")
    matches = _passages(corpus, min_chars).join(digests, "digest", "left_semi")
    origins = workspace.store(
        aggregate(matches, ["digest"], "min(doc_id) AS copied_from"), "firsts"
    )
    duplicates = candidates.join(origins, "digest").filter("copied_from < doc_id")
    return duplicates.select(*_DOCUMENT_KEYS, "first_line", "last_line", "copied_from")


def _passages(documents: DataFrame, min_chars: int) -> DataFrame:
    """Hash the shortest passages of at least ``min_chars`` that start or end at each line.

    Fully removed passages are skipped. The passages inside a block cover it completely, and are
    identical in every document that contains the block.
    """

    def pack_positions(lists: pa.Array, values: pa.Array) -> np.ndarray:
        return (
            lists.value_parent_indices().to_numpy().astype(np.int64) << 32
            | values.to_numpy()
        )

    def generate_passages(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch["lines"].flatten()
            positions = pack_positions(batch["lines"], lines.field("place"))
            line_numbers = pack_positions(batch["lines"], lines.field("number"))
            removed = np.unique(pack_positions(batch["gone"], batch["gone"].flatten()))
            start, end = _find_minimal_spans(lines.field("chars").to_numpy(), min_chars)
            low = line_numbers[start]
            high = line_numbers[end - 1] + 1
            has_kept_lines = (
                np.searchsorted(removed, high) - np.searchsorted(removed, low)
                < high - low
            )
            mask = has_kept_lines & (
                positions[end - 1] - positions[start] == end - 1 - start
            )
            start, end = start[mask], end[mask]
            hashes = b"".join(lines.field("hash").to_numpy(zero_copy_only=False))
            spans = map(
                slice, (start * _HASH_BYTES).tolist(), (end * _HASH_BYTES).tolist()
            )
            digests = [xxhash.xxh3_128_digest(hashes[span]) for span in spans]
            row_idx, first_line = np.divmod(line_numbers[start], 1 << 32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "version": batch["version"].take(row_idx),
                    "first_line": first_line,
                    "last_line": line_numbers[end - 1] % (1 << 32),
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    return documents.mapInArrow(generate_passages, _PASSAGE_SCHEMA)


def _find_minimal_spans(
    lengths: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return [start, end) of the shortest spans of ``min_chars`` that start or end at each line.

    Adjacent line pairs that are long enough are also included, to cover blank lines between them.
    """
    offsets = lengths_to_offsets(lengths)
    boundaries = np.arange(len(lengths) + 1)
    latest_starts = np.searchsorted(offsets, offsets - min_chars, side="right") - 1
    earliest_ends = np.searchsorted(offsets, offsets + min_chars)
    pair_starts = np.flatnonzero(lengths[:-1] + lengths[1:] >= min_chars)
    start = np.concatenate([boundaries, latest_starts, pair_starts])
    end = np.concatenate([earliest_ends, boundaries, pair_starts + 2])
    in_bounds = (start >= 0) & (end <= len(lengths))
    return np.divmod(np.unique(start[in_bounds] << 32 | end[in_bounds]), 1 << 32)


def _remove_blocks(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    edits = aggregate(
        blocks,
        _DOCUMENT_KEYS,
        "sort_array(collect_set(struct(first_line, last_line, copied_from))) AS blocks",
    )
    # Force a sort-merge join: the edits grow with the corpus, so they should not be broadcast.
    joined = texts.join(edits.hint("merge"), _DOCUMENT_KEYS, "left")
    removed = "flatten(transform(blocks, block -> sequence(block.first_line, block.last_line)))"
    parts = F.expr(
        rf"if(blocks IS NULL, NULL, struct(split(text, '\n') AS lines, {removed} AS gone))"
    )
    remaining = "array_except(sequence(0L, size(parts.lines) - 1), parts.gone)"
    return with_column_no_pushdown(joined, "parts", parts).selectExpr(
        "doc_id",
        rf"nvl(array_join(transform({remaining}, line -> parts.lines[int(line)]), '\n'), text) AS text",
        "bigint(nvl(array_size(array_distinct(parts.gone)), 0)) AS lines_removed",
        "nvl(blocks, array()) AS blocks",
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield row.as_py()


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(
        enumerate(rows), lambda entry: entry[0] // _PAIRS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist([row for _, row in group])
