"""Exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

Shingles are hash-partitioned into segments, and two similar sets differ in fewer than ``needed``
shingles. Probing the index with a full segment rules out one difference, and also probing its
one-deletion neighbours rules out a second. Any ``needed`` probes find all of a text's matches, so
the cheapest are used (Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins", 2015).

1. Prune texts with at least ``needed`` private (unshared) segments, since they cannot have a match.
   This eliminates most texts.
2. Build an inverted index of the remaining texts' segments and deletion neighbours, and select
   probes by posting list length.
3. Merge the probed posting lists into candidate groups (``family``), each identified by its most
   representative member. Texts are shuffled per group rather than per pair, then verified by
   comparing their words.
4. Split groups that are too large for one task into random blocks, which connects a large cluster
   of near duplicates in linear time. Only texts outside the group's largest component are then
   compared against every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate, with_sql_columns
from tillflow.llm.batches import (
    chunks,
    concat_ranges,
    sanitize_utf8,
    lengths_to_offsets,
)
from tillflow.llm.components import connected_components
from tillflow.llm.shingles import BAND_MASK, JaccardSimilarity
from tillflow.llm.workspace import Workspace, can_broadcast
from tillflow.operators.skew import repartition_small_input

_SKETCH_SCHEMA = (
    "doc_id long, digest binary, is_own_band boolean, size long, needed long, band long,"
    " segments long, signatures array<long>"
)
_POSTING_SCHEMA = (
    "doc_id long, rank long, spare long, segment long, is_cut boolean, signature long"
)
_PAIR_SCHEMA = "doc_id long, other_id long, jaccard double"
_HAS_ID_AND_SHINGLES = "doc_id IS NOT NULL AND size > 0"
_TILE_KEYS = ["family", "across", "down"]

# Approximate shingles per block of a candidate group, up to about ``block_texts`` texts.
_BLOCK_SHINGLES = 400_000

# Keep chunks small, since signatures use many times more memory than the source text.
_CHUNK_BYTES = 512 << 10

# Count signatures one shard at a time; shuffling them all at once would exceed the input size.
_SIGNATURE_SHARDS = 4


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct texts, each keyed by its lowest id, and their exact duplicates."""

    links: DataFrame
    copies: DataFrame


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_texts: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of the Jaccard similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in the component) for
    each input row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; null, empty and blank texts have none and never
    match. Texts are compared in full regardless of length, and ``threshold`` is inclusive. Rows
    that share an id form one node, and rows with a null id get a null component. Other columns are
    ignored, and empty input produces empty output. ``block_texts`` controls task size and does not
    affect the result.
    """
    texts = _texts(documents, id_column, text_column)
    with Workspace(documents.sparkSession, "similarity") as workspace:
        join = _SimilarityJoin(texts, shingle_words, threshold, block_texts, workspace)
        members = join.families()
        edges = join.spanning_links(_assign_random_tiles(join.with_texts(members)))
        components = connected_components(edges.union(join.copies()), workspace)
        if (
            unresolved := _find_unresolved_members(members, components, workspace)
        ) is not None:
            edges = join.spanning_links(
                _assign_cross_tiles(join.with_texts(unresolved))
            )
            components = connected_components(edges.union(components), workspace)
        clusters = join.sketches.filter("is_own_band").join(
            components, "doc_id", "left"
        )
        clusters = clusters.selectExpr(
            "doc_id", "size AS n_shingles", "nvl(component_id, doc_id) AS component_id"
        )
        return workspace.store(clusters, "classes", keep=True)


def drop_near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the original rows whose id is null or the lowest in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(documents, id_column=id_column, **options)
    drop_ids = clusters.filter("component_id < doc_id").select(
        F.col("doc_id").alias(id_column)
    )
    deduped = documents.join(
        F.broadcast(drop_ids) if can_broadcast(drop_ids) else drop_ids,
        id_column,
        "anti",
    )
    return deduped.to(documents.schema)


def find_similar_pairs(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_texts: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarPairs:
    """Return every edge of the similarity graph with its Jaccard index, for inspection.

    The number of pairs is quadratic in cluster size, so prefer ``cluster_near_duplicates``.
    """
    texts = _texts(documents, id_column, text_column)
    with Workspace(documents.sparkSession, "similarity") as workspace:
        join = _SimilarityJoin(texts, shingle_words, threshold, block_texts, workspace)
        members = with_sql_columns(
            join.families(), {"asks": "asks AND blocks > 1", "asking_blocks": "blocks"}
        )
        edges = join.all_links(_assign_cross_tiles(join.with_texts(members))).distinct()
        return SimilarPairs(
            workspace.store(edges, "links", keep=True),
            workspace.store(join.copies(), "copies", keep=True),
        )


class _SimilarityJoin:
    """Materialized stages of a similarity join, from sketching to candidate selection."""

    def __init__(
        self,
        texts: DataFrame,
        shingle_words: int,
        threshold: float,
        block_texts: int,
        workspace: Workspace,
    ):
        self._similarity = JaccardSimilarity(
            shingle_words, Fraction(threshold).limit_denominator()
        )
        self._least_weight = _BLOCK_SHINGLES // block_texts
        self._work = workspace
        with Workspace(texts.sparkSession, "signatures") as temp_workspace:
            sketches = temp_workspace.store(
                _build_sketches(texts, self._similarity), "signatures"
            )
            self.sketches = workspace.store(sketches.drop("signatures"), "sketches")
            shard_counts = [
                workspace.store(
                    _count_private_segments(
                        sketches.filter(_HAS_ID_AND_SHINGLES), shard
                    ),
                    "private",
                )
                for shard in range(_SIGNATURE_SHARDS)
            ]
        self._named = self.sketches.filter(_HAS_ID_AND_SHINGLES)
        originals = aggregate(
            self._named,
            ["digest", "is_own_band", "band", "size", "needed", "segments"],
            "min(doc_id) AS doc_id",
            "count(*) AS copies",
        )
        self._originals = workspace.store(originals, "originals")
        candidates = _suspects(reduce(DataFrame.union, shard_counts), self._originals)
        self._suspects = workspace.store(candidates, "suspects")
        lookup = (
            F.broadcast(self._suspects)
            if can_broadcast(self._suspects)
            else self._suspects
        )
        self._texts = workspace.store(texts.join(lookup, "doc_id").distinct(), "texts")

    def copies(self) -> DataFrame:
        """Map the id of each exact duplicate to the lowest id with the same text."""
        originals = self._originals.filter("is_own_band AND copies > 1")
        digests = self._named.filter("is_own_band").select("doc_id", "digest")
        duplicates = digests.join(
            originals.selectExpr("digest", "doc_id AS original_id"), "digest"
        )
        return duplicates.filter("original_id < doc_id").select("doc_id", "original_id")

    def families(self) -> DataFrame:
        """Return one row per candidate group and member.

        ``asks`` marks the probing members, and ``blocks`` is the group's block count. For any
        similar pair, each text probes at least one group that contains the other.
        """
        workspace = self._work
        postings = _build_postings(self._texts, self._similarity)
        list_stats = aggregate(
            postings,
            ["signature"],
            "count_if(NOT is_cut) AS wholes",
            "count_if(is_cut) AS cuts",
            "min(rank) AS family",
        )
        list_stats = workspace.store(
            list_stats.filter("wholes > 0 AND wholes + cuts > 1"), "lists"
        )
        matches = workspace.store(postings.join(list_stats, "signature"), "matches")
        probes = workspace.store(_select_cheapest_probes(matches), "lookups")
        probe_keys = workspace.store(
            probes.select("signature", "is_cut").distinct(), "opened"
        )
        probed_postings = matches.join(probe_keys, ["signature", "is_cut"], "left_semi")
        members = probes.selectExpr("family", "doc_id", "true AS asks").union(
            probed_postings.selectExpr("family", "doc_id", "false")
        )
        weights = self._suspects.select(
            "doc_id", F.greatest("size", F.lit(self._least_weight)).alias("weight")
        )
        members = aggregate(members, ["family", "doc_id"], "any(asks) AS asks").join(
            weights, "doc_id"
        )
        members = workspace.store(members, "seats")
        sizes = aggregate(
            members, ["family"], f"ceil(sum(weight) / {_BLOCK_SHINGLES}) AS blocks"
        )
        return members.join(workspace.store(sizes, "families"), "family")

    def with_texts(self, members: DataFrame) -> DataFrame:
        return members.join(self._texts.select("doc_id", "rank", "text"), "doc_id")

    def spanning_links(self, tiles: DataFrame) -> DataFrame:
        """Return edges from each text to the first text of its component within each tile."""
        similarity = self._similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            is_similar, _ = similarity.compare(tile["text"].combine_chunks())
            root_ids = ids[_local_connected_components(is_similar)]
            return pa.table({"doc_id": ids, "other_id": root_ids}).filter(
                ids != root_ids
            )

        return tiles.groupBy(*_TILE_KEYS).applyInArrow(
            verify_tile, "doc_id long, other_id long"
        )

    def all_links(self, tiles: DataFrame) -> DataFrame:
        similarity = self._similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            is_similar, scores = similarity.compare(tile["text"].combine_chunks())
            left, right = np.nonzero(is_similar & (ids[:, None] < ids))
            return pa.table(
                {
                    "doc_id": ids[left],
                    "other_id": ids[right],
                    "jaccard": scores[left, right],
                }
            )

        return tiles.groupBy(*_TILE_KEYS).applyInArrow(verify_tile, _PAIR_SCHEMA)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id = F.col(id_column).cast("long").alias("doc_id")
    return repartition_small_input(
        documents.select(doc_id, sanitize_utf8(text_column).alias("text"))
    )


def _build_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return one row per text and band, with its segment signatures."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in chunks(batch["text"], _CHUNK_BYTES):
                for segments in similarity.segments(chunk):
                    offsets = lengths_to_offsets(segments.counts)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows].take(segments.rows),
                            "digest": batch["digest"][rows].take(segments.rows),
                            "is_own_band": np.full(
                                len(segments.rows), segments.is_own_band
                            ),
                            "size": segments.sizes,
                            "needed": segments.needed,
                            "band": np.append(segments.bands.view(np.int64), 0)[
                                offsets[:-1]
                            ],
                            "segments": segments.counts,
                            "signatures": pa.ListArray.from_arrays(
                                offsets, segments.signatures()
                            ),
                        }
                    )

    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )


def _count_private_segments(sketches: DataFrame, shard: int) -> DataFrame:
    """Count one shard's signatures by their lowest id, band and occurrence count (``copies``)."""
    signatures = sketches.select("doc_id", F.explode("signatures").alias("signature"))
    signatures = signatures.filter(
        f"pmod(xxhash64(signature), {_SIGNATURE_SHARDS}) = {shard}"
    )
    signatures = aggregate(
        signatures, ["signature"], "min(doc_id) AS doc_id", "count(*) AS copies"
    )
    band = F.expr(f"signature & {BAND_MASK} AS band")
    return aggregate(signatures, ["doc_id", band, "copies"], "count(*) AS private")


def _suspects(shard_counts: DataFrame, originals: DataFrame) -> DataFrame:
    """Return candidate texts, with a bitmask of the ``bands`` in which they may have a match.

    Exact duplicates count as one text. Texts with a smaller fraction of private segments get a
    lower ``rank``.
    """
    totals = aggregate(
        shard_counts, ["doc_id", "band", "copies"], "sum(private) AS private"
    )
    joined = originals.join(totals, ["doc_id", "band", "copies"], "left").fillna(
        0, "private"
    )
    # Counts are ambiguous when different texts share an id, so they cannot be used for pruning.
    candidate_bands = "bit_or(if(private < needed, shiftleft(1L, band), 0L))"
    return aggregate(
        joined,
        ["doc_id"],
        "max(size) AS size",
        f"if(count_if(is_own_band) > 1, -1L, {candidate_bands}) AS bands",
        "shiftleft(4096 * sum(private) div sum(segments), 48)"
        " + shiftrightunsigned(xxhash64(doc_id), 16) AS rank",
    ).filter("bands != 0")


def _build_postings(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build one posting per segment, plus one per shingle for the segment without that shingle.

    Each segment allows two probes; ``spare`` is the total number of probes the text can skip.
    """

    def generate_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in chunks(batch["text"], _CHUNK_BYTES):
                for segments in similarity.segments(
                    chunk, only=batch["bands"][rows].to_numpy()
                ):
                    segment_idx = np.concatenate(
                        [np.arange(len(segments.sums)), segments.homes]
                    )
                    text_idx = np.repeat(
                        np.arange(len(segments.rows)), segments.counts
                    )[segment_idx]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows].take(
                                segments.rows[text_idx]
                            ),
                            "rank": batch["rank"][rows].take(segments.rows[text_idx]),
                            "spare": (2 * segments.counts - segments.needed)[text_idx],
                            "segment": concat_ranges(
                                np.zeros_like(segments.counts), segments.counts
                            )[segment_idx],
                            "is_cut": np.arange(len(segment_idx)) >= len(segments.sums),
                            "signature": np.append(
                                segments.signatures(), segments.deletion_signatures()
                            ),
                        }
                    )

    return texts.mapInArrow(generate_postings, _POSTING_SCHEMA)


def _select_cheapest_probes(matches: DataFrame) -> DataFrame:
    """Select the posting lists each text probes, skipping its ``spare`` most expensive probes.

    A probe's cost is the number of other texts in its posting lists. A segment's second probe
    depends on its first, so when the second is cheaper, both are assigned their mean cost. Probes
    with no matches have zero cost.
    """
    candidate_probes = matches.selectExpr(
        "doc_id",
        f"signature & {BAND_MASK} AS band",
        "spare",
        "segment",
        "signature",
        "family",
        "stack(2, 1, false, if(is_cut, 0L, wholes - 1), 2, NOT is_cut, if(is_cut, wholes, cuts))"
        " AS (step, wants_cut, cost)",
    )
    segments = aggregate(
        candidate_probes.filter("cost > 0").repartition("doc_id"),
        ["doc_id", "band", "spare", "segment"],
        "sum(if(step = 1, cost, 0)) AS first",
        "sum(if(step = 2, cost, 0)) AS second",
        "collect_list(struct(step, signature, wants_cut AS is_cut, family)) AS lists",
    )
    probes = segments.selectExpr(
        "*",
        "stack(2, 1, least(2 * first, first + second), 2, greatest(2 * second, first + second))"
        " AS (step, price)",
    )
    window = "PARTITION BY doc_id, band ORDER BY price DESC, segment, step DESC"
    selected = with_sql_columns(
        probes, {"place": f"row_number() OVER ({window})"}
    ).filter("place > spare")
    return selected.selectExpr(
        "doc_id", "inline(filter(lists, list -> list.step = step))"
    )


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each small group to one tile, and hash-partition large groups in two rounds.

    In the first round, the group's representative is replicated to every block.
    """
    rounds = members.withColumn(
        "across", F.expr("explode(sequence(0L, least(blocks - 1, 1L)))")
    )
    blocks = (
        "if(rank = family AND across = 0, sequence(0L, blocks - 1),"
        " array(pmod(xxhash64(across, doc_id), blocks)))"
    )
    return rounds.withColumn("down", F.explode(F.expr(blocks))).select(
        *_TILE_KEYS, "doc_id", "text"
    )


def _assign_cross_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of a group's probing members with each block of the full group."""
    member_tiles = (
        "transform(sequence(0L, asking_blocks - 1),"
        " block -> struct(block AS across, pmod(xxhash64(doc_id), blocks) AS down))"
    )
    probe_tiles = (
        "transform(sequence(0L, blocks - 1),"
        " block -> struct(pmod(xxhash64(doc_id), asking_blocks) AS across, block AS down))"
    )
    tiles = (
        f"inline(if(asks, array_union({member_tiles}, {probe_tiles}), {member_tiles}))"
    )
    return members.selectExpr("family", tiles, "doc_id", "text")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame | None:
    """Return members of large groups that may still have edges between components, or None.

    An edge can be found from either endpoint, so members of the largest component need not probe.
    """
    members = members.filter("blocks > 1").join(components, "doc_id", "left")
    members = members.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    sizes = aggregate(
        members,
        ["family", "component_id"],
        "count(*) AS seats",
        "sum(if(asks, weight, 0)) AS asking",
    )
    sizes = sizes.withColumn(
        "seats", F.expr("sum(seats) OVER (PARTITION BY component_id)")
    )
    groups = aggregate(
        sizes,
        ["family"],
        "max(struct(seats, component_id, asking)) AS main",
        "sum(asking) AS asking",
    ).selectExpr(
        "family",
        "main.component_id AS main_id",
        f"ceil((asking - main.asking) / {_BLOCK_SHINGLES}) AS asking_blocks",
    )
    groups = workspace.store(groups.filter("asking_blocks > 0"), "unsettled")
    if not groups.count():
        return None
    return members.join(groups, "family").withColumn(
        "asks", F.expr("asks AND component_id != main_id")
    )


def _local_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its component.

    Every node must have a self-loop.
    """
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
