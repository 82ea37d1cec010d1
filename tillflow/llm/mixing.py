"""Mix sources to target weights using a low-discrepancy schedule, in pure Spark SQL.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into fixed-size blocks. Slot ``i`` of the mix is assigned to the source whose share of the
unit interval contains the ``i``-th van der Corput point, and a source's ``r``-th slot holds its
``r``-th block. The first ``2^k`` points are exactly the multiples of ``2^-k``, so every source gets
one slot per block, and any contiguous range of the mix approximates the overall proportions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate, with_sql_columns
from tillflow.llm.workspace import Workspace
from tillflow.operators.running import RunningAggregate, add_running_aggregates
from tillflow.operators.skew import SLICE_COLUMN, plan_layout, repartition_small_input

# Maps a source's name and index to its weight. Sources are indexed in code point order, nulls last.
WeightFunction = Callable[[Column, Column], Column]

_MIN_GRID_CELLS = 4096


class MixPlan(NamedTuple):
    """The sampling plan for a mix of sources.

    ``pieces`` defines the mix when ordered by ``slot`` and ``position``: each row selects ``words``
    words of ``doc_id``, starting at ``first_word``. ``documents`` has one row per input row, with
    its ``size``, its source's ``source_size`` and ``target``, and its sampled word count, ``taken``.
    """

    pieces: DataFrame
    documents: DataFrame


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to ``default``."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to the sorted sources."""
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated to sources by weight.

    Each target is capped at ``max_epochs`` times the source's word count, and the excess is
    redistributed by weight. A source contributes exactly its rounded target, so its last document
    may be truncated. Words are delimited by ASCII whitespace.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Every row counts as a document, including duplicates and rows
    with a null id. The result is deterministic for the given rows and seed. Other columns are
    ignored, and empty input produces an empty mix.
    """
    sizes_df = repartition_small_input(
        documents.select(id_column, source_column, text_column)
    ).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        _fingerprint(id_column, source_column, text_column).alias("fingerprint"),
        word_count(F.col(text_column)).alias("size"),
    )
    with Workspace(documents.sparkSession, "mix") as workspace:
        sizes_df = workspace.store(sizes_df, "sizes")
        sources_df = _with_targets(
            _build_weighted_sources(sizes_df, weight_fn, workspace),
            total_share,
            max_epochs,
        )
        sources_df = workspace.store(
            _with_intervals(sources_df, block_words), "targets"
        )
        lookup_df = sources_df.withColumnRenamed("source", "name")
        docs_df = sizes_df.join(lookup_df, F.expr("source <=> name")).drop("name")
        docs_df = workspace.store(docs_df, "documents", keep=True)
        pieces_df = _pack_blocks(docs_df, block_words, seed).join(
            _build_schedule(sources_df), ["source_no", "block"]
        )
        pieces_df = workspace.store(pieces_df, "pieces", keep=True)

    sampled_words_df = aggregate(pieces_df, ["row"], "sum(words) AS taken")
    report_df = docs_df.join(sampled_words_df, "row", "left").withColumn(
        "taken", F.expr("nvl(taken, 0)")
    )
    return MixPlan(
        pieces_df.select(
            "slot", "position", "source", "doc_id", "epoch", "first_word", "words"
        ),
        report_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "fingerprint"
        ),
    )


def resample_documents(
    documents: DataFrame,
    mix: MixPlan,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the original input rows of ``mix``, each repeated as many times as it was sampled.

    Partially sampled documents are rounded to a whole number of copies, and copies are divided
    evenly among duplicate rows.
    """
    copies_df = aggregate(
        mix.documents.filter("size > 0"),
        ["doc_id", "fingerprint"],
        "int(round(avg(taken / size))) AS copies",
    )
    copies_df = copies_df.filter("copies > 0").toDF("of_id", "of_fingerprint", "copies")
    keyed_df = documents.select(
        F.struct("*").alias("document"),
        F.col(id_column).alias("doc_id"),
        _fingerprint(id_column, source_column, text_column).alias("fingerprint"),
    )
    sampled_df = keyed_df.join(
        copies_df, F.expr("doc_id <=> of_id AND fingerprint = of_fingerprint")
    )
    return sampled_df.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by space, tab, LF, VT, FF or CR. Null counts as 0."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def _fingerprint(*columns: str) -> Column:
    return F.xxhash64(*columns, *[F.isnull(name) for name in columns])


def _build_weighted_sources(
    sizes_df: DataFrame, weight_fn: WeightFunction, workspace: Workspace
) -> DataFrame:
    totals_df = aggregate(
        sizes_df, ["source"], "sum(size) AS source_size", "count(*) AS source_rows"
    )
    totals_df = with_sql_columns(
        totals_df, {"unnamed": "source IS NULL", "name": "nvl(source, '')"}
    )
    indexed_df = _with_source_prefix_sums(
        workspace.store(totals_df, "sources"), ["unnamed", "name"], source_no="1L"
    )
    weight = weight_fn(F.col("source"), F.col("source_no")).cast("double")
    validated_weight = F.when(
        (weight >= 0) & (weight < float("inf")), weight
    ).otherwise(F.raise_error("a source's weight must be a finite number, 0 or more"))
    return workspace.store(
        indexed_df.drop("unnamed", "name").withColumn("weight", validated_weight),
        "weights",
    )


def _with_targets(
    sources_df: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's target word count using weighted water-filling with per-source caps.

    Sources saturate in order of cap / weight. For each source, assuming that all preceding sources
    are saturated gives a lower bound on the words per unit of weight. The largest bound is exact.
    """
    cap = f"double({max_epochs} * source_size)"
    total_words, total_weight = sources_df.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(weight), 0)"
    ).first()
    active_df = sources_df.filter("weight > 0").withColumn(
        "full_at", F.expr(f"{cap} / weight")
    )
    active_df = _with_source_prefix_sums(
        active_df, ["full_at", "source_no"], full_words=cap, full_weight="weight"
    )
    remaining_weight = F.greatest(total_weight - F.col("full_weight"), "weight")
    (level,) = active_df.agg(
        F.max((total_words * total_share - F.col("full_words")) / remaining_weight)
    ).first()
    return sources_df.withColumn(
        "target", F.least(F.expr(cap), F.col("weight") * (level or 0.0))
    )


def _with_intervals(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Assign consecutive grid intervals to the sources, with one grid point per block."""
    sources_df = sources_df.withColumn("quota", F.round("target").cast("long"))
    sources_df = sources_df.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    return _with_source_prefix_sums(sources_df, ["source_no"], first_point="blocks")


def _build_schedule(sources_df: DataFrame) -> DataFrame:
    """Assign each slot a source and a ``block``, which is its rank among that source's slots.

    Slots whose points fall beyond the last interval are dropped. The range join between points and
    intervals runs as an equi-join on coarse grid cells, with at least as many cells as sources.
    """
    num_points, num_sources = sources_df.selectExpr(
        "nvl(sum(blocks), 0)", "count(*)"
    ).first()
    bits = max(1, (num_points - 1).bit_length())
    cell_size = max(1, num_points // max(num_sources, _MIN_GRID_CELLS))
    slots_df = sources_df.sparkSession.range(1 << bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10)) AS point",
    )
    intervals_df = sources_df.filter("blocks > 0").selectExpr(
        "source_no",
        "first_point",
        "first_point + blocks AS end_point",
        f"explode(sequence(first_point div {cell_size}, (first_point + blocks - 1) div {cell_size})) AS cell",
    )
    join_condition = F.expr(
        f"point div {cell_size} = cell AND first_point <= point AND point < end_point"
    )
    assigned_df = slots_df.join(intervals_df, join_condition).selectExpr(
        "slot", "source_no", f"shiftright(slot, {bits // 2}) AS lane"
    )
    ranked_df = _with_prefix_sum(
        assigned_df, ["source_no"], ["slot"], F.lit(1), "block"
    )
    return ranked_df.select("slot", "source_no", "block")


def _pack_blocks(docs_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans in each source's blocks, reshuffling documents every epoch."""
    epochs_df = docs_df.filter("size > 0 AND quota > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
    )
    hashed_df = epochs_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "fingerprint")
    )
    hashed_df = hashed_df.withColumn(
        "lane", F.expr("floor(draw / pow(2, 64) * sqrt(source_rows))")
    )
    offsets_df = _with_prefix_sum(
        hashed_df, ["source_no", "epoch"], ["draw", "row"], F.col("size"), "start"
    )
    offsets_df = offsets_df.withColumn("start", F.expr("epoch * source_size + start"))
    spans_df = offsets_df.filter("start < quota").withColumn(
        "stop", F.expr("least(start + size, quota)")
    )
    blocks = F.expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    piece_start = f"greatest(start, block * {block_words})"
    return spans_df.withColumn("block", F.explode(blocks)).selectExpr(
        "source_no",
        "block",
        "row",
        "source",
        "doc_id",
        "epoch",
        f"{piece_start} % {block_words} AS position",
        f"{piece_start} - start AS first_word",
        f"least(stop, (block + 1) * {block_words}) - {piece_start} AS words",
    )


def _with_prefix_sum(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per key, using the ``lane`` column as a bucket.

    ``lane`` must be non-decreasing in ``order_by`` order. Each window partition holds only one
    bucket's rows or one key's bucket totals, roughly the square root of the key's row count.
    """
    bucket_keys = [*keys, "lane"]
    totals_df = df.groupBy(*bucket_keys).agg(F.sum(value).alias("lane_total"))
    bucket_cumsum = F.sum("lane_total").over(Window.partitionBy(*keys).orderBy("lane"))
    offsets_df = totals_df.select(
        *bucket_keys, (bucket_cumsum - F.col("lane_total")).alias("lane_start")
    )
    row_cumsum = F.sum(value).over(Window.partitionBy(*bucket_keys).orderBy(*order_by))
    return df.join(offsets_df, bucket_keys).withColumn(
        output_column, F.col("lane_start") + row_cumsum - value
    )


def _with_source_prefix_sums(
    sources_df: DataFrame, order_by: list[str], **exprs: str
) -> DataFrame:
    """Add exclusive prefix sums across sources, partitioning very large inputs into slices."""
    aggregates = {
        name: RunningAggregate("sum", expr, before=True) for name, expr in exprs.items()
    }
    summed_df = add_running_aggregates(
        sources_df, aggregates, plan_layout(sources_df, [], order_by)
    )
    return summed_df.drop(SLICE_COLUMN).fillna(0, list(exprs))
