"""Store a tokenized corpus in ORC files, sorted by ascending document id.

``tokens`` has one row per document. ORC stores the ids as run-length encoded integers, in stripes
that can be read in parallel, and its row indexes and Bloom filters enable data skipping for lookups
by document id. ``shards`` has one row per file, with its offset in the corpus, and is written last.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import aggregate
from tillflow.llm.batches import (
    chunks,
    cache_per_worker,
    sanitize_utf8,
    lengths_to_offsets,
    utf8_bytes,
)
from tillflow.llm.tokenizing import (
    StringCache,
    build_tokenizer,
    split_before_spaces,
    read_tokenizer,
)
from tillflow.llm.workspace import can_broadcast, frugal

_TOKEN_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long"

_PIECES_PER_CALL = 128


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``end_id``, and write a token store to the new directory ``path``.

    Null or empty text produces only ``end_id``, and long text is not truncated. Duplicate rows are
    preserved. Rows with the same id are adjacent and ordered by text hash, and null ids sort first.
    Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(spark, lambda: TokenEncoder(tokenizer_json, end_id))

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice, texts in chunks(batch["text"]):
                token_ids = get_encoder()(texts)
                offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": batch["shard"][row_slice],
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids,
                    }
                )

    tokens = (
        documents.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.xxhash64(text_column).alias("tie"),
            F.col(text_column).alias("text"),
        )
        .orderBy("doc_id", "tie")
        .select(
            "doc_id",
            F.spark_partition_id().alias("shard"),
            sanitize_utf8("text").alias("text"),
        )
        .mapInArrow(encode_shard, _TOKEN_SCHEMA)
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.rows.between.memory.checks": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    with frugal(spark):
        tokens.write.options(**orc_options).orc(f"{path}/tokens", compression="zstd")
    _compute_shard_offsets(
        spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
    ).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``token_ids`` per document.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The shard table is broadcast if small.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
    shards = F.broadcast(shards) if can_broadcast(shards) else shards
    tokens = (
        spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens").join(shards, "shard")
    )
    return tokens.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "token_ids"
    )


class TokenEncoder:
    """Encodes batches of text, caching token ids so repeated pieces are not tokenized again."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = build_tokenizer(tokenizer_json)
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))
        self._end_id = end_id
        self._memo = StringCache(
            self._encode_apart if self._token_bytes is None else self._encode_joined
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces = split_before_spaces(texts)
        encoded = pieces.expand(self._memo(pieces.spellings))
        offsets = encoded.offsets.to_numpy()
        ids_with_eos = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids_with_eos)

    def _encode_apart(self, pieces: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_joined(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in pre-tokenized groups, then split the ids per piece by byte offset."""
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        group_size = _PIECES_PER_CALL
        encodings = self._tokenizer.encode_batch_fast(
            [
                strings[start : start + group_size]
                for start in range(0, len(strings), group_size)
            ],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        _, piece_offsets = utf8_bytes(pieces)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, piece_offsets), ids
        )


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None if the tokenizer may alter input bytes."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or any(
            map(
                model.get,
                ("unk_token", "end_of_word_suffix", "continuing_subword_prefix"),
            )
        )
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _compute_shard_offsets(tokens: DataFrame) -> DataFrame:
    shard_stats = aggregate(
        tokens,
        ["shard"],
        "min(doc_id) AS first_doc_id",
        "max(doc_id) AS last_doc_id",
        "count(*) AS documents",
        "sum(n_tokens) AS n_tokens",
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("shard_start", running_total - F.col("n_tokens"))
