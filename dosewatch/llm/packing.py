"""Pack documents into training sequences with best-fit decreasing bin packing.

Follows Ding et al., "Fewer truncations improve language modeling" (2024): only documents longer
than the context window are split, into full windows and a remainder. Pieces are then placed longest
first, each into the open bin with the least remaining capacity that fits it.

Documents are hash-partitioned by id into equal-sized shards, which are packed independently. Each
shard has the same length distribution as the corpus, so packing efficiency is about the same. The
text is shuffled once and tokenised once; token ids are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.llm.arrays import offsets, rank_in_run, run_bounds, slice_text_batches
from dosewatch.llm.tokens import BatchEncoder

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_PIECE_SCHEMA = (
    "doc_id long, copy int, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, token_ids binary"
)
_TOKENS_PER_BATCH = 1 << 20
# More partitions slow down the shuffle. Above this limit, each task packs several shards in turn.
_MAX_TASKS = 50_000


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    shard_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Pack (`doc_id`, `text`) into sequences of at most `window` tokens; return one row per piece.

    Each document is tokenised and terminated with `end_id`. A piece holds `length` of the
    document's `doc_tokens` tokens from position `start`, as little-endian 32-bit `token_ids`, and
    is placed at `offset` in sequence `sequence_id`. Sequence ids are unique but not consecutive.
    The result does not depend on input partitioning. The vocabulary defaults to the byte-level one
    in TOKENIZER_DIR.

    A null or empty text is encoded as just `end_id`, and no text is truncated. Every row is packed:
    rows with a duplicate or null `doc_id` are distinguished by the zero-based `copy`. Pieces of
    equal length are placed in a deterministic order. Other columns are ignored, and empty input
    gives empty output.
    """
    path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_text("utf-8"))
    texts = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text"
    )
    (total_bytes,) = texts.selectExpr(
        "coalesce(sum(octet_length(text) + 16L), 0)"
    ).first()
    num_partitions = min(total_bytes // shard_bytes + 1, _MAX_TASKS)
    # The window function also sorts each partition by hash, mixing documents across its shards.
    shards = texts.repartition(num_partitions, "doc_id").selectExpr(
        "doc_id",
        "row_number() OVER (PARTITION BY xxhash64(doc_id), doc_id ORDER BY text) - 1 AS copy",
        "make_valid_utf8(text) AS text",
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for shard in _rebatch_by_bytes(batches, shard_bytes * 5 // 4):
            token_ids, bounds = BatchEncoder(vocabulary.value).encode(shard["text"])
            token_ids = np.insert(token_ids, bounds[1:], end_id).astype(
                "<u4", copy=False
            )
            pieces = _split_documents(shard, np.diff(bounds) + 1, window)
            bin_ids, piece_offsets = best_fit_decreasing(pieces["length"], window)
            base_id = (shard["shard"][0].as_py() << 32) + num_sequences
            num_sequences += int(bin_ids.max()) + 1
            packed = pa.record_batch(
                pieces | {"sequence_id": base_id + bin_ids, "offset": piece_offsets}
            )
            yield from _attach_token_ids(packed, token_ids)

    return shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `length`, `piece_offsets` for masking, and padded `token_ids`.

    Sequences whose length is a power of two are not padded, as they can be batched by length.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *exprs(
            "sum(length) AS length",
            "sort_array(collect_list((offset, token_ids))) AS pieces",
        )
    )
    pad_count_sql = f"IF(bit_count(length) = 1, 0, int({window} - length))"
    padding_sql = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_count_sql}))"
    )
    tokens_sql = (
        "aggregate(pieces.token_ids, X'', (done, piece) -> concat(done, piece))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "pieces.offset AS piece_offsets",
        f"concat({tokens_sql}, {padding_sql}) AS token_ids",
    )


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based bin id and offset of each piece. Lengths must be 1 to `window`."""
    bin_ids, piece_offsets = np.empty((2, len(lengths)), np.int64)
    open_bins = _CapacitySegmentTree(window)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, capacity = open_bins.take_tightest(length) or (num_bins, window)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[piece], piece_offsets[piece] = bin_id, window - capacity
        if capacity > length:
            open_bins.add(bin_id, capacity - length)
    return bin_ids, piece_offsets


class _CapacitySegmentTree:
    """Segment tree over open bins' remaining capacities; each node stores its subtree's maximum."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def add(self, bin_id: int, capacity: int) -> None:
        self._with_room[capacity].append(bin_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` as (id, remaining capacity), or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._leaves
        bin_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return bin_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into batches of up to roughly `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _split_documents(
    shard: pa.RecordBatch, doc_tokens: np.ndarray, window: int
) -> dict:
    """Split documents into pieces of at most `window` tokens, preserving token order."""
    doc_indices = np.repeat(np.arange(len(shard)), -(-doc_tokens // window))
    start = rank_in_run(doc_indices) * window
    return {
        "doc_id": shard["doc_id"].take(doc_indices),
        "copy": shard["copy"].take(doc_indices),
        "start": start,
        "length": np.minimum(doc_tokens[doc_indices] - start, window),
        "doc_tokens": doc_tokens[doc_indices],
    }


def _attach_token_ids(
    pieces: pa.RecordBatch, token_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = offsets(pieces["length"].to_numpy())
    for batch_start, batch_end in pairwise(run_bounds(bounds[1:] // _TOKENS_PER_BATCH)):
        tokens = [
            token_ids[start:stop].tobytes()
            for start, stop in pairwise(bounds[batch_start : batch_end + 1])
        ]
        yield pieces[batch_start:batch_end].append_column(
            "token_ids", pa.array(tokens, pa.binary())
        )
