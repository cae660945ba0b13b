"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from pricedock.llm.frames import (
    group_round_robin,
    deduplicate_by_key,
    iter_batch_slices,
    compute_shard_count,
    sanitize_text,
)
from pricedock.llm.tokenizing import TextEncoder, ids_to_binary_array

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 4096,
    max_padding: float = 0.005,
    shard_bytes: int = 8 << 20,
    shard_rows: int = 4000,
) -> DataFrame:
    """Assign every document token to exactly one sequence of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``ids`` (little-endian uint32 bytes), and its target
    ``sequence_id`` and ``offset``. Chunks within a sequence are contiguous. Sequence ids are
    unique but not consecutive.

    Chunks are hash-partitioned into shards of up to roughly ``shard_bytes`` of text and
    ``shard_rows`` documents. Each shard is packed by one task, so there is a single shuffle and the
    result does not depend on input partitioning. A document is split where it exceeds the capacity,
    and elsewhere only if its shard's padding ratio would otherwise exceed ``max_padding``.

    Null or empty text encodes to just the end token, and empty input yields no rows. Rows with a
    null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are
    ignored.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in iter_batch_slices(batch["text"])
            ):
                ids, lengths = encoder.encode(rows["text"])
                columns = {
                    "doc_id": rows["doc_id"],
                    "start": 0 * lengths,
                    "length": lengths,
                }
                n_chunks = -(-lengths // capacity)
                splits = np.repeat(
                    lengths_to_offsets(lengths)[:-1], n_chunks
                ) + capacity * concat_ranges(0, n_chunks)
                chunks, _ = _split_chunks(
                    pa.table(columns | {"doc_tokens": lengths}), ids, splits
                )
                yield from chunks.to_batches()

    def pack_shard(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        chunks = chunks.drop("shard").sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = chunks["length"].to_numpy()
        windows = _assign_windows(lengths, capacity, max_padding)
        splits, targets = _redistribute_overflow(
            np.bincount(windows, lengths).astype(np.int64), capacity
        )
        chunks = chunks.take(np.argsort(windows, kind="stable"))
        ids = np.frombuffer(b"".join(chunks["ids"].to_pylist()), "<u4")
        chunks, starts = _split_chunks(chunks, ids, splits)

        windows = targets[np.searchsorted(splits, starts, "right") - 1]
        order = np.argsort(windows, kind="stable")
        chunks = chunks.take(order)
        windows = windows[order]
        offsets = lengths_to_offsets(chunks["length"].to_numpy())[:-1]
        run_starts, counts = find_runs(windows)
        chunks = chunks.append_column("sequence_id", [(key[0].as_py() << 32) + windows])
        return chunks.append_column(
            "offset", [offsets - np.repeat(offsets[run_starts], counts)]
        )

    documents = deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    n_shards = compute_shard_count(documents, shard_bytes, shard_rows)
    sharded_chunks = (
        documents.withColumn("text", sanitize_text("text"))
        .mapInArrow(tokenize, _CHUNK_SCHEMA)
        .withColumn("shard", F.expr(f"int(pmod(xxhash64(doc_id, start), {n_shards}))"))
    )
    shards = group_round_robin(sharded_chunks, "shard", n_shards)
    return shards.applyInArrow(
        pack_shard, f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
    )


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return ``n_tokens``, ``piece_lengths`` (for masking) and ``input_ids`` per ``sequence_id``.

    Sequences are padded to ``capacity``, except those whose length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def pad(sequences: pa.Array) -> pa.Array:
        id_arrays = [np.frombuffer(ids, "<u4") for ids in sequences.to_pylist()]
        lengths = np.array([len(ids) for ids in id_arrays])
        padded_lengths = np.where(lengths & (lengths - 1), capacity, lengths)
        padded_ids = np.full(padded_lengths.sum(), pad_id, np.int32)
        padded_ids[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], lengths)] = (
            np.concatenate(id_arrays)
        )
        return to_list_array(padded_ids, padded_lengths)

    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.length").alias("piece_lengths"),
            pad(F.expr("reduce(pieces.ids, X'', (a, b) -> concat(a, b))")).alias(
                "input_ids"
            ),
        )
    )


def balance_windows(lengths: list[int], n_windows: int) -> np.ndarray:
    """Assign each length to a window so that the window totals are nearly equal.

    Each length starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are repeatedly merged, pairing the largest windows of one with
    the smallest of the other, until one remains. A partition lists its non-empty windows in
    descending order of load.
    """
    windows = np.zeros(len(lengths), np.int64)
    heap = [(-length, item, [(length, [item])]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        n_left_only = n_windows - len(right)
        n_right_only = n_windows - len(left)
        paired = zip(left[n_left_only:], reversed(right[n_right_only:]))
        merged = left[:n_left_only] + right[:n_right_only]
        merged += [(a[0] + b[0], a[1] + b[1]) for a, b in paired]
        merged.sort(key=itemgetter(0), reverse=True)
        min_load = merged[-1][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_load - merged[0][0], tiebreaker, merged))
    for window, (_, items) in enumerate(heap[0][2] if heap else []):
        windows[items] = window
    return windows


def _assign_windows(
    lengths: np.ndarray, capacity: int, max_padding: float
) -> np.ndarray:
    """Balance chunks over the fewest windows, adding more on overflow while ``max_padding`` allows.

    Chunks of exactly ``capacity`` tokens get their own window and are excluded from balancing.
    """
    full = np.flatnonzero(lengths == capacity)
    partial = np.flatnonzero(lengths < capacity)
    n_windows = math.ceil(lengths[partial].sum() / capacity)
    max_windows = math.floor(lengths.sum() / capacity / (1 - max_padding)) - len(full)
    windows = np.empty(len(lengths), np.int64)
    windows[full] = np.arange(len(full))
    while True:
        windows[partial] = len(full) + balance_windows(
            lengths[partial].tolist(), n_windows
        )
        max_load = np.bincount(windows, lengths).max()
        if max_load <= capacity or n_windows >= max_windows:
            return windows
        n_windows = min(max_windows, math.ceil(n_windows * max_load / capacity))


def _redistribute_overflow(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Reassign overflow tokens to the windows with the most free space.

    Returns each segment's start offset in the windows' concatenated ids, and its target window.
    """
    free_space_heap = [
        (load - capacity, window) for window, load in enumerate(loads.tolist())
    ]
    heapq.heapify(free_space_heap)
    segments = []
    for window, (start, end) in enumerate(pairwise(lengths_to_offsets(loads).tolist())):
        segments.append((start, window))
        start += capacity
        while start < end:
            neg_free_space, target = free_space_heap[0]
            n_moved = min(-neg_free_space, end - start)
            heapq.heapreplace(free_space_heap, (neg_free_space + n_moved, target))
            segments.append((start, target))
            start += n_moved
    return np.array(segments).T


def _split_chunks(
    chunks: pa.Table, ids: np.ndarray, splits: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Split chunks at the given offsets into their concatenated ``ids``.

    Returns the resulting chunks and their start offsets in ``ids``.
    """
    offsets = lengths_to_offsets(chunks["length"].to_numpy())
    starts = np.union1d(offsets[:-1], splits)
    parents = np.searchsorted(offsets, starts, "right") - 1
    lengths = np.diff(starts, append=len(ids))
    columns = {
        "doc_id": chunks["doc_id"].take(parents),
        "start": chunks["start"].to_numpy()[parents] + starts - offsets[parents],
        "length": lengths,
        "doc_tokens": chunks["doc_tokens"].take(parents),
        "ids": ids_to_binary_array(ids, lengths),
    }
    return pa.table(columns), starts
