"""Build each document's set of word shingles, ordered by ascending document frequency.

Counting shingles row by row would shuffle several times the size of the corpus. Instead, documents
are hash-partitioned into shards called slabs. Each slab sends every counting bucket one packed
array of the distinct shingles that hash to it, and receives one byte per shingle: its corpus-wide
frequency level.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import (
    flatten_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from pricedock.llm.frames import group_round_robin, compute_shard_count, sanitize_text

_SLAB_BYTES_PER_ROW = 128


def build_ordered_shingle_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction, slab_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` with its set ``size`` and similarity join inputs for ``threshold``.

    ``shared`` holds the shingles as 64-bit hashes, rarest first, excluding those known to be unique
    to the document. The first ``prefix_size`` of them are in the set's prefix, which any similar
    set must overlap (prefix filtering). Sets with the same ``digest`` are similar to each other and
    to exactly the same other sets. A document with no shared shingle in its prefix cannot match
    any other, and gets a null ``digest`` and an empty ``shared``.

    Each task holds one slab of about ``slab_bytes`` of text, or one bucket of similar size. The
    arrays exchanged between them shrink as the corpus grows, so set ``slab_bytes`` as high as
    memory allows.
    """
    n_slabs = max(
        compute_shard_count(
            documents, slab_bytes, max(1, slab_bytes // _SLAB_BYTES_PER_ROW)
        ),
        documents.sparkSession.sparkContext.defaultParallelism,
    )

    def to_bucketed_keys(shingles: np.ndarray) -> np.ndarray:
        """Map each shingle to a bucket id (high bits) and a 32-bit key (low bits).

        Collisions overestimate frequency, which affects performance but not correctness.
        """
        return shingles % np.uint64(n_slabs << 32)

    def count_shingles(slab: pa.Table) -> pa.Table:
        keys = np.sort(
            to_bucketed_keys(
                compute_shingle_sets(slab["text"].combine_chunks(), shingle_words)[0]
            )
        )
        run_starts, counts = find_runs(keys)
        keys = keys[run_starts]
        buckets = (keys >> np.uint64(32)).astype(np.int32)
        starts, sizes = find_runs(buckets)
        return pa.table(
            {
                "slab": np.full(len(starts), slab["slab"][0].as_py(), np.int32),
                "bucket": buckets[starts],
                "keys": to_list_array(keys.astype(np.int32), sizes),
                "counts": to_list_array(np.minimum(counts, 127).astype(np.int8), sizes),
            }
        )

    def sort_shingles(slab: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingles, sizes = compute_shingle_sets(
            slab["text"].combine_chunks(), shingle_words
        )
        levels, _ = flatten_list_array(frequencies.sort_by("bucket")["levels"])
        levels = levels[np.unique(to_bucketed_keys(shingles), return_inverse=True)[1]]
        return pa.table(
            {"doc_id": slab["doc_id"]}
            | _order_by_frequency(shingles, sizes, levels, threshold)
        )

    slab = F.expr(f"int(pmod(xxhash64(doc_id), {n_slabs})) AS slab")
    texts = documents.select(slab, "doc_id", sanitize_text("text").alias("text"))
    slabs = group_round_robin(texts, "slab", n_slabs)
    partial_counts = slabs.applyInArrow(
        count_shingles, "slab int, bucket int, keys array<int>, counts array<byte>"
    )
    buckets = group_round_robin(partial_counts, "bucket", n_slabs)
    frequencies = buckets.applyInArrow(
        _compute_frequency_levels, "slab int, bucket int, levels array<byte>"
    )
    return slabs.cogroup(group_round_robin(frequencies, "slab", n_slabs)).applyInArrow(
        sort_shingles,
        "doc_id long, size long, digest binary, prefix_size int, shared array<long>",
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    n_words = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hashes[
        words.indices.to_numpy()[is_word]
    ]
    window_hashes = mix64(padded)
    for step in range(1, shingle_words):
        window_hashes = mix64(window_hashes[:-1] + padded[step:])
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Aggregate per-slab counts into a level per shingle: ``floor(log2(document frequency))``.

    Coarse levels give near-duplicates the same shingle order, so their prefixes match.
    """
    keys, sizes = flatten_list_array(questions["keys"])
    _, key_ids = np.unique(keys, return_inverse=True)
    levels = np.log2(
        np.bincount(key_ids, flatten_list_array(questions["counts"])[0])
    ).astype(np.int8)
    levels_by_slab = to_list_array(levels[key_ids], sizes)
    return questions.select(["slab", "bucket"]).append_column("levels", levels_by_slab)


def _order_by_frequency(
    shingles: np.ndarray, sizes: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    offsets = lengths_to_offsets(sizes)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = np.clip(n_shared - min_overlap + 1, 0, sizes)
    is_candidate = prefix_sizes > 0
    shared_indices = np.flatnonzero(np.repeat(is_candidate, sizes) & (levels > 0))
    shared_indices = shared_indices[
        np.lexsort(
            (levels[shared_indices], lengths_to_segment_ids(n_shared * is_candidate))
        )
    ]
    # Texts from the same template differ only in shingles unique to each text. If the shared
    # shingles alone meet the threshold, the digest needs only the number of unique ones.
    meets_threshold = threshold.denominator * n_shared >= threshold.numerator * (
        2 * sizes - n_shared
    )
    in_digest = (levels > 0) | np.repeat(is_candidate & ~meets_threshold, sizes)
    digest_shingles = shingles[in_digest]
    digest_offsets = lengths_to_offsets(in_digest)[offsets]
    digests = [
        (
            xxhash.xxh3_128_digest(digest_shingles[start:end], seed=size)
            if needs_digest
            else None
        )
        for start, end, size, needs_digest in zip(
            digest_offsets, digest_offsets[1:], sizes.tolist(), is_candidate
        )
    ]
    return {
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "prefix_size": prefix_sizes.astype(np.int32),
        "shared": to_list_array(
            shingles[shared_indices].view(np.int64), n_shared * is_candidate
        ),
    }
