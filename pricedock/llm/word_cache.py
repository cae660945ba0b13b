"""Vectorized caches for expensive functions of words and word pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricedock.llm.arrays import mix64, concat_ranges

_SLOT_BITS = 22
# Hash collisions are resolved by linear probing, up to this many slots.
_MAX_PROBES = 4
# The pair cache takes 64 MB and is 4-way set-associative.
_PAIR_BITS, _WAY_BITS = 23, 2
_POSITION_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64))


class WordCache:
    """Per-word cache that calls ``compute`` only on cache misses.

    Frequent words tend to appear early, so the first ``max_words`` are cached without eviction.
    Lookups find a row by hash, then compare the stored word to rule out a collision.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_words: int = 1_000_000
    ):
        self._compute = compute
        self._max_words = max_words
        self._words = pa.array([""])
        self._values = compute(self._words)
        self._row_by_slot: np.ndarray | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._row_by_slot is None:
            # Allocate lazily so the hash table is not serialized with the task.
            self._row_by_slot = np.zeros((1 << _SLOT_BITS) + _MAX_PROBES, np.int32)
        words = words.cast(pa.string())
        slots = _slots(words)
        rows = np.zeros(len(words), np.int32)
        misses = np.arange(len(words))
        for _ in range(_MAX_PROBES):
            rows[misses] = self._row_by_slot[slots[misses]]
            is_mismatch = pc.not_equal(
                self._words.take(rows[misses]), words.take(misses)
            )
            misses = misses[is_mismatch.to_numpy(zero_copy_only=False)]
            slots[misses] += rows[misses] > 0
        rows[misses] = len(self._words) + np.arange(len(misses))
        values = pa.concat_arrays([self._values, self._compute(words.take(misses))])
        if len(values) <= self._max_words:
            self._words, self._values = (
                pa.concat_arrays([self._words, words.take(misses)]),
                values,
            )
            insertable = misses[self._row_by_slot[slots[misses]] == 0]
            self._row_by_slot[slots[insertable]] = rows[insertable]
        return values.take(rows)


class PairCache:
    """Cache of float32 values per word pair that calls ``compute`` only on cache misses.

    The cache key combines the two word IDs. A slot stores the key's low 32 bits as a tag, and the
    bucket index determines the remaining bits. Entries are evicted only when their bucket is full.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array, np.ndarray], np.ndarray],
        slot_bits: int = _PAIR_BITS,
    ):
        self._compute = compute
        self._slot_bits = slot_bits
        self._word_bits = (32 + slot_bits - _WAY_BITS) // 2
        self._forget()

    def __call__(self, words: pa.Array, pairs: np.ndarray) -> np.ndarray:
        """Return a value for each row of ``pairs``, which holds two indices into ``words``."""
        if len(words) + 1 >= 1 << self._word_bits:
            return self._compute(words, pairs).astype(float)
        if self._numbering.last + len(words) >= 1 << self._word_bits:
            self._forget()
        left_ids, right_ids = self._numbers(words).to_numpy()[pairs.T]
        keys = left_ids << self._word_bits | right_ids
        tags = keys.astype(np.uint32)
        home_slots = (mix64(keys & 0xFFFFFFFF) >> (64 - self._slot_bits)) ^ (
            keys >> 32 << _WAY_BITS
        )
        home_slots = home_slots.view(np.int64)
        buckets = self._held.take(home_slots >> _WAY_BITS, axis=0)
        hits = np.flatnonzero(buckets["tag"] == tags[:, None])
        values = np.full(len(pairs), np.nan, np.float32)
        values[hits >> _WAY_BITS] = buckets.take(hits)["value"]
        misses = np.flatnonzero(np.isnan(values))
        values[misses] = self._compute(words, pairs.take(misses, axis=0))
        self._keep(home_slots[misses], tags[misses], values[misses])
        return values.astype(float)

    def _keep(
        self, home_slots: np.ndarray, tags: np.ndarray, values: np.ndarray
    ) -> None:
        """Store each pair in a free slot of its bucket, or overwrite its home slot if full."""
        slots = home_slots.copy()
        collisions = np.arange(len(home_slots))
        for way in reversed(range(1 << _WAY_BITS)):
            collisions = collisions[self._held.take(slots[collisions])["tag"] != 0]
            slots[collisions] = home_slots[collisions] ^ way
        self._held.put(slots, np.rec.fromarrays([tags, values], self._held.dtype))

    def _forget(self) -> None:
        self._numbering = _WordIdGenerator()
        self._numbers = WordCache(self._numbering)
        slots = np.zeros(
            1 << self._slot_bits, [("tag", np.uint32), ("value", np.float32)]
        )
        self._held = slots.reshape(-1, 1 << _WAY_BITS)


class _WordIdGenerator:
    """Assigns a new sequential ID to every input word, starting at 1."""

    last = 0

    def __call__(self, words: pa.Array) -> pa.Array:
        first_id, self.last = self.last + 1, self.last + len(words)
        return pa.array(np.arange(first_id, self.last + 1, dtype=np.uint64))


def _slots(words: pa.Array) -> np.ndarray:
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[words.offset :][: len(words) + 1]
    multipliers = _POSITION_MULTIPLIERS[
        concat_ranges(0, np.diff(offsets)) % len(_POSITION_MULTIPLIERS)
    ]
    terms = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]] * multipliers
    hashes = np.diff(
        np.cumulative_sum(terms, include_initial=True)[offsets - offsets[0]]
    )
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
