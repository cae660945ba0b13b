"""Compute the subsequence kernel of concatenated word pairs from per-word partial products.

A text has far more distinct pairs than words. A subsequence occurs in the first word, in the
second, or across their boundary, so only the boundary needs a lookup for each pair. Dot products
with the landmarks are accumulated as integers, so they do not depend on where the boundary falls.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pricedock.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rank_within_runs,
    find_runs,
)
from pricedock.llm.string_kernel import DECAY, MAX_SPAN, Landmarks
from pricedock.llm.words import to_padded_code_points

_MAX_OFFSET = MAX_SPAN - 1
_GAP_WEIGHTS = DECAY ** np.arange(MAX_SPAN - 2)
# Dot products of pairs up to this length fit in 32 bits. Longer pairs are concatenated and
# evaluated directly.
_UNIT, _MAX_LETTERS = 1 << 23, 44
_MAX_TABLE_KEYS = 1 << 22
# Each worker caches at most 192 MB of per-word products.
_PRODUCTS_OF_WORDS, _MAX_WORDS = 3 << 23, 1 << 16
# Usage counts decay by this factor on every call, so the cache can adapt to a new vocabulary.
_USAGE_DECAY = 0.95
# A 64-bit cell packs two products. A chunk is four cells, whose indices also pack into 64 bits.
_CHUNK, _CELLS_AT_ONCE = 4, 1 << 16
_LANE_BROADCAST_MULTIPLIER = 0x0001_0001_0001_0001
_SLICE_BATCH_SIZE = 32
_COMPARISON_BATCH_SIZE = 1 << 19


class PairKernel:
    """Equivalent of :meth:`Landmarks.weighted` for concatenated words and a ``weights`` vector."""

    def __init__(self, landmarks: Landmarks, weights: np.ndarray):
        self._landmarks = landmarks
        self._weights = weights.astype(np.float32)
        self._index = _Index(landmarks)
        self._weight_by_column = np.zeros(2 * self._index.n_cells, np.float32)
        self._weight_by_column[self._index.columns] = weights
        n_words = _PRODUCTS_OF_WORDS // len(self._weight_by_column)
        self._parts = _PartialProductCache(self._index, min(n_words, _MAX_WORDS))

    def __call__(self, words: pa.Array, pairs: np.ndarray) -> np.ndarray:
        """Score each row of ``pairs``, given as two indices into ``words``. Words may be empty."""
        words = words.cast(pa.string())
        is_long = np.add(*pc.utf8_length(words).to_numpy().take(pairs).T) > _MAX_LETTERS
        scores = np.empty(len(pairs), np.float32)
        concatenated = pc.binary_join_element_wise(
            *map(words.take, pairs[is_long].T), ""
        )
        scores[is_long] = self._landmarks.weighted(concatenated, self._weights)
        short_rows = np.flatnonzero(~is_long)
        short_rows = short_rows[np.argsort(np.maximum(*pairs.T)[short_rows])]
        scores[short_rows] = self._of_short(words, pairs.take(short_rows, axis=0))
        return scores

    def _of_short(self, words: pa.Array, pairs: np.ndarray) -> np.ndarray:
        if len(pairs) == 0:
            return np.zeros(0)
        sums = np.hstack(
            [self._sums(*slots.T) for slots in self._parts.slots(words, pairs)]
        )
        return (
            sums
            / (_UNIT * _compute_pair_norms(*to_padded_code_points(words), *pairs.T))
            ** 3
        )

    def _sums(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weighted sum of cubed landmark dot products for each pair of cache slots."""
        index, cache = self._index, self._parts
        boundaries = np.hstack(
            [cache.endings.take(left, 0), cache.beginnings.take(right, 0)]
        )
        sums = np.empty(len(boundaries))
        for batch in _make_slices(len(boundaries), index.rows_at_once):
            products = cache.heads.take(left[batch], axis=0)
            products += cache.tails.take(right[batch], axis=0)
            index.add(products, boundaries[batch], index.across)
            products = products.astype(np.float32)
            products *= np.square(products)
            sums[batch] = products @ self._weight_by_column
        return sums


class _PartialProductCache:
    """Cache of each word's products as the left and right of a pair, plus its boundary letters.

    The number of slots is fixed. A new word evicts the least frequently used (LFU) entry, so
    frequent words are computed only once.
    """

    def __init__(self, index: "_Index", n_slots: int):
        self._index, self._uses = index, np.zeros(n_slots)
        self._words = pa.nulls(1, pa.string())
        self._word_by_slot = np.zeros(n_slots, np.int64)
        self.heads, self.tails = np.empty((2, n_slots, 2 * index.n_cells), np.int32)
        self.endings, self.beginnings = np.empty((2, n_slots, _MAX_OFFSET))

    def slots(self, words: pa.Array, pairs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of ``pairs`` mapped to cache slots. Each batch invalidates the previous."""
        n_slots = len(self._uses)
        cached_words = self._words.take(self._word_by_slot)
        encoded = pa.concat_arrays([cached_words, words]).dictionary_encode(
            null_encoding="encode"
        )
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        self._words, self._word_by_slot = encoded.dictionary, word_ids[:n_slots]
        pairs = word_ids[n_slots:].take(pairs)
        slot_by_word = np.full(len(self._words), -1)
        slot_by_word[self._word_by_slot] = np.arange(n_slots)
        usage_counts = np.bincount(pairs.ravel(), minlength=len(self._words))
        self._uses = _USAGE_DECAY * self._uses + usage_counts[self._word_by_slot]

        batch_size = min(n_slots // 2, _SLICE_BATCH_SIZE * self._index.rows_at_once)
        for batch in _make_slices(len(pairs), batch_size):
            slots = slot_by_word.take(pairs[batch])
            misses = pc.unique(pairs[batch][slots < 0]).to_numpy()
            priority = self._uses.copy()
            priority[slots[slots >= 0]] = np.inf
            evicted = np.sort(np.argpartition(priority, len(misses) - 1)[: len(misses)])
            self._fill(evicted, self._words.take(misses))
            slot_by_word[self._word_by_slot[evicted]], slot_by_word[misses] = (
                -1,
                evicted,
            )
            self._word_by_slot[evicted], self._uses[evicted] = (
                misses,
                usage_counts[misses],
            )
            yield slot_by_word.take(pairs[batch])

    def _fill(self, slots: np.ndarray, words: pa.Array) -> None:
        if len(words) == 0:
            return
        code_points, lengths = to_padded_code_points(words)
        index, n_letters = self._index, lengths - 2
        starts = lengths_to_offsets(lengths + _MAX_OFFSET)[:-1] + _MAX_OFFSET
        ends = starts + lengths - 1
        letters = np.zeros(ends[-1] + MAX_SPAN)
        letters[concat_ranges(starts, lengths)] = index.letters_of(code_points)
        windows = sliding_window_view(letters, MAX_SPAN)
        pad_letter = letters[starts[0]]
        letters[ends] = 0
        first_windows, self.endings[slots] = (
            windows[starts],
            windows[ends - _MAX_OFFSET, :-1],
        )
        letters[starts], letters[ends] = 0, pad_letter
        last_windows, self.beginnings[slots] = (
            windows[ends - _MAX_OFFSET],
            windows[starts, 1:],
        )
        letters[ends] = 0

        n_inner = (n_letters - 2).clip(0)
        for batch in _make_slices(len(words), index.rows_at_once):
            heads = np.zeros((len(slots[batch]), 2 * index.n_cells), np.int32)
            inner_windows = windows[concat_ranges(starts[batch] + 1, n_inner[batch])]
            index.add(
                heads,
                inner_windows,
                index.from_first,
                lengths_to_segment_ids(n_inner[batch]),
            )
            tails = heads.copy()
            index.add(heads, first_windows[batch], index.from_first)
            index.add(tails, last_windows[batch], index.to_last)
            self.heads[slots[batch]], self.tails[slots[batch]] = heads, tails


class _Index:
    """Inverted index of landmarks by subsequence and gap count. Unknown letters map to 0.

    Layer n holds the nth chunk of every subsequence that has one. Subsequences are ordered by
    descending chunk count, so the occurrences in any layer are a prefix of the sorted occurrences.
    Each occurrence is packed into one integer: its chunk index within a layer and, in the low 16
    bits, the index of its row's first cell.
    """

    def __init__(self, landmarks: Landmarks):
        subsequences, counts, landmark_ids, weights = landmarks.postings()
        alphabet = np.unique(subsequences)
        self._base = len(alphabet) + 1
        self._letter_by_point = np.zeros(alphabet.max(initial=0) + 2, np.int64)
        self._letter_by_point[alphabet] = np.arange(1, self._base)

        # Lexicographically adjacent landmarks share many subsequences, so pack them into one cell.
        self.columns = np.argsort(np.argsort(landmarks.words))
        self.n_cells = max(1, (len(self.columns) + 1) // 2)
        self.rows_at_once = _CELLS_AT_ONCE // self.n_cells
        self._fill(lengths_to_segment_ids(counts), self.columns[landmark_ids], weights)

        self._keys = self.letters_of(subsequences) @ self._base ** np.arange(3)
        self._code_by_key = None
        if self._base**3 <= _MAX_TABLE_KEYS:
            self._code_by_key = np.full(self._base**3, self._codes[-1])
            self._code_by_key[self._keys] = self._codes[:-1]
        self.from_first = self._shapes(MAX_SPAN, 1)
        self.to_last = self._shapes(MAX_SPAN, _MAX_OFFSET)
        self.across = self._shapes(2 * _MAX_OFFSET, _MAX_OFFSET)

    def letters_of(self, code_points: np.ndarray) -> np.ndarray:
        return self._letter_by_point.take(code_points.view(np.int64), mode="clip")

    def add(
        self,
        out: np.ndarray,
        windows: np.ndarray,
        patterns: tuple,
        row_ids: np.ndarray | None = None,
    ) -> None:
        """Accumulate the products of each window's subsequences into ``out`` in place.

        Window i is added to row i, or to row ``row_ids[i]`` if ``row_ids`` is given.
        """
        multipliers, offsets = patterns
        keys = (windows @ multipliers).astype(np.int64)
        if self._code_by_key is None:
            entries = (
                pc.index_in(keys.ravel(), pa.array(self._keys)).fill_null(-1).to_numpy()
            )
            codes = self._codes.take(entries).reshape(keys.shape)
        else:
            codes = self._code_by_key.take(keys)
        codes += (
            offsets[: len(codes)] if row_ids is None else offsets.take(row_ids, axis=0)
        )
        codes = codes.ravel()
        codes.sort()
        layers = zip(codes.searchsorted(self._layer_sizes).tolist(), self._layer_starts)
        chunks = np.concatenate([codes[:n] + start for n, start in layers]).astype(
            np.int64
        )
        cell_indices = chunks & 0xFFFF
        cell_indices *= _LANE_BROADCAST_MULTIPLIER
        chunks >>= 16
        cell_indices += self._places.take(chunks)
        cells = out.reshape(-1).view(np.int64)
        increments = self._cells.take(chunks, axis=0).ravel()
        np.add.at(cells, cell_indices.view(np.uint16).astype(np.int64), increments)

    def _fill(self, entry: np.ndarray, column: np.ndarray, weight: np.ndarray) -> None:
        """Lay out each subsequence's cells in chunks, with one copy per gap count."""
        cell_keys, cell = np.unique(
            entry * self.n_cells + column // 2, return_inverse=True
        )
        entry_by_cell = cell_keys // self.n_cells
        layer, lane = np.divmod(rank_within_runs(entry_by_cell), _CHUNK)
        n_gaps = len(_GAP_WEIGHTS)
        first_chunks = n_gaps * np.argsort(np.argsort(-np.bincount(entry_by_cell)))
        sizes = n_gaps * np.bincount(layer[lane == 0], minlength=1)
        starts = lengths_to_offsets(sizes)
        code_dtype = np.min_scalar_type((starts[-1] + n_gaps) << 16)
        # The last code is a sentinel, out of range of every layer, for subsequences in no landmark.
        self._codes = (np.append(first_chunks, sizes[0]) << 16).astype(code_dtype)
        self._layer_sizes = (sizes << 16).astype(code_dtype)
        self._layer_starts = list((starts[:-1] << 16).astype(code_dtype))

        chunk = (starts[layer] + first_chunks[entry_by_cell])[cell] + np.arange(n_gaps)[
            :, None
        ]
        cell_indices = np.zeros((starts[-1], _CHUNK), np.uint16)
        products = np.zeros((*cell_indices.shape, 2), np.int32)
        cell_indices[chunk, lane[cell]] = column // 2
        quantized = np.rint(np.outer(_UNIT * _GAP_WEIGHTS, weight))
        products[chunk, lane[cell], column % 2] = quantized
        self._places = cell_indices.ravel().view(np.int64)
        self._cells = products.ravel().view(np.int64).reshape(-1, _CHUNK)

    def _shapes(self, width: int, cut: int) -> tuple[np.ndarray, np.ndarray]:
        """Return key multipliers and per-row code offsets for subsequences that cross ``cut``."""
        positions = np.array(list(combinations(range(width), 3)))
        first, _, last = positions.T
        mask = (first < cut) & (cut <= last) & (last - first <= _MAX_OFFSET)
        multipliers = np.zeros((width, mask.sum()))
        np.put_along_axis(
            multipliers, positions[mask].T, self._base ** np.arange(3)[:, None], axis=0
        )
        first_cells = self.n_cells * np.arange(self.rows_at_once)[:, None]
        return multipliers, ((last - first - 2)[mask] << 16 | first_cells).astype(
            self._codes.dtype
        )


def _compute_pair_norms(
    code_points: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the L2 norm of each pair's subsequence feature vector."""
    code_points = code_points.astype(np.min_scalar_type(code_points.max()))
    starts = lengths_to_offsets(lengths)
    sizes = (lengths[left] + lengths[right] - 2).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    norms = np.empty(len(sizes))
    for size_group in np.split(order, find_runs(sizes[order])[0][1:]):
        positions = np.arange(int(sizes[size_group[0]]))[:, None]
        for batch in _make_slices(
            len(size_group), _COMPARISON_BATCH_SIZE // len(positions) ** 2
        ):
            first = left[size_group[batch]]
            second = right[size_group[batch]]
            boundary = lengths[first] - 1
            offsets = np.where(
                positions < boundary, starts[first], starts[second] + 1 - boundary
            )
            norms[size_group[batch]] = _compute_norms(
                code_points.take(offsets + positions)
            )
    return norms


def _compute_norms(words: np.ndarray) -> np.ndarray:
    """Compute each word's norm (one word per column) by counting matching 3-letter subsequences."""
    size = len(words)
    squared_norms = np.zeros(words.shape[1])
    is_equal = (words[:, None] == words).view(np.uint8)
    middle_matches_a = np.zeros_like(is_equal)
    for span_a in range(2, min(MAX_SPAN, size)):
        middle_matches_a = middle_matches_a[: size - span_a]
        middle_matches_a += is_equal[span_a - 1 : -1]
        middle_matches = middle_matches_a[:, 1:-1]
        for span_b in range(2, span_a + 1):
            if span_b > 2:
                middle_matches = (
                    middle_matches[:, :-1] + middle_matches_a[:, span_b - 1 : -1]
                )
            matches = is_equal[:-span_a, :-span_b] & is_equal[span_a:, span_b:]
            matches *= middle_matches
            count_dtype = np.min_scalar_type(
                (size - span_a) * (span_a - 1) * (span_b - 1)
            )
            counts = matches.sum(axis=0, dtype=count_dtype).sum(axis=0, dtype=np.uint16)
            squared_norms += (
                (1 + (span_b < span_a)) * DECAY ** (span_a + span_b - 4) * counts
            )
    return np.sqrt(squared_norms.clip(1))


def _make_slices(length: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, length, step)]
