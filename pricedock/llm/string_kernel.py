"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a set of landmarks.

Two words are similar if they share three-character subsequences, contiguous or not. Each skipped
character multiplies the weight of an occurrence by ``DECAY``, so ``stuupid`` stays close to
``stupid``. Word boundaries count as characters. The kernel is the cubed cosine similarity, which
downweights the syllables that unrelated words have in common.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricedock.llm.arrays import (
    iter_bounded_slices,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from pricedock.llm.words import to_padded_code_points

DECAY = 0.7
# An occurrence spans at most this many characters, which keeps the cost linear in a word's length.
MAX_SPAN = 6
_CHAR_BATCH_SIZE = 12_000
# Each occurrence is bit-packed into one sort key: word index, subsequence hash and gap count.
_HASH_BITS, _GAP_BITS = 44, 3


class Landmarks:
    """Landmark words for the Nyström kernel approximation, indexed by their subsequences."""

    def __init__(self, words: list[str]):
        self.words = words
        landmark_idx, hashes, weights = _embed(pa.array(words, pa.string()))
        order = np.argsort(hashes, kind="stable")
        self._starts, self._counts = find_runs(hashes[order])
        self._subsequences = pa.array(hashes[order][self._starts])
        self._landmark = landmark_idx[order]
        self._weight = weights[order]

    def kernel_rows(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield row blocks of the word-by-landmark kernel matrix. Self-similarity is 1."""
        sizes = pc.binary_length(words).to_numpy() + 4
        for batch_slice in iter_bounded_slices(sizes, _CHAR_BATCH_SIZE):
            shape = batch_slice.stop - batch_slice.start, len(self.words)
            word_idx, hashes, weights = _embed(words[batch_slice])
            entry_idx = pc.index_in(hashes, self._subsequences).fill_null(-1).to_numpy()
            hits = np.flatnonzero(entry_idx >= 0)
            counts = self._counts[entry_idx[hits]]
            postings = concat_ranges(self._starts[entry_idx[hits]], counts)
            flat_idx = (
                np.repeat(word_idx[hits] * shape[1], counts) + self._landmark[postings]
            )
            products = np.repeat(weights[hits], counts) * self._weight[postings]
            cosines = np.bincount(flat_idx, products, shape[0] * shape[1])
            cosines = cosines.astype(np.float32).reshape(shape)
            yield cosines * cosines * cosines

    def weighted(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by ``weights``, a vector or a matrix."""
        blocks = [rows @ weights.astype(np.float32) for rows in self.kernel_rows(words)]
        return np.concatenate([np.zeros((0, *weights.shape[1:])), *blocks])

    def postings(self) -> tuple[np.ndarray, ...]:
        """Return subsequence code points, posting list lengths, landmark indices and weights."""
        occurrences = _iter_subsequences(pa.array(self.words, pa.string()))
        trigrams = np.concatenate([packed for _, packed, _ in occurrences])
        trigrams = trigrams[
            np.unique(_hash_subsequences(trigrams), return_index=True)[1]
        ]
        code_points = trigrams.view(np.int64)[:, None] >> np.array([42, 21, 0]) & (
            (1 << 21) - 1
        )
        return code_points, self._counts, self._landmark, self._weight

    def whitening(self) -> np.ndarray:
        """Return the matrix that projects kernel rows into the approximate kernel feature space."""
        gram_matrix = self.weighted(
            pa.array(self.words, pa.string()), np.eye(len(self.words))
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        return eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
            eigenvalues[eigenvalues > 1e-5]
        )


def _iter_subsequences(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the word indices, bit-packed trigrams and gap count for each skip pattern."""
    chars, lengths = to_padded_code_points(words)
    word_idx = lengths_to_segment_ids(lengths).astype(np.uint64)
    for middle, last in combinations(range(1, MAX_SPAN), 2):
        starts = np.flatnonzero(word_idx[last:] == word_idx[:-last])
        trigrams = (
            chars[starts] << 42 | chars[starts + middle] << 21 | chars[starts + last]
        )
        yield word_idx[starts], trigrams, last - 2


def _hash_subsequences(trigrams: np.ndarray) -> np.ndarray:
    return mix64(trigrams) >> (64 - _HASH_BITS)


def _embed(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embed words as sparse unit vectors: word indices, subsequence hashes and weights."""
    occurrences = [
        (word_idx << _HASH_BITS | _hash_subsequences(trigrams)) << _GAP_BITS | gaps
        for word_idx, trigrams, gaps in _iter_subsequences(words)
    ]
    occurrences = np.sort(np.concatenate(occurrences)).view(np.int64)
    keys = occurrences >> _GAP_BITS
    gaps = occurrences & ((1 << _GAP_BITS) - 1)
    run_starts, _ = find_runs(keys)
    weights = np.add.reduceat((DECAY ** np.arange(MAX_SPAN))[gaps], run_starts)
    word_idx = keys[run_starts] >> _HASH_BITS
    hashes = keys[run_starts] & ((1 << _HASH_BITS) - 1)
    return (
        word_idx,
        hashes,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )
