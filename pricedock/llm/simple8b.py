"""Block-based Simple-8b encoding of token ids (Anh and Moffat, 2010), with escapes for large ids.

The top 4 bits of each little-endian 64-bit word select how many equal-width values are packed into
the other 60, starting at the lowest bits. One large id would widen every slot in its word, so ids
at or above ``escape`` are stored as ``escape``, with the remainder in a second run of words.
Both runs of every block are word-aligned, so blocks can be decoded independently or in bulk.
"""

from dataclasses import dataclass

import numpy as np

from pricedock.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_IDS = 256

# Values per word and bits per value, indexed by selector.
_COUNT_BY_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
_BITS_BY_SELECTOR = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64
)
_SELECTOR_SHIFT = np.uint64(60)
# Each candidate is the maximum value of a slot width. The first exceeds any id, disabling escapes.
_ESCAPES = tuple((1 << bits) - 1 for bits in (60, 15, 12, 10))
_TRIAL_IDS = 8 * BLOCK_IDS


@dataclass(frozen=True)
class Coded:
    """Encoded ids below 2**32, in ``n`` blocks of ``BLOCK_IDS``. The last block may be shorter.

    ``offsets`` has ``2n + 1`` entries: the word offset of each block's ids, the word offset of each
    block's escape remainders, and the total word count.
    """

    words: np.ndarray
    offsets: np.ndarray
    escape: int

    @classmethod
    def of(cls, ids: np.ndarray, escape: int | None = None) -> "Coded":
        """Encode ``ids``. By default, use the ``escape`` that best compresses the first blocks."""
        if escape is None:
            escape = min(
                _ESCAPES,
                key=lambda candidate: len(cls.of(ids[:_TRIAL_IDS], candidate).words),
            )
        ids = ids.astype(np.uint64)
        block_sizes = np.diff(np.arange(0, len(ids), BLOCK_IDS), append=len(ids))
        escaped = np.flatnonzero(ids >= escape)
        values = np.concatenate(
            [np.minimum(ids, escape), ids[escaped] - np.uint64(escape)]
        )
        n_escaped = np.bincount(escaped // BLOCK_IDS, minlength=len(block_sizes))
        return cls(*_pack(values, np.concatenate([block_sizes, n_escaped])), escape)

    def decode(self, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Decode a range of blocks (all by default) into little-endian uint32 ids."""
        n_blocks = len(self.offsets) // 2
        blocks = np.array([first_block, n_blocks if end_block is None else end_block])
        ids = _unpack(self.words[slice(*self.offsets[blocks])])
        ids[ids == self.escape] += _unpack(
            self.words[slice(*self.offsets[n_blocks + blocks])]
        )
        return ids.astype("<u4")


def _pack(values: np.ndarray, run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed words and each run's word offset. Vectorized across runs."""
    offsets = lengths_to_offsets(run_lengths)
    n_remaining = np.repeat(offsets[1:], run_lengths) - np.arange(len(values))
    best_selectors = _choose_selectors(values, n_remaining)
    is_word_start = np.zeros(len(values), bool)
    positions, ends = offsets[:-1], offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        is_word_start[positions] = True
        positions = positions + _COUNT_BY_SELECTOR[best_selectors[positions]]
    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    payloads = np.bitwise_or.reduceat(values << _slots(selectors)[0], word_starts)
    words = payloads | selectors.astype(np.uint64) << _SELECTOR_SHIFT
    return words.astype("<u8"), np.searchsorted(word_starts, offsets)


def _choose_selectors(values: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
    """For each position, pick the selector that packs the most values, up to ``n_remaining``."""
    max_bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    selectors = np.full(len(values), len(_COUNT_BY_SELECTOR) - 1, np.uint8)
    for selector in reversed(range(len(_COUNT_BY_SELECTOR) - 1)):
        n_extra = _COUNT_BY_SELECTOR[selector] - _COUNT_BY_SELECTOR[selector + 1]
        max_bits = np.maximum(max_bits[:-n_extra], max_bits[n_extra:])
        fits = (max_bits <= int(_BITS_BY_SELECTOR[selector])) & (
            n_remaining[: len(max_bits)] >= _COUNT_BY_SELECTOR[selector]
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.intp)
    shifts, bits = _slots(selectors)
    return (np.repeat(words, _COUNT_BY_SELECTOR[selectors]) >> shifts) & (
        (1 << bits) - 1
    )


def _slots(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offset and bit width of every slot for the given selectors."""
    bits = np.repeat(_BITS_BY_SELECTOR[selectors], _COUNT_BY_SELECTOR[selectors])
    return concat_ranges(0, _COUNT_BY_SELECTOR[selectors]).view(np.uint64) * bits, bits
