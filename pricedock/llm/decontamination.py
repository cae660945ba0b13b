"""Find fuzzy matches of benchmark passages with the q-gram lemma (Rasmussen et al., 2006).

An edit destroys at most q of a passage's q-grams. A match of a passage of w characters with at most
k edits therefore preserves w + 1 - q(k + 1) of them, on k + 1 adjacent diagonals of the alignment
matrix. Items are indexed in full, and hits are counted in a sliding window along each diagonal
band. Every hit that starts a window with enough hits seeds an alignment, so no match is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from pricedock.llm.frames import (
    deduplicate_by_key,
    map_text_batches,
    iter_batch_slices,
    sanitize_text,
    exclude_keys,
)
from pricedock.operators.joins import JoinSide
from pricedock.session import checkpoint

_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 21
_SEED_BATCH_SIZE = 4096
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a document against a benchmark item.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    A passage is any substring of an item with at least ``passage_chars`` characters, or the whole
    item if it is shorter. Items under ``min_chars`` are skipped because they would match ordinary
    prose. A passage matches with up to ``error_rate`` edits per character.
    """

    passage_chars: int = 60
    min_chars: int = 32
    error_rate: float = 0.08
    q: int = 9

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.window + 1)
        if self.min_chars > self.passage_chars or self.least_hits(lengths).min() < 1:
            raise ValueError("a match might share no q-gram: lower q or the error rate")

    @property
    def window(self) -> int:
        """Maximum passage length to check: if a longer passage matches, so does one half of it."""
        return 2 * self.passage_chars - 1

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def least_hits(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.budget(length) + 1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return ``n_passages`` and the minimum ``edits`` for each matching ``(doc_id, item_id)``.

    ``n_passages`` counts the offsets in the item where a match of up to ``rule.window`` characters
    starts. Items are deduplicated by text, keeping the smallest ``item_id``. Null and empty texts
    match nothing, rows with the same id produce one result, and other columns are ignored.

    Corpus text is never shuffled. Benchmark items are broadcast in blocks of about
    ``block_chars`` characters, and the corpus is scanned once per block.
    """
    items_df = checkpoint(
        benchmark.select(
            F.col("item_id").cast("long"),
            map_text_batches("text", _normalize_texts, "string").alias("text"),
        )
        .where(F.length("text") >= rule.min_chars)
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    (n_chars,) = items_df.selectExpr("sum(length(text))").first()
    n_blocks = max(1, math.ceil((n_chars or 0) / block_chars))
    corpus_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.where(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block_id
        )
        index = corpus_df.sparkSession.sparkContext.broadcast(
            _Index(block_df.toArrow(), rule)
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    index.value.search(batch[batch_slice])
                    for batch_slice in iter_batch_slices(batch["text"])
                )

        matches_df = checkpoint(
            corpus_df.mapInArrow(
                search_batches, "doc_id long, item_id long, n_passages long, edits long"
            )
            .groupBy("doc_id", "item_id")
            .agg(F.max("n_passages").alias("n_passages"), F.min("edits").alias("edits"))
        )
        index.destroy()
        return matches_df

    return (
        reduce(DataFrame.union, map(search_block, range(n_blocks)))
        .groupBy("doc_id", "item_id")
        .agg(F.sum("n_passages").alias("n_passages"), F.min("edits").alias("edits"))
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged. Null and empty texts are kept.

    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    documents = deduplicate_by_key(documents)
    contaminated_ids = (
        find_contamination(documents, benchmark, rule).select("doc_id").distinct()
    )
    return exclude_keys(documents, JoinSide.of(contaminated_ids))


class _Index:
    """Inverted index from q-gram hashes to item positions. Collisions only add false positives.

    Items and documents are each concatenated into one array. ``item_pos`` and ``doc_pos`` index
    those arrays, and a hit is a ``(doc_pos, item_pos)`` pair with the same q-gram hash.
    """

    def __init__(self, items: pa.Table, rule: MatchRule):
        items = items.sort_by("item_id").combine_chunks()
        self.rule = rule
        self.items = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self.points = _to_code_points(items["text"])
        lengths = pc.utf8_length(items["text"]).to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(lengths)
        self.shortest = np.minimum(lengths, rule.passage_chars)
        self.max_edits = int(rule.budget(rule.window))
        min_passage_hits = rule.least_hits(
            np.arange(rule.passage_chars, rule.window + 1)
        ).min()
        min_hits = np.where(
            lengths > rule.passage_chars, min_passage_hits, rule.least_hits(lengths)
        )
        self.least_hits = min_hits.astype(np.int32)[lengths_to_segment_ids(lengths)]

        item_pos = concat_ranges(self.bounds[:-1], lengths - rule.q + 1)
        self.bits = min(24, len(item_pos).bit_length() + 5)
        slots = self._slots(self.points)[item_pos]
        self.position = item_pos[np.argsort(slots, kind="stable")].astype(np.int32)
        self.first_posting = np.zeros((1 << self.bits) + 1, np.int32)
        np.add.at(self.first_posting, slots + 1, 1)
        self.is_used = self.first_posting[1:] > 0
        np.cumsum(self.first_posting, out=self.first_posting)

    def search(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        code_points, offsets = _to_normalized_code_points(documents["text"])
        spans = [np.zeros((3, 0), np.int64)]
        for hits in self._hits(code_points):
            seeds = self._seeds(code_points, offsets, *self._opening(*hits))
            for batch_start in range(0, seeds.shape[1], _SEED_BATCH_SIZE):
                seed_batch = seeds[:, batch_start : batch_start + _SEED_BATCH_SIZE]
                spans.append(
                    _merge_spans(self._matches(code_points, offsets, *seed_batch))
                )
        start, stop, edits = _merge_spans(np.concatenate(spans, axis=1))
        doc_idx = start >> 32
        item_ids = self.items.take(_find_segment_ids(self.bounds, start & 0xFFFFFFFF))
        group_starts, _ = find_runs(doc_idx << 32 | item_ids.indices.to_numpy())
        return pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_idx[group_starts]),
                "item_id": item_ids.take(group_starts).dictionary_decode(),
                "n_passages": np.add.reduceat(stop - start, group_starts),
                "edits": np.minimum.reduceat(edits, group_starts),
            }
        )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(code_points) - self.rule.q + 1), np.uint32)
        for i in range(self.rule.q):
            hashes += code_points[i : i + len(hashes)]
            hashes *= _HASH_FACTOR
        return hashes >> np.uint32(32 - self.bits)

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(doc_pos, item_pos)`` in batches that overlap by the maximum match length."""
        slots = self._slots(code_points)
        doc_pos = np.flatnonzero(self.is_used[slots])
        posting_starts = self.first_posting[slots[doc_pos]]
        counts = self.first_posting[slots[doc_pos] + 1] - posting_starts
        overlap = self.rule.window + self.max_edits
        for batch_slice in iter_bounded_slices(counts, _HITS_AT_ONCE):
            batch_slice = slice(
                batch_slice.start,
                np.searchsorted(doc_pos, doc_pos[batch_slice.stop - 1] + overlap),
            )
            postings = concat_ranges(posting_starts[batch_slice], counts[batch_slice])
            yield np.repeat(doc_pos[batch_slice], counts[batch_slice]), self.position[
                postings
            ]

    def _opening(
        self, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hits followed by enough others in their band and window to start a match."""
        # Each band spans two strips of diagonals, so the overlap covers a match's maximum drift.
        strip_width = self.max_edits + 1
        strips = (doc_pos - item_pos) // strip_width
        is_candidate = np.zeros(len(doc_pos), bool)
        for shift in (0, 1):
            keys = (strips + shift) >> 1 << 32 | item_pos
            order = np.argsort(keys)
            keys = keys[order]
            last_hit = np.arange(len(keys)) + self.least_hits[item_pos[order]] - 1
            in_window = (
                keys.take(last_hit, mode="clip") - keys
                <= self.rule.window - self.rule.q
            )
            is_candidate[order[in_window & (last_hit < len(keys))]] = True
        return doc_pos[is_candidate], item_pos[is_candidate]

    def _seeds(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Verify hits and merge consecutive ones into ``(doc_pos, item_pos, length)`` seeds."""
        doc_idx = _find_segment_ids(offsets, doc_pos)
        q = self.rule.q
        is_exact = doc_pos + q <= offsets[doc_idx + 1]
        for i in range(q):
            is_exact &= code_points[doc_pos + i] == self.points[item_pos + i]
        hits = np.stack(
            [
                item_pos,
                doc_pos - item_pos,
                doc_idx,
                _find_segment_ids(self.bounds, item_pos),
            ]
        )
        hits = hits[:, is_exact]
        hits = hits[:, np.lexsort(hits[:2])]
        is_run_start = np.ones(hits.shape[1], bool)
        is_run_start[1:] = (np.diff(hits[0]) != 1) | np.diff(hits[1:]).any(axis=0)
        item_pos, diagonal = hits[:2, is_run_start]
        n_hits = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        return np.stack([item_pos + diagonal, item_pos, n_hits + q - 1])

    def _matches(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Extend seeds and return spans of match starts (``doc_idx << 32 | item_pos``) with edits."""
        doc_idx = _find_segment_ids(offsets, doc_pos)
        item_idx = _find_segment_ids(self.bounds, item_pos)
        seed_end = item_pos + length
        left_extension = self._reach(
            code_points, doc_pos - 1, offsets[doc_idx] - 1, item_pos - 1, -1
        )
        right_extension = self._reach(
            code_points, doc_pos + length, offsets[doc_idx + 1], seed_end, 1
        )
        starts = np.maximum(item_pos - left_extension, self.bounds[item_idx])
        ends = np.minimum(seed_end + right_extension, self.bounds[item_idx + 1])
        # Enumerate every split of each edit count between the left and right sides of the seed.
        edits, left_edits = np.tril_indices(self.max_edits + 1)
        min_lengths = np.searchsorted(
            self.rule.budget(np.arange(self.rule.window + 1)), edits
        )
        stops = (
            ends[edits - left_edits]
            - np.maximum(min_lengths[:, None], self.shortest[item_idx])
            + 1
        )
        split, seed = np.nonzero(starts[left_edits] < stops)
        doc_base = doc_idx[seed] << 32
        return np.stack(
            [
                doc_base + starts[left_edits[split], seed],
                doc_base + stops[split, seed],
                edits[split],
            ]
        )

    def _reach(
        self,
        code_points: np.ndarray,
        doc_pos: np.ndarray,
        doc_stop: np.ndarray,
        item_pos: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return how many item characters align from each position pair with 0, 1, ... edits.

        Computes banded edit distance in ``direction`` (1 or -1), up to ``doc_stop`` (exclusive).
        """
        max_edits = self.max_edits
        diagonals = np.arange(-max_edits, max_edits + 1, dtype=np.int16)[:, None]
        extension = np.zeros((max_edits + 1, len(doc_pos)), np.int64)
        active = np.arange(len(doc_pos))
        costs = np.repeat(
            np.where(diagonals < 0, max_edits + 1, diagonals), len(doc_pos), axis=1
        )
        available_chars = (doc_stop - doc_pos) * direction
        # Unrelated text exhausts the edit budget within this many rows and is then pruned.
        n_rows = max_edits + 4
        for row_start in range(0, self.rule.window, n_rows):
            rows = row_start + np.arange(n_rows)[:, None]
            columns = row_start + np.arange(-max_edits, max_edits + n_rows)[:, None]
            doc_chars = code_points.take(
                doc_pos[active] + direction * columns, mode="clip"
            )
            doc_chars[columns >= available_chars[active]] = 0
            item_chars = self.points.take(
                item_pos[active] + direction * rows, mode="clip"
            )
            n_aligned = np.zeros((max_edits + 1, len(active)), np.int16)
            for row, item_char in enumerate(item_chars):
                deletion_costs = costs[1:] + 1
                costs += doc_chars[row : row + len(diagonals)] != item_char
                np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
                costs = np.minimum.accumulate(costs - diagonals) + diagonals
                n_aligned += costs.min(axis=0) <= diagonals[max_edits:]
            extension[:, active] += n_aligned
            can_extend = n_aligned[-1] == n_rows
            active = active[can_extend]
            costs = costs.compress(can_extend, axis=1)
        return extension


def _find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort ``(start, stop, edits)`` spans and merge overlaps, keeping the minimum edit count."""
    start, stop, edits = spans[:, np.argsort(spans[0])]
    is_group_start = np.ones(len(start), bool)
    is_group_start[1:] = start[1:] >= np.maximum.accumulate(stop)[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return np.stack(
        [
            start[group_starts],
            np.maximum.reduceat(stop, group_starts),
            np.minimum.reduceat(edits, group_starts),
        ]
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    code_points, offsets = _to_normalized_code_points(texts)
    joined = code_points.tobytes().decode("utf-32-le")
    stripped = [joined[start:end].strip() for start, end in zip(offsets, offsets[1:])]
    return pa.array(stripped, pa.string())


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points and the offset of each text."""
    code_points = _build_normalization_table()[_to_code_points(texts)]
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_space = np.append(code_points == _SPACE, False)
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets] = False
    return code_points[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and others to a space."""
    normalized = (
        c.lower()[0] if c.isalnum() else " " for c in map(chr, range(0x110000))
    )
    return np.fromiter(map(ord, normalized), np.uint32)
