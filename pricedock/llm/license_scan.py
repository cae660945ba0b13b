"""Detect licence notices using a positional index of their rarest words.

Each template is indexed by its anchor, the key phrase word with the lowest document frequency.
Files are checked only where an anchor occurs. The template's other words are then matched at their
offsets from the anchor: key phrases first, then individual words from rarest to most common.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_struct_array,
)
from pricedock.llm.frames import map_text_batches
from pricedock.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

_RESULT_SCHEMA = (
    "struct<n_words long, matches array<struct<start long, template int, label string, "
    "score double>>>"
)
# Byte translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word IDs, with the ranges of its key phrases, rarest phrase first."""

    words: np.ndarray
    weights: np.ndarray
    anchor: int
    key_phrases: list[range]


class LicenseIndex:
    """Templates whose words are weighted by inverse document frequency in a corpus."""

    def __init__(
        self,
        documents: DataFrame,
        templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    ):
        """Compute template word document frequencies in one small aggregation over all rows."""
        self.labels = pa.array([template.label for template in templates], pa.string())
        parsed = [_parse_template(template.wording) for template in templates]
        vocabulary = sorted({word for words, _ in parsed for word in words})
        self.vocabulary = pa.array(vocabulary, pa.string())

        distinct_ids = map_text_batches(
            "text", lambda texts: self._read(texts).distinct_words(), "array<int>"
        )
        counts = dict(
            documents.select(F.explode(distinct_ids)).groupBy("col").count().collect()
        )
        doc_frequencies = np.array(
            [counts.get(word_id, 0) for word_id in range(len(vocabulary))]
        )
        idf = 1 + np.log((1 + documents.count()) / (1 + doc_frequencies))

        self.patterns = []
        for words, phrases in parsed:
            word_ids = pc.index_in(words, self.vocabulary).to_numpy()
            weights = idf[word_ids] / idf[word_ids].sum()
            phrases.sort(key=lambda phrase: -weights[phrase].max())
            anchor = max(phrases[0], key=weights.__getitem__)
            self.patterns.append(_CompiledTemplate(word_ids, weights, anchor, phrases))

    def scan(self, text: Column | str, min_score: float = 0.6, slop: int = 3) -> Column:
        """Return a struct column with the full text's ``n_words`` and ``matches``, in text order.

        Text is tokenised on non-alphanumeric ASCII characters, with A-Z lowercased. Each match has
        the ``template`` index, its ``label``, the zero-based word offset of its rarest key phrase
        (``start``), and a ``score`` of at least ``min_score``. The score is the weighted fraction
        of template words found within ``slop`` words of their expected position, which allows for
        insertions and deletions. Null and empty texts have no words and no matches. Rows are
        scanned independently, without a shuffle.
        """

        def scan_texts(texts: pa.Array) -> pa.Array:
            files = self._read(texts)
            hits = [
                files.matches(pattern, min_score, slop) for pattern in self.patterns
            ]
            template_ids = lengths_to_segment_ids(
                [len(starts) for starts, _ in hits]
            ).astype(np.int32)
            starts, scores = map(np.concatenate, zip(*hits))
            order = np.argsort(starts, kind="stable")
            file_ids = files.file_at(starts[order])
            matches = to_struct_array(
                start=starts[order] - files.bounds[file_ids],
                template=template_ids[order],
                label=self.labels.take(template_ids[order]),
                score=scores[order],
            )
            matches_by_file = to_list_array(
                matches, np.bincount(file_ids, minlength=len(texts))
            )
            return to_struct_array(
                n_words=np.diff(files.bounds), matches=matches_by_file
            )

        return map_text_batches(text, scan_texts, _RESULT_SCHEMA)

    def _read(self, texts: pa.Array) -> "_Files":
        words, bounds = _tokenize(texts)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        return _Files(word_ids, bounds, len(self.vocabulary))


class _Files:
    """Concatenated word IDs for a batch of files, with a positional index of template words."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, vocab_size: int):
        self.words, self.bounds = words, bounds
        vocab_positions = np.flatnonzero(words >= 0)
        self.positions = vocab_positions[
            np.argsort(words[vocab_positions], kind="stable")
        ]
        self.first_position = lengths_to_offsets(
            np.bincount(words[vocab_positions], minlength=vocab_size)
        )

    def file_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def distinct_words(self) -> pa.Array:
        """Return the distinct template word IDs in each file."""
        pairs = np.unique(
            self.file_at(self.positions) << 32 | self.words[self.positions]
        )
        counts = np.bincount(pairs >> 32, minlength=len(self.bounds) - 1)
        return to_list_array(pairs.astype(np.int32), counts)

    def matches(
        self, pattern: _CompiledTemplate, min_score: float, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start position of the first key phrase and the score for each match."""
        anchor_id = pattern.words[pattern.anchor]
        anchors = self.positions[
            self.first_position[anchor_id] : self.first_position[anchor_id + 1]
        ]
        for phrase_index, phrase in enumerate(pattern.key_phrases):
            anchors = anchors[
                self._holds(pattern, phrase, anchors, slop if phrase_index else 0)
            ]
        scores = np.ones(len(anchors))
        for word_index in np.argsort(-pattern.weights):
            if not len(anchors):
                break
            is_missing = ~self._holds(
                pattern, range(word_index, word_index + 1), anchors, slop
            )
            scores -= pattern.weights[word_index] * is_missing
            anchors = anchors[scores >= min_score]
            scores = scores[scores >= min_score]
        return anchors - pattern.anchor + pattern.key_phrases[0].start, scores

    def _holds(
        self, pattern: _CompiledTemplate, phrase: range, anchors: np.ndarray, slop: int
    ) -> np.ndarray:
        """Check each anchor's file for the phrase within ``slop`` words of its expected offset."""
        file_ids = self.file_at(anchors)[:, None]
        starts = (
            anchors[:, None]
            - pattern.anchor
            + phrase.start
            + np.arange(-slop, slop + 1)
        )
        is_match = (starts >= self.bounds[file_ids]) & (
            starts + len(phrase) <= self.bounds[file_ids + 1]
        )
        for offset, word_id in enumerate(pattern.words[phrase]):
            is_match &= self.words.take(starts + offset, mode="clip") == word_id
        return is_match.any(axis=1)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offsets into it."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _parse_template(template_text: str) -> tuple[list[str], list[range]]:
    words, bounds = _tokenize(pa.array(re.split(r"[][]", template_text)))
    phrases = [
        range(start, end)
        for start, end in zip(bounds[1::2], bounds[2::2])
        if start < end
    ]
    if not phrases:
        raise ValueError(
            f"the template {template_text!r} has no key phrase in brackets"
        )
    return words.to_pylist(), phrases
