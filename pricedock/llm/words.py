"""Tokenize texts into sentences of dictionary-encoded words."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricedock.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    rank_within_runs,
    find_runs,
)

_SENTENCE_END_PATTERN = r"[.!?…。！？]\P{L}*$"


@dataclass(frozen=True)
class Sentences:
    """Whitespace-tokenized text, normalized to lowercase letters: ``I.d-iot!`` is ``idiot``."""

    vocabulary: pa.Array
    # Vocabulary index of each word in the texts.
    words: np.ndarray
    # Per sentence: the offset of its first word and the index of its source text.
    starts: np.ndarray
    text: np.ndarray
    # With bigrams: the two word indices of each vocabulary entry. The second is -1 for a unigram.
    halves: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array, max_words: int, pairs: bool = False) -> "Sentences":
        """Split texts into sentences at terminal punctuation, newlines, or after ``max_words``.

        With ``pairs``, also add each bigram as a single word, even across a ``max_words`` split.
        """
        lines = pc.split_pattern(texts, "\n")
        line_tokens = pc.utf8_split_whitespace(lines.flatten())
        tokens = line_tokens.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"\P{L}+", ""
        )
        encoded = normalized.dictionary_encode()
        is_sentence_end = pc.match_substring_regex(
            tokens.dictionary, _SENTENCE_END_PATTERN
        )

        token_ids = tokens.indices.to_numpy()
        is_word = (pc.binary_length(normalized).to_numpy() > 0)[token_ids]
        line_ids = lengths_to_segment_ids(line_tokens.value_lengths().to_numpy())
        sentence_ids = (
            line_ids
            + lengths_to_offsets(
                is_sentence_end.to_numpy(zero_copy_only=False)[token_ids]
            )[:-1]
        )
        starts = np.flatnonzero(
            rank_within_runs(sentence_ids[is_word]) % max_words == 0
        )
        text_ids = lengths_to_segment_ids(lines.value_lengths().to_numpy())[
            line_ids[is_word][starts]
        ]
        unigrams = cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[token_ids[is_word]],
            starts,
            text_ids,
        )
        return (
            unigrams._joining(np.flatnonzero(np.diff(sentence_ids[is_word]) == 0))
            if pairs
            else unigrams
        )

    def _joining(self, bigram_starts: np.ndarray) -> "Sentences":
        """After each position in ``bigram_starts``, insert that word concatenated with the next."""
        vocabulary = self.vocabulary.cast(pa.string())
        word_pairs = np.column_stack(
            [self.words[bigram_starts], self.words[bigram_starts + 1]]
        )
        # Paired words are contiguous in memory, so dropping every other offset concatenates them.
        _, offsets, data_buffer = vocabulary.take(word_pairs.ravel()).buffers()
        offsets = np.frombuffer(offsets, np.int32, word_pairs.size + 1)[::2].copy()
        bigrams = pa.StringArray.from_buffers(
            len(bigram_starts), pa.py_buffer(offsets), data_buffer
        )
        encoded = pa.concat_arrays([vocabulary, bigrams]).dictionary_encode()
        bigram_ids = encoded.indices.to_numpy()[len(vocabulary) :]
        parts = np.empty((len(encoded.dictionary), 2), np.int64)
        parts[:, 0][bigram_ids], parts[:, 1][bigram_ids] = word_pairs.T
        parts[: len(vocabulary), 0], parts[: len(vocabulary), 1] = (
            np.arange(len(vocabulary)),
            -1,
        )
        words = np.insert(self.words, bigram_starts + 1, bigram_ids)
        starts = self.starts + np.searchsorted(bigram_starts, self.starts)
        return Sentences(encoded.dictionary, words, starts, self.text, parts)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def without_repeats(self) -> "Sentences":
        """Deduplicate the words within each sentence."""
        keys = np.sort(lengths_to_segment_ids(self.lengths) << 32 | self.words)
        keys = keys[find_runs(keys)[0]]
        return replace(self, words=keys & 0xFFFFFFFF, starts=find_runs(keys >> 32)[0])

    def sum(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` per sentence, given one scalar or vector per vocabulary entry."""
        return np.add.reduceat(word_values[self.words], self.starts)


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and padded lengths."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    joined = pc.binary_join(to_list_array(padded, [len(padded)]), "")[0].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return code_points, pc.utf8_length(words).to_numpy().astype(np.int64) + 2
