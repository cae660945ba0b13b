"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over the character n-grams of words. A document is modelled as a
mixture: each short span of words is drawn from one language, with per-document mixture weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
    to_struct_array,
)
from pricedock.llm.frames import map_text_batches, iter_batch_slices, sanitize_text
from pricedock.llm.words import Sentences, to_padded_code_points

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "struct<lang string, score double, familiarity double, "
    "mixture array<struct<lang string, share double>>>"
)
_MAX_NGRAM_LENGTH = 5
_SPAN_WORDS = 4
# Caps the model matrix at 16 MB, split evenly across languages.
_MAX_MATRIX_CELLS = 1 << 22
_MAX_SLOTS = 1 << 18
_MAX_LANGUAGES = 512
# Interpolation weight of the mean distribution, so an unseen n-gram cannot rule out a language.
_SMOOTHING = 0.01
_EM_MAX_ITERATIONS = 20
_EM_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by language and hashed n-gram, with a mask of common n-grams."""

    languages: list[str]
    log_probabilities: np.ndarray
    is_common: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageModel":
        """Fit on n-gram counts from each row's full ``text``, ignoring rows with a null ``lang``.

        Counts are pre-aggregated per task, so each task shuffles at most one model-sized matrix.
        """
        labelled = documents.where(F.col("lang").isNotNull())
        labels = (
            labelled.select(F.col("lang").cast("string"))
            .distinct()
            .limit(_MAX_LANGUAGES + 1)
        )
        languages = sorted(label for (label,) in labels.collect())
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
        shape = len(languages), min(
            _MAX_SLOTS, _MAX_MATRIX_CELLS // max(1, len(languages))
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape)
            for batch in batches:
                for rows in (
                    batch[row_slice] for row_slice in iter_batch_slices(batch["text"])
                ):
                    _accumulate_ngram_counts(
                        counts, rows["text"], rows["language"].to_numpy()
                    )
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

        language_array = F.lit(languages).cast("array<string>")
        language_id = F.array_position(language_array, F.col("lang").cast("string")) - 1
        totals = (
            labelled.select(
                sanitize_text("text").alias("text"), language_id.alias("language")
            )
            .mapInArrow(count_ngrams, "cell long, n double")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros(shape)
        counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        has_ngrams = counts.any(axis=1)
        probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
        mean_probs = probs.sum(axis=0) / max(1, len(probs))
        background = np.where(mean_probs > 0, mean_probs, 1)
        log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING * background).astype(
            np.float32
        )
        # A large corpus fills every hash slot, but most stay far below the uniform probability.
        return cls(
            list(compress(languages, has_ngrams)),
            log_probs,
            mean_probs * len(mean_probs) >= 1,
        )

    def identify(self, text: Column | str, penalty: float = 2.0) -> Column:
        """Return a struct column describing the languages of the full text, without a shuffle.

        ``mixture`` lists the selected languages, ordered by descending ``share`` and then by name;
        ``lang`` is the top language and ``score`` its share. Another language is selected only if
        it raises the log likelihood by more than ``penalty * log(1 + spans)``. ``familiarity`` is
        the fraction of the text's n-grams that were common in training. If the text is null or has
        no letters, or the model has no languages, the result is ``und`` with zero scores and an
        empty mixture.
        """
        return map_text_batches(
            text, lambda texts: self._identify(texts, penalty), _RESULT_SCHEMA
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        spans = Sentences.of(texts, _SPAN_WORDS)
        word_ids, slots = _hash_ngrams(spans.vocabulary, len(self.is_common))

        def sum_by_span(ngram_weights: np.ndarray | None) -> np.ndarray:
            return spans.sum(
                np.bincount(word_ids, ngram_weights, len(spans.vocabulary))
            )

        # The last column represents the undetermined language.
        shares = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            # Each letter appears in n-grams of every length, so scale down to avoid overcounting.
            log_probs = np.stack(
                [sum_by_span(row[slots]) for row in self.log_probabilities], axis=1
            )
            likelihoods = np.exp(
                (log_probs - log_probs.max(axis=1, keepdims=True)) / _MAX_NGRAM_LENGTH
            )
            run_starts, n_spans = find_runs(spans.text)
            shares[spans.text[run_starts], :-1] = _select_languages(
                likelihoods + 1e-30, n_spans, penalty
            )

        labels = pa.array([*self.languages, UNDETERMINED])
        ranked = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, ranked, axis=1).clip(max=1)
        selected = shares > 0
        n_common = np.bincount(
            spans.text, sum_by_span(self.is_common[slots]), len(texts)
        )
        n_ngrams = np.bincount(spans.text, sum_by_span(None), len(texts))
        mixture = to_struct_array(
            lang=labels.take(ranked[selected]), share=shares[selected]
        )
        return to_struct_array(
            lang=labels.take(
                np.where(selected[:, 0], ranked[:, 0], len(self.languages))
            ),
            score=shares[:, 0],
            familiarity=n_common / np.maximum(n_ngrams, 1),
            mixture=to_list_array(mixture, selected.sum(axis=1)),
        )


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_share: float = 0.4,
    min_familiarity: float = 0.3,
) -> DataFrame:
    """Keep rows, unchanged, whose text is confidently identified as mainly one known language.

    Drop null texts, texts without letters, texts in an unknown script and texts in which no
    language reaches ``min_share``. If the model has no languages, keep any text with a letter.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    is_confident = (prediction["score"] >= min_share) & (
        prediction["familiarity"] >= min_familiarity
    )
    return documents.where(is_confident & (F.size(prediction["mixture"]) > 0))


def _select_languages(
    likelihoods: np.ndarray, n_spans: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each document's mixture weights after greedy forward selection of languages.

    Languages are added in descending order of their share in the full mixture, until the gain in
    log likelihood no longer exceeds the penalty.
    """
    n_documents = len(n_spans)
    n_languages = likelihoods.shape[1]
    full_mixture, _ = _estimate_mixture(
        likelihoods, n_spans, np.ones((n_documents, n_languages))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=1, kind="stable"), axis=1)
    shares = np.zeros_like(full_mixture)
    thresholds = np.full(n_documents, -np.inf)
    active_docs = np.arange(n_documents)
    for n_selected in range(1, n_languages + 1):
        initial_shares = full_mixture[active_docs] * (ranks[active_docs] < n_selected)
        candidate_shares, log_likelihoods = _estimate_mixture(
            likelihoods, n_spans[active_docs], initial_shares
        )
        accepted = log_likelihoods > thresholds[active_docs]
        likelihoods = likelihoods[np.repeat(accepted, n_spans[active_docs])]
        active_docs = active_docs[accepted]
        shares[active_docs] = candidate_shares[accepted]
        thresholds[active_docs] = log_likelihoods[accepted] + penalty * np.log1p(
            n_spans[active_docs]
        )
    return shares


def _estimate_mixture(
    likelihoods: np.ndarray, n_spans: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-document mixture weights and log likelihoods via expectation-maximisation.

    Convergence is checked per document, so results do not depend on the rest of the batch.
    """
    shares = shares / shares.sum(axis=1, keepdims=True)
    active_docs = np.arange(len(shares))
    active_likelihoods = likelihoods
    for _ in range(_EM_MAX_ITERATIONS):
        counts = n_spans[active_docs]
        posteriors = active_likelihoods * np.repeat(shares[active_docs], counts, axis=0)
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        updated = (
            np.add.reduceat(posteriors, lengths_to_offsets(counts)[:-1])
            / counts[:, None]
        )
        unconverged = np.abs(updated - shares[active_docs]).max(axis=1) > _EM_TOLERANCE
        shares[active_docs] = updated
        active_docs = active_docs[unconverged]
        active_likelihoods = active_likelihoods[np.repeat(unconverged, counts)]
    span_likelihoods = np.einsum(
        "sl,sl->s", likelihoods, np.repeat(shares, n_spans, axis=0)
    )
    return shares, np.add.reduceat(
        np.log(span_likelihoods), lengths_to_offsets(n_spans)[:-1]
    )


def _accumulate_ngram_counts(
    counts: np.ndarray, texts: pa.Array, language_ids: np.ndarray
) -> None:
    for language_id in np.unique(language_ids):
        spans = Sentences.of(texts.filter(language_ids == language_id), _SPAN_WORDS)
        word_ids, slots = _hash_ngrams(spans.vocabulary, counts.shape[1])
        word_counts = np.bincount(spans.words, minlength=len(spans.vocabulary))
        counts[language_id] += np.bincount(
            slots, word_counts[word_ids], counts.shape[1]
        )


def _hash_ngrams(vocabulary: pa.Array, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and hash slot of each n-gram (n >= 2), including word boundaries."""
    code_points, lengths = to_padded_code_points(vocabulary)
    word_ids = lengths_to_segment_ids(lengths)
    hashes = mix64(code_points)
    ngram_word_ids, slots = [], []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + code_points[offset:])
        in_same_word = word_ids[offset:] == word_ids[:-offset]
        ngram_word_ids.append(word_ids[offset:][in_same_word])
        slots.append((hashes[in_same_word] % np.uint64(n_slots)).view(np.int64))
    return np.concatenate(ngram_word_ids), np.concatenate(slots)
