"""Score texts for toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernels of their distinct words. With
Nyström landmarks the SVM is linear: every word gets one score, and a sentence's margin is the
sum over its words. Logistic regression calibrates a text's sentence margins into a probability.

Adjacent word pairs are also scored as one word, to catch split insults such as ``stu pid``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rank_within_runs,
)
from pricedock.llm.frames import map_text_batches, sanitize_text
from pricedock.llm.pair_kernel import PairKernel
from pricedock.llm.shingles import compute_shingle_sets
from pricedock.llm.string_kernel import Landmarks
from pricedock.llm.word_cache import PairCache
from pricedock.llm.words import Sentences
from pricedock.session import checkpoint

_SENTENCE_WORDS = 16
# Matches a space between two single letters, as in "i d i o t".
_SPACED_LETTERS_PATTERN = r" (?=\p{L}(?!\p{L}))(?<=(?<!\p{L})\p{L} )"
# Number of highest-scoring sentences per labelled text to use as training candidates.
_N_TOP_CANDIDATES = 3
_RELABEL_ITERATIONS = 4
_N_LOGISTIC_FEATURES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated SVM whose sentence margin is ``bias`` plus the weighted word-landmark kernels."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float = 0.0
    calibration: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_per_class: int = 4000,
        n_landmarks: int = 384,
        cost: float = 1.0,
    ) -> "ToxicityModel":
        """Train on ``(doc_id, text)`` and ``(doc_id, toxic)``, where ``toxic`` is 0 or 1.

        The texts may be single sentences or whole documents. All sentences of a clean text count
        as clean; which sentences make a text toxic is inferred, as in multiple-instance learning.
        At most ``max_per_class`` texts per label are sampled by id hash, and only bounded-size
        features per text are collected to the driver. ``cost`` penalises margin violations.

        Rows with a null id or label are ignored, and an id with both labels is treated as toxic.
        If either class is missing, every score is the fraction of toxic examples, or 0.
        """
        sample, class_weights = _sample_training_data(documents, labels, max_per_class)
        if not class_weights.all():
            intercept_only = np.zeros(_N_LOGISTIC_FEATURES)
            intercept_only[0] = 50 if class_weights[1] else -50
            return cls(Landmarks([]), np.zeros(0), calibration=intercept_only)

        seed_model = cls(*_choose_landmarks(sample, n_landmarks))
        targets, candidates, sizes = _collect_features(sample, seed_model._suspects)
        candidates = candidates.reshape(-1, len(seed_model.weights) + 1)
        weights = _fit_svm(
            candidates,
            sizes // candidates.shape[1],
            targets,
            seed_model.landmarks,
            cost,
        )
        svm = cls(seed_model.landmarks, weights[:-1], weights[-1])

        targets, features, _ = _collect_features(sample, svm._evidence_lists)
        calibration = _fit_logistic(
            features.reshape(-1, _N_LOGISTIC_FEATURES), targets, class_weights[targets]
        )
        return replace(svm, calibration=calibration)

    def score(self, text: Column | str) -> Column:
        """Return the probability (0 to 1) that the full text is toxic. Null is scored as empty.

        Rows are scored independently, without a shuffle.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(self._evidence(texts) @ self.calibration).round(6))

        return map_text_batches(_collapse_spaced_letters(text), predict_proba, "double")

    def _margins(self, sentences: Sentences) -> np.ndarray:
        # A unigram is paired with the empty string, which is prepended to the vocabulary.
        unigrams = sentences.vocabulary[: sentences.halves.max(initial=-1) + 1]
        words = pa.concat_arrays([pa.array([""]), unigrams])
        return sentences.sum(self._pair_values(words, sentences.halves + 1)) + self.bias

    @cached_property
    def _pair_values(self) -> PairCache:
        return _get_pair_cache(tuple(self.landmarks.words), tuple(self.weights))

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute each text's calibration features from its clipped and shifted margins.

        The columns are the intercept, top two margins, log sum of squared margins and log length.
        """
        sentences = _split_sentences(texts)
        margins = self._margins(sentences).clip(-1, 1) + 1
        top_idx, ranks = _top_n_per_group(margins, sentences.text, 2)
        features = np.zeros((len(texts), _N_LOGISTIC_FEATURES))
        features[:, 0] = 1
        features[sentences.text[top_idx], 1 + ranks] = margins[top_idx]
        features[:, 3] = np.log1p(
            np.bincount(sentences.text, margins**2 / 4, len(texts))
        )
        features[:, 4] = np.log1p(
            np.bincount(sentences.text, sentences.lengths, len(texts)) / 100
        )
        return features

    def _evidence_lists(self, texts: pa.Array) -> pa.Array:
        features = self._evidence(texts).astype(np.float32)
        return to_list_array(
            features.ravel(), np.full(len(texts), _N_LOGISTIC_FEATURES)
        )

    def _suspects(self, texts: pa.Array) -> pa.Array:
        """Return the kernel rows of each text's top-scoring sentences, with a bias 1 appended."""
        sentences = _split_sentences(texts)
        top_idx, _ = _top_n_per_group(
            self._margins(sentences), sentences.text, _N_TOP_CANDIDATES
        )
        lengths = sentences.lengths[top_idx]
        n_features = len(self.weights) + 1
        word_ids = sentences.words[concat_ranges(sentences.starts[top_idx], lengths)]
        features = np.zeros((len(top_idx), n_features), np.float32)
        features[:, -1], sentence_idx, offset = (
            1,
            np.repeat(np.arange(len(top_idx)), lengths),
            0,
        )
        for block in self.landmarks.kernel_rows(sentences.vocabulary.take(word_ids)):
            rows, starts = np.unique(
                sentence_idx[offset : offset + len(block)], return_index=True
            )
            features[rows, :-1] += np.add.reduceat(block, starts)
            offset += len(block)
        n_candidates = np.bincount(sentences.text[top_idx], minlength=len(texts))
        return to_list_array(features.ravel(), n_features * n_candidates)


@lru_cache(maxsize=1)
def _get_pair_cache(
    landmarks: tuple[str, ...], weights: tuple[float, ...]
) -> PairCache:
    """Return the model's word-pair score cache, which each worker reuses across tasks."""
    return PairCache(PairKernel(Landmarks(list(landmarks)), np.array(weights)))


def _split_sentences(texts: pa.Array) -> Sentences:
    return Sentences.of(texts, _SENTENCE_WORDS, pairs=True).without_repeats()


def _collapse_spaced_letters(text: Column | str) -> Column:
    return F.regexp_replace(sanitize_text(text), _SPACED_LETTERS_PATTERN, "")


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified training sample and its class weights (inverse sampling rates).

    Near-duplicates are removed; otherwise every word of a heavily duplicated text would appear
    predictive of its label.
    """
    labelled = checkpoint(
        labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
    )
    counts = dict(labelled.groupBy("toxic").count().collect())
    class_sizes = np.array([counts.get(label, 0) for label in (0, 1)])
    clean, toxic = (
        labelled.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy(
            "toxic",
            map_text_batches("text", _compute_min_hashes, "long").alias("family"),
        )
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select(
            "toxic",
            "first.doc_id",
            _collapse_spaced_letters("first.text").alias("text"),
        )
        .repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )
    return checkpoint(sample), class_sizes / class_sizes.clip(1, max_per_class)


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    shingles, sizes = compute_shingle_sets(texts, 5)
    min_hashes = np.append(shingles.view(np.int64), 0)[lengths_to_offsets(sizes)[:-1]]
    return pa.array(min_hashes, mask=sizes == 0)


def _choose_landmarks(
    sample: DataFrame, n_landmarks: int
) -> tuple[Landmarks, np.ndarray]:
    """Select landmark words and derive their initial weights from their toxicity lift.

    Half are the words most strongly associated with toxic texts. The rest are hard negatives:
    benign words most easily confused with those, so that the SVM can learn to separate the two.
    """
    n_toxic, n_texts = sample.selectExpr("sum(toxic)", "count(*)").first()
    prior = f"({n_toxic} / {n_texts})"
    word_stats = checkpoint(
        sample.select(
            "toxic",
            F.explode(map_text_batches("text", _get_distinct_words, "array<string>")),
        )
        .groupBy(F.col("col").alias("word"))
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .selectExpr(
            "word",
            "n - toxic AS clean",
            # The toxic rate among texts containing the word is smoothed towards the overall rate.
            f"((toxic + {prior} * 4) / (n + 4) - {prior}) / (1 - {prior}) AS lift",
            f"(toxic - n * {prior}) / sqrt(n) * abs(lift) AS certainty",
        )
    )
    positives = (
        word_stats.where("lift > 0")
        .orderBy(F.desc("certainty"), "word")
        .take(n_landmarks // 2)
    )
    toxic_landmarks = Landmarks([row.word for row in positives])
    lifts = np.array([row.lift for row in positives])
    similarity = map_text_batches(
        "word", lambda batch: pa.array(toxic_landmarks.weighted(batch, lifts)), "double"
    )
    hard_negatives = (
        word_stats.where(
            (F.col("clean") > 0) & ~F.col("word").isin(toxic_landmarks.words)
        )
        .select("word", F.round(similarity**2 * F.sqrt("clean"), 6).alias("harm"))
        .orderBy(F.desc("harm"), "word")
        .take(n_landmarks - len(positives))
    )
    landmarks = Landmarks(toxic_landmarks.words + [row.word for row in hard_negatives])
    return landmarks, np.pad(lifts**2, (0, len(hard_negatives)))


def _get_distinct_words(texts: pa.Array) -> pa.Array:
    sentences = Sentences.of(texts, _SENTENCE_WORDS)
    text_word_keys = np.unique(
        np.repeat(sentences.text, sentences.lengths) << 32 | sentences.words
    )
    words = sentences.vocabulary.take(text_word_keys & 0xFFFFFFFF)
    return to_list_array(words, np.bincount(text_word_keys >> 32, minlength=len(texts)))


def _collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the labels, flattened features and per-text feature counts in ``doc_id`` order."""
    features = map_text_batches("text", featurize, "array<float>").alias("numbers")
    table = sample.select("doc_id", "toxic", features).toArrow().sort_by("doc_id")
    return table["toxic"].to_numpy(), *flatten_list_array(table["numbers"])


def _fit_svm(
    features: np.ndarray,
    n_candidates: np.ndarray,
    targets: np.ndarray,
    landmarks: Landmarks,
    cost: float,
) -> np.ndarray:
    """Fit weights for the kernel ``features`` by minimising the squared hinge loss.

    A toxic text's highest-scoring sentence is labelled toxic, as are any of its other sentences
    with a positive margin in the previous iteration. The rest are unlabelled and excluded.
    """
    whitening = np.pad(landmarks.whitening(), (0, 1))
    # Scale the intercept feature so that the bias is barely regularised.
    whitening[-1, -1] = 10
    text_idx = np.repeat(np.arange(len(n_candidates)), n_candidates)
    signs = np.where(targets[text_idx], 1.0, -1.0)
    train_mask = signs < 0
    train_mask[lengths_to_offsets(n_candidates)[:-1][n_candidates > 0]] = True
    weights = np.zeros(whitening.shape[1])
    for _ in range(_RELABEL_ITERATIONS):
        weights = _minimize_newton(
            features,
            whitening,
            weights,
            _make_squared_hinge_loss(signs, cost * train_mask),
            1.0,
        )
        margins = features @ (whitening @ weights).astype(np.float32)
        train_mask = (signs < 0) | (margins > 0)
        train_mask[_top_n_per_group(margins, text_idx, 1)[0]] = True
    return whitening @ weights


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    sample_weights = sample_weights / sample_weights.mean()

    def log_loss(logits: np.ndarray) -> tuple[np.ndarray, ...]:
        probs = _sigmoid(logits)
        terms = (
            np.logaddexp(0, logits) - targets * logits,
            probs - targets,
            probs * (1 - probs),
        )
        return tuple(sample_weights * term for term in terms)

    return _minimize_newton(
        features,
        np.eye(_N_LOGISTIC_FEATURES),
        np.zeros(_N_LOGISTIC_FEATURES),
        log_loss,
        0.1,
    )


def _make_squared_hinge_loss(signs: np.ndarray, costs: np.ndarray) -> Callable:
    def squared_hinge_loss(scores: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - signs * scores, 0)
        return costs * slack**2, -2 * costs * signs * slack, 2 * costs * (slack > 0)

    return squared_hinge_loss


def _minimize_newton(
    features: np.ndarray,
    basis: np.ndarray,
    weights: np.ndarray,
    loss_fn: Callable,
    ridge: float,
) -> np.ndarray:
    """Minimise the sum of ``loss_fn(features @ basis @ weights)`` plus ``ridge / 2 * |weights|²``.

    ``loss_fn`` returns per-sample losses and their first and second derivatives. A backtracking
    line search halves each Newton step until the objective improves.
    """

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, grads, curvatures = loss_fn(
            (features @ (basis @ point).astype(features.dtype)).astype(float)
        )
        return losses.sum() + ridge / 2 * point @ point, grads, curvatures

    for _ in range(50):
        objective, grads, curvatures = evaluate(weights)
        weighted_rows = features[curvatures > 0]
        weighted_rows *= np.sqrt(curvatures[curvatures > 0, None])
        gradient = basis.T @ (grads.astype(features.dtype) @ features) + ridge * weights
        hessian = basis.T @ (weighted_rows.T @ weighted_rows) @ basis + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        trials = (weights - step / 2**halvings for halvings in range(12))
        next_weights = next(
            (point for point in trials if evaluate(point)[0] < objective * (1 - 1e-5)),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights


def _top_n_per_group(
    values: np.ndarray, groups: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 0-based ranks of each group's top ``n`` values, ordered by group."""
    order = np.lexsort((-values, groups))
    ranks = rank_within_runs(groups[order])
    return order[ranks < n], ranks[ranks < n]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
