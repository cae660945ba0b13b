"""Toxicity model tests. All insults and sentences are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricedock.llm import pair_kernel, string_kernel
from pricedock.llm.pair_kernel import PairKernel
from pricedock.llm.string_kernel import Landmarks
from pricedock.llm.toxicity import ToxicityModel
from pricedock.llm.word_cache import PairCache
from pricedock.llm.words import Sentences
from tests.comparing import evaluate, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, create_documents_df, words

INSULTS = ["stupid", "idiot", "worthless", "pathetic"]
VOCABULARY = words(random.Random(0), 400)
LABELS = "doc_id long, toxic int"


def sentence(seed: int, *inserted: str) -> str:
    rng = random.Random(seed)
    tokens = [*rng.choices(VOCABULARY, k=rng.randint(4, 12)), *inserted]
    return " ".join(rng.sample(tokens, len(tokens))) + "."


def brute_force_kernel(a: str, b: str) -> float:
    def extract_features(word: str) -> Counter:
        word, features = f" {word} ", Counter()
        for i, j, k in combinations(range(len(word)), 3):
            features[word[i] + word[j] + word[k]] += 0.7 ** (k - i - 2) * (k - i < 6)
        return features

    def dot(x: str, y: str) -> float:
        return sum(
            weight * extract_features(y)[key]
            for key, weight in extract_features(x).items()
        )

    return (dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5) ** 3


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    toxic = {n: sentence(n, INSULTS[n % 4]) for n in range(200)}
    clean = {
        n: " ".join(map(sentence, range(n, n + 1 + n % 3))) for n in range(200, 900)
    }
    labels = [(n, int(n in toxic)) for n in range(900)] + [
        (None, 1),
        (-5, None),
        (0, 1),
        (9999, 1),
    ]
    documents_df = create_documents_df(
        spark, [*(toxic | clean).items(), *EDGE_CASE_ROWS], "toxic", "word"
    )
    return ToxicityModel.fit(
        documents_df, create_df(spark, labels, LABELS), max_per_class=500
    )


def test_kernel_matches_brute_force():
    landmarks = ["stupid", "banana", "é字é", "a"]
    tokens = ["stuupid", "anana", "é字", "zzz", "a"]
    actual = Landmarks(landmarks).weighted(pa.array(tokens), np.eye(4))
    expected = [
        [brute_force_kernel(word, landmark) for landmark in landmarks]
        for word in tokens
    ]
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


@pytest.mark.parametrize(
    "letters", ["ab", "stupidé字𐐨", "".join(map(chr, range(0x4E00, 0x4F00)))]
)
def test_pair_kernel_matches_kernel_of_concatenated_words(letters, monkeypatch):
    rng = random.Random(1)
    lengths = [*range(9), 21, 22, 23, 44, 70] * 3
    tokens = ["".join(rng.choices(letters, k=n)) for n in lengths] + ["a" * 22, "zz"]
    landmarks = Landmarks(sorted({*tokens[:-1], "a" * 44}))
    weights = np.random.default_rng(0).normal(size=len(landmarks.words))
    pairs = np.array(list(np.ndindex(len(tokens), len(tokens))))
    monkeypatch.setattr(pair_kernel, "_PRODUCTS_OF_WORDS", 30 * len(weights))

    values = PairKernel(landmarks, weights)(pa.array(tokens), pairs)

    concatenated = pa.array([tokens[left] + tokens[right] for left, right in pairs])
    assert values == pytest.approx(landmarks.weighted(concatenated, weights), abs=1e-5)


def test_margins_include_all_pairs_without_embedding_each_pair(monkeypatch):
    landmarks = Landmarks(INSULTS + VOCABULARY[:21])
    weights = np.linspace(1, -1, 25)
    sentences = Sentences.of(pa.array(map(sentence, range(2000))), 16, pairs=True)
    expected = sentences.sum(landmarks.weighted(sentences.vocabulary, weights))
    embedded, embed = [], string_kernel._embed
    monkeypatch.setattr(
        string_kernel, "_embed", lambda tokens: embedded.extend(tokens) or embed(tokens)
    )

    margins = ToxicityModel(landmarks, weights)._margins(sentences)

    assert margins == pytest.approx(expected, abs=1e-5)
    assert len(embedded) <= len(VOCABULARY) < len(sentences.vocabulary) / 20


@pytest.mark.parametrize("slot_bits", [2, 22])
def test_pair_cache_returns_correct_values_for_cached_pairs(slot_bits):
    def compute(tokens: pa.Array, pairs: np.ndarray) -> np.ndarray:
        n_misses.append(len(pairs))
        return tokens.cast(pa.int64()).to_numpy()[pairs] @ [10, 1]

    n_misses = []
    pairs = np.array(list(np.ndindex(10, 10)))
    cache = PairCache(compute, slot_bits)

    assert cache(pa.array(list("0123456789")), pairs).tolist() == list(range(100))
    assert cache(pa.array(list("9876543210")), pairs).tolist() == list(
        range(99, -1, -1)
    )
    assert n_misses == [100, max(100 - 2**slot_bits, 0)]


def test_frequent_words_stay_cached_while_rare_words_are_evicted(monkeypatch):
    def spy_add(index, rows, windows, *args):
        n_windows.append(len(windows))
        original_add(index, rows, windows, *args)

    landmarks = Landmarks(INSULTS + VOCABULARY[:20])
    weights = np.linspace(1, -1, 24)
    n_windows = []
    original_add = pair_kernel._Index.add
    monkeypatch.setattr(pair_kernel._Index, "add", spy_add)
    monkeypatch.setattr(pair_kernel, "_PRODUCTS_OF_WORDS", 16 * len(weights))
    kernel = PairKernel(landmarks, weights)
    pairs = np.array([(n % 4, n) for n in range(24)])
    for start in range(0, 200, 10):
        tokens = INSULTS + VOCABULARY[start : start + 20]
        expected = landmarks.weighted(
            pa.array([tokens[a] + tokens[b] for a, b in pairs]), weights
        )
        assert kernel(pa.array(tokens), pairs) == pytest.approx(expected, abs=1e-5)

    n_windows.clear()
    pairs = np.array(list(np.ndindex(4, 4)))
    kernel(pa.array(INSULTS[::-1]), pairs)

    assert sum(n_windows) == len(pairs), "only the seams are looked up"


def test_pair_kernel_handles_landmarks_with_many_subsequences():
    letters = [chr(code_point) for code_point in range(0x4E00, 0x5E00)]
    halves = [
        "".join(letters[start : start + 16]) for start in range(0, len(letters), 16)
    ]
    pairs = np.arange(len(halves)).reshape(-1, 2)
    landmarks = Landmarks([halves[left] + halves[right] for left, right in pairs])
    weights = np.linspace(1, -1, len(pairs))

    values = PairKernel(landmarks, weights)(pa.array(halves), pairs)

    assert values == pytest.approx(weights, abs=1e-5)


def test_pair_cache_rarely_evicts_below_capacity():
    def compute(tokens: pa.Array, pairs: np.ndarray) -> np.ndarray:
        n_misses.append(len(pairs))
        return pairs @ [100, 1]

    n_misses = []
    pairs = np.array(list(np.ndindex(100, 100)))
    cache = PairCache(compute, 16)
    tokens = pa.array(map(str, range(100)))
    for batch in np.split(pairs, 100):
        cache(tokens, batch)

    assert cache(tokens, pairs).tolist() == list(range(10_000))
    assert n_misses[-1] < 100


@pytest.mark.parametrize("slot_bits", [2, 4])
def test_pair_cache_returns_correct_values_when_word_ids_are_exhausted(slot_bits):
    def compute(tokens: pa.Array, pairs: np.ndarray) -> np.ndarray:
        return tokens.cast(pa.int64()).to_numpy()[pairs] @ [10, 1]

    cache, start = PairCache(compute, slot_bits), 0
    for n_words in [40_000, 40_000, 140_000, 60_000, 60_000]:
        tokens, start = (
            pa.array(map(str, range(start, start + n_words))),
            start + n_words,
        )
        pairs = np.column_stack([np.arange(n_words), np.zeros(n_words, int)])
        for _ in range(2):
            assert np.array_equal(cache(tokens, pairs), compute(tokens, pairs))


def test_whitened_features_reproduce_the_kernel_on_the_landmarks():
    landmarks = Landmarks(["stupid", "stupidity", "idiot", "idiom"])
    kernel = landmarks.weighted(pa.array(landmarks.words), np.eye(4))
    features = kernel @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel, abs=1e-5)


def test_classifies_unseen_sentences(spark, model):
    label_by_text = {
        sentence(n, *INSULTS[n % 8 : n % 8 + 1]): n % 8 < 4 for n in range(2000, 2200)
    }
    scores = evaluate(spark, model.score("value"), label_by_text)
    assert {text: score >= 0.3 for text, score in scores.items()} == label_by_text


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "s.t.u.p.i.d",
        "I D I O T",
        "stuupid",
        "idiiot",
        "worthxless",
        "pa-thettic!",
    ]
    scores = evaluate(
        spark, model.score("value"), [sentence(3000, word) for word in obfuscated]
    )
    assert min(scores.values()) >= 0.3, scores


def test_detects_insults_split_by_a_space(spark, model):
    split_insults = [
        f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    texts = [sentence(3000, insult) for insult in split_insults]
    # Long sentences are scored in chunks, and the space may fall on a chunk boundary.
    texts += [
        " ".join([*VOCABULARY[:i], "stu pid", *VOCABULARY[i:20]]) for i in range(20)
    ]
    scores = evaluate(spark, model.score("value"), texts)
    assert min(scores.values()) >= 0.3, scores


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = " ".join(map(sentence, range(4000, 4300)))
    scores = evaluate(
        spark,
        model.score("value"),
        [*EDGE_CASE_TEXTS, long_text, f"{long_text} Stupid idiot."],
    )
    assert all(0 <= scores[text] < 0.3 for text in [*EDGE_CASE_TEXTS, long_text])
    assert scores[f"{long_text} Stupid idiot."] > scores[long_text]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = ToxicityModel.fit(
        create_documents_df(spark, [(1, "text")]), create_df(spark, labels, LABELS)
    )
    assert set(evaluate(spark, model.score("value"), [None, "any text"]).values()) == {
        expected
    }
