import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from pricedock.llm import decontamination
from pricedock.llm.decontamination import MatchRule, decontaminate, find_contamination
from tests.comparing import assert_same_rows, create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_DEDUPLICATED,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
)

SMALL_RULE = MatchRule(passage_chars=40, min_chars=16, error_rate=0.15, q=4)


def compute_edit_distances(item: str, text: str) -> Iterator[np.ndarray]:
    """For each substring length from 1, yield the minimum edit distance per offset (full DP)."""
    item_chars = np.array(list(item), "U1")
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    dp = np.zeros((len(item) + 1, len(positions)), int)
    for i in range(len(item)):
        substitution_costs = dp[:-1, :-1] + (text_chars != item_chars[i:, None])
        dp = dp[:-1] + 1
        dp[:, 1:] = np.minimum(dp[:, 1:], substitution_costs)
        dp = np.minimum.accumulate(dp - positions, axis=1) + positions
        yield dp.min(axis=1)


def brute_force(texts: list[str], items: list[str], rule: MatchRule) -> list[tuple]:
    rows = []
    for item_id, item in enumerate(items):
        min_length = max(rule.min_chars, min(len(item), rule.passage_chars))
        for doc_id, text in enumerate(texts):
            matches = [
                (distances[offset], offset, length)
                for length, distances in enumerate(
                    compute_edit_distances(item, text), 1
                )
                if length >= min_length
                for offset in np.flatnonzero(distances <= rule.budget(length))
            ]
            if matches:
                offsets = {
                    offset for _, offset, length in matches if length <= rule.window
                }
                rows.append((doc_id, item_id, len(offsets), min(matches)[0]))
    return rows


def generate_edited_quotes(seed: int) -> tuple[list[str], list[str]]:
    """Generate small-alphabet texts that quote items with edit counts near the allowed limit."""
    rng = random.Random(seed)

    def random_letters(n: int) -> str:
        return "".join(rng.choices("abcd", k=n))

    items = [random_letters(n) for n in (15, 16, 27, 40, 41, 95)]
    texts = []
    for _ in range(120):
        quote = rng.choice(items)
        edit_types = rng.choice([[0], [2], [0, 1, 2]])
        for _ in range(rng.randrange(len(quote) // 4)):
            pos = rng.randrange(len(quote))
            edit = ["", random_letters(1), quote[pos] + random_letters(1)][
                rng.choice(edit_types)
            ]
            quote = quote[:pos] + edit + quote[pos + 1 :]
        prefix, suffix = (random_letters(rng.choice([0, 30])) for _ in range(2))
        texts.append(prefix + quote + suffix)
    # A match must not span adjacent documents.
    return [*texts, items[3][:20], items[3][20:], ""], items


def test_matches_brute_force_across_multiple_blocks(spark):
    texts, items = generate_edited_quotes(0)
    benchmark_df = create_df(spark, enumerate(items), "item_id long, text string")
    documents_df = create_documents_df(spark, enumerate(texts))
    matches_df = find_contamination(
        documents_df, benchmark_df, SMALL_RULE, block_chars=150
    )
    assert_same_rows(matches_df, brute_force(texts, items, SMALL_RULE))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_with_small_hit_batches(monkeypatch, seed):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    texts, items = generate_edited_quotes(seed)
    rows = [
        {"item_id": item_id, "text": item}
        for item_id, item in enumerate(items)
        if len(item) >= SMALL_RULE.min_chars
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    matches = decontamination._Index(pa.Table.from_pylist(rows), SMALL_RULE).search(
        batch
    )
    assert_same_rows(
        zip(*matches.to_pydict().values()), brute_force(texts, items, SMALL_RULE)
    )


def test_removes_only_contaminated_documents(spark):
    rng = random.Random(4)
    item = generate_prose(rng, 70)
    words = item.split()
    contaminated = [
        item,
        f"{LONG_TEXT} {item.upper()}",
        "***\n".join(words),
        " ".join(words[20:65]),
        " ".join("zzz" if i % 25 == 9 else word for i, word in enumerate(words)),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:8]),
        " ".join(reversed(words)),
        "too short to count",
    ]
    rows = [*enumerate(clean + contaminated), *EDGE_CASE_ROWS]
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (None, generate_prose(rng, 20)),
        (4, clean[-1]),
    ]
    benchmark_df = create_df(spark, items, "item_id long, text string")

    clean_df = decontaminate(create_documents_df(spark, rows, "item_id"), benchmark_df)

    expected = dict(enumerate(clean)) | EDGE_CASE_ROWS_DEDUPLICATED
    assert_same_rows(clean_df, [(*row, "extra") for row in expected.items()])


def test_excerpts_of_13_to_30_words_are_found_at_every_offset(spark):
    rng = random.Random(5)
    words = generate_prose(rng, 70).split()
    excerpts = [
        " ".join(words[i : i + n]) for n in range(13, 31) for i in range(71 - n)
    ]
    texts = [
        f"{generate_prose(rng, 20)} {excerpt} {generate_prose(rng, 20)}"
        for excerpt in excerpts
    ]
    benchmark_df = create_df(spark, [(7, " ".join(words))], "item_id long, text string")

    matches_df = find_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )

    assert_same_rows(
        matches_df.select("doc_id", "item_id"), [(n, 7) for n in range(len(texts))]
    )


def test_long_passage_matches_when_no_minimum_length_passage_does(spark):
    # A synthetic item, deliberately corrupted with five edits per 60 characters.
    item = "".join(random.Random(6).choices("abcdefgh", k=128))
    text = "".join("z" if i % 12 == 11 else char for i, char in enumerate(item))
    benchmark_df = create_df(spark, [(0, item)], "item_id long, text string")

    matches_df = find_contamination(
        create_documents_df(spark, [(0, text)]), benchmark_df
    )

    assert matches_df.count() == 1
    assert_same_rows(matches_df, brute_force([text], [item], MatchRule()))


def test_empty_benchmark_returns_no_matches(spark):
    benchmark_df = create_df(spark, [], "item_id long, text string")
    assert (
        find_contamination(
            create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), benchmark_df
        ).collect()
        == []
    )


def test_rejects_rule_that_could_miss_matches():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(error_rate=0.2)
