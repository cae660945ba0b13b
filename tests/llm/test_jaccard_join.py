import random
from collections.abc import Callable
from fractions import Fraction
from itertools import combinations

import pytest

from pricedock.llm import jaccard_join
from pricedock.llm.jaccard_join import cluster_near_duplicates
from pricedock.llm.shingles import build_ordered_shingle_sets
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_ROWS_DEDUPLICATED,
    EDGE_CASE_TEXTS,
    create_documents_df,
    words,
)


def brute_force(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    component, n_links = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted([component[a], component[b]])
            if low != high:
                component = {
                    key: low if old == high else old for key, old in component.items()
                }
    return [(key, len(shingles[key]), component[key], n_links[key]) for key in shingles]


def generate_near_duplicates(rng: random.Random) -> list[str | None]:
    """Generate duplicates, near duplicates around any threshold, a long chain and shared text."""
    texts = []
    for n_copies in (2, 3, 5, 20, 120):
        original = words(rng, rng.randint(60, 150))
        for _ in range(n_copies):
            edited = list(original)
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(edited))
                edited[pos : pos + 1] = rng.choices(["x", "y"], k=rng.randrange(3))
            texts.append(" ".join(edited))
    chain = words(rng, 260)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 4)]
    texts += [" ".join(chain[:40] + words(rng, rng.randrange(9))) for _ in range(40)]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(14))) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " end",
        "É a",
        "é A",
        " É\x0bA\n",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "threshold", "bounds"),
    [
        (3, "0.9", {}),
        (5, "0.8", {"slab_bytes": 50_000, "tile_shingles": 6000}),
        (1, "0.5", {}),
    ],
)
def test_matches_brute_force(spark, size, threshold, bounds):
    texts = dict(enumerate(generate_near_duplicates(random.Random(size))))
    documents_df = create_documents_df(
        spark, [*texts.items(), *EDGE_CASE_ROWS], "slab", "size", "component_id"
    )
    clusters_df = cluster_near_duplicates(
        documents_df, size, float(threshold), **bounds
    )
    assert_same_rows(
        clusters_df, brute_force(texts | EDGE_CASE_ROWS_DEDUPLICATED, size, threshold)
    )


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_clusters_without_link_counts_match_brute_force(spark, size, threshold):
    texts = dict(enumerate(generate_near_duplicates(random.Random(size))))
    documents_df = create_documents_df(spark, texts.items())
    clusters_df = cluster_near_duplicates(
        documents_df, size, float(threshold), tile_shingles=1600, count_links=False
    )
    assert_same_rows(
        clusters_df, [row[:3] for row in brute_force(texts, size, threshold)]
    )


@pytest.fixture
def tile_rows(monkeypatch) -> Callable[[], int]:
    """Return a function that counts the rows this test's joins have assigned to tiles."""
    tile_dfs, original_tiles = [], jaccard_join._tiles

    def spy_tiles(df):
        tile_dfs.append(original_tiles(df))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    return lambda: sum(df.count() for df in tile_dfs)


def test_large_cluster_merges_without_all_pairs_comparison(spark, tile_rows):
    rng, texts = random.Random(0), []
    original = words(rng, 200)
    for i in range(3000):
        replacements = dict.fromkeys(rng.sample(range(200), 2), str(i))
        texts.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(original))
        )

    documents_df = create_documents_df(spark, enumerate(texts))
    clusters_df = cluster_near_duplicates(
        documents_df, tile_shingles=20_000, count_links=False
    )

    assert_same_rows(clusters_df.groupBy("component_id").count(), [(0, 3000)])
    # Counting links would replicate each shingle set to about 60 tiles.
    assert tile_rows() < 3 * 3000


def test_link_counting_groups_templated_texts_like_exact_duplicates(spark, tile_rows):
    template = " ".join(words(random.Random(0), 60))
    texts = [f"{template} {i}" for i in range(3000)]
    # These two match the 3000 texts above, but have too many unique shingles to match each other.
    texts += [
        template + "".join(f" {prefix}{n}" for n in range(10)) for prefix in ("x", "y")
    ]

    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts)), tile_shingles=20_000
    )

    counts_df = clusters_df.groupBy("component_id", "n_links").count()
    assert_same_rows(counts_df, [(0, 3001, 3000), (0, 3000, 2)])
    assert tile_rows() == 3


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(create_documents_df(spark, []), threshold=0)


def test_text_is_shuffled_once(spark, sample):
    documents_df = spark.read.parquet(f"{sample}/documents.parquet")
    shingles_df = build_ordered_shingle_sets(
        documents_df, 5, Fraction(4, 5), slab_bytes=100_000
    )

    assert shingles_df.toArrow().num_rows == documents_df.count()
    final_plan = get_physical_plan(shingles_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("ReusedExchange") == 1 and final_plan.count("- Exchange") == 3
    )
