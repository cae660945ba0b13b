import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricedock.llm.top_k import Bucket, search_shard, top_k
from tests.comparing import assert_same_rows, create_df

LONG = np.iinfo(np.int64)


def brute_force(queries: dict, items: dict, k: int) -> list[tuple]:
    def clamped_dot(a, b):
        return min(max(sum(x * y for x, y in zip(a, b)), LONG.min), LONG.max)

    rows = []
    for query_id, query in queries.items():
        scores = [
            (-clamped_dot(query, item), key)
            for key, item in items.items()
            if key != query_id
        ]
        rows += [
            (query_id, rank, key, -s)
            for rank, (s, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def run_search(queries: dict, items: dict, k: int) -> list[tuple]:
    def to_table(vectors: dict) -> pa.Table:
        vector_array = pa.array(vectors.values(), pa.list_(pa.int64()))
        ids = pa.array(vectors, pa.int64())
        min_scores = np.full(len(vectors), -np.inf)
        return pa.table({"vec_id": ids, "vector": vector_array, "floor": min_scores})

    return list(
        zip(*search_shard(to_table(queries), to_table(items), k).to_pydict().values())
    )


def generate_varied_norm_vectors(n: int, dimensions: int, sigma: float) -> dict:
    rng = np.random.default_rng(dimensions)
    directions = rng.normal(size=(n, dimensions))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    vectors = directions * rng.lognormal(7, sigma, (n, 1))
    return dict(enumerate(vectors.astype(int).tolist()))


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
@pytest.mark.parametrize("sigma", [0, 1.5])
def test_shard_search_matches_brute_force(dimensions, sigma):
    items = generate_varied_norm_vectors(3000, dimensions, sigma)
    queries = {key: items[key] for key in range(0, 3000, 100)}
    expected = [
        (query, item, score)
        for query, _, item, score in brute_force(queries, items, 10)
    ]
    assert_same_rows(run_search(queries, items, 10), expected)


@settings(max_examples=60)
@given(
    st.lists(st.lists(st.integers(-2, 2), max_size=3), max_size=200), st.integers(1, 4)
)
def test_ties_zeros_and_negative_scores(vectors, k):
    items = dict(enumerate(vectors * 3))
    queries = dict(enumerate(vectors[:12]))
    expected = [
        (query, item, score) for query, _, item, score in brute_force(queries, items, k)
    ]
    assert_same_rows(run_search(queries, items, k), expected)


def test_high_local_threshold_uses_coordinate_pruning():
    angles = np.linspace(0, 2 * np.pi, 1000, endpoint=False)
    bucket = Bucket(np.arange(1000), np.stack([np.cos(angles), np.sin(angles)], axis=1))
    _, candidates = bucket.candidates(np.array([[0.8, 0.6]]), needed=np.array([0.999]))
    assert set(candidates) == set(np.flatnonzero(bucket.vectors @ [0.8, 0.6] >= 0.999))
    assert list(bucket._orders) == [0]


def test_multiple_shards_and_blocks_with_edge_case_rows(spark):
    items = generate_varied_norm_vectors(600, 4, 1.0)
    items |= {key: items[0] for key in range(600, 900)}
    items |= {
        900: [0, 0],
        910: [],
        920: [LONG.max, LONG.min, 5],
        930: [LONG.max, 1],
        940: [1] * 9,
    }
    ignored_rows = [(None, [9] * 4), (950, None), (960, [1, None]), (0, items[0])]
    df = create_df(
        spark, [*items.items(), *ignored_rows], "vec_id long, vector array<long>"
    )
    df = df.selectExpr("*", "1 AS length", "2 AS shard", "3 AS score")

    result_df = top_k(
        df.where("vec_id % 10 = 0"), df, 5, shard_values=300, block_values=200
    )

    assert_same_rows(
        result_df,
        brute_force({k: v for k, v in items.items() if k % 10 == 0}, items, 5),
    )


def test_float_vectors_with_fewer_than_k_candidates(spark):
    items = {1: [0.5, 0.25], 2: [-1.5, 0.0], 3: [0.5, 0.25]}
    ignored_rows = [(4, [math.nan, 1.0]), (5, [math.inf, 1.0])]
    df = create_df(
        spark, [*items.items(), *ignored_rows], "vec_id long, vector array<double>"
    )
    assert_same_rows(top_k(df, df), brute_force(items, items, 10))


def test_empty_input_returns_no_rows(spark):
    df = create_df(spark, [], "vec_id long, vector array<long>")
    assert top_k(df, df).collect() == []
