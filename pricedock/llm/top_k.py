"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

An inner product is the two norms times the cosine. Given a query's current k-th best score, each
bucket thus has a *local threshold*: the cosine its largest-norm vector needs to match that score.
If it exceeds 1, the bucket and all buckets with smaller norms are skipped. Otherwise candidates
are pruned by norm or by coordinates, whichever is cheaper, and then verified.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pricedock.llm.arrays import flatten_list_array, concat_ranges, rank_within_runs
from pricedock.llm.frames import deduplicate_by_key
from pricedock.session import checkpoint

_BUCKET_ROWS = range(64, 1025)
_BUCKET_LENGTH_RATIO = 0.9
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 8192
_FOCUS_COORDINATES = 3
# Approximate cost of a single candidate lookup, relative to one cell of a matrix product.
_LOOKUP_COST = 8
# Relative and angular slack on the bounds, so that rounding errors never prune a true match.
_TOLERANCE = 1e-6


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    shard_values: int = 4_000_000,
    block_values: int = 4_000_000,
) -> DataFrame:
    """Return each query's top ``k`` items: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``. A query never matches the item with the same id.
    Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates gets them all.
    Integer vectors produce exact integer scores, clamped to the long range. Vectors with fewer
    dimensions are zero-padded. Rows are deduplicated by id; null ids, null vectors and vectors
    containing a null or non-finite value are dropped.

    Items are range-partitioned by norm into shards of about ``shard_values`` elements, and queries
    are hash-partitioned into blocks of about ``block_values``. A task searches one shard for one
    block. All queries search the largest-norm shard first, and then only the shards that could
    improve their results.
    """
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    dtype = "long" if is_integral else "double"
    queries, items = checkpoint(
        _filter_valid_vectors(queries, dtype)
    ), _filter_valid_vectors(items, dtype)
    n_blocks = _compute_partition_count(queries, block_values)
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    shards = checkpoint(
        items.repartitionByRange(
            max(parallelism, _compute_partition_count(items, shard_values)),
            F.desc("length"),
            "vec_id",
        ).withColumn("shard", F.spark_partition_id())
    )
    shard_max_norms = sorted(shards.groupBy("shard").max("length").collect()) or [
        (0, 0.0)
    ]
    block_id = F.pmod(F.hash("vec_id"), F.lit(n_blocks)).alias("block")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")

    def probe_shards(probes: DataFrame, shard_items: DataFrame) -> DataFrame:
        shard_items = shard_items.select("shard", all_block_ids, "vec_id", "vector")
        return (
            probes.select("shard", block_id, "vec_id", "vector", "floor")
            .groupBy("shard", "block")
            .cogroup(shard_items.groupBy("shard", "block"))
            .applyInArrow(
                lambda block, shard: search_shard(block, shard, k),
                f"query_id long, vec_id long, score {dtype}",
            )
        )

    first_shard = F.lit(shard_max_norms[0][0])
    seed_probes = queries.withColumns({"shard": first_shard, "floor": F.lit(-math.inf)})
    seed_hits = checkpoint(
        probe_shards(seed_probes, shards.where(F.col("shard") == first_shard))
    )
    min_scores = seed_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    shard_ids, max_norms = (F.lit(list(column)) for column in zip(*shard_max_norms))
    probes = (
        queries.join(min_scores, "vec_id", "left")
        .withColumn(
            "floor", F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf))
        )
        .select(
            "*", F.inline(F.arrays_zip(shard_ids, max_norms)).alias("shard", "longest")
        )
        .where(F.col("shard") != first_shard)
        .where(F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col("floor"))
    )
    # Shards are in descending norm order, so those after the last probed one need no replication.
    (last_shard,) = probes.agg(F.coalesce(F.max("shard"), first_shard)).first()
    candidate_shards = shards.where(
        (F.col("shard") > first_shard) & (F.col("shard") <= last_shard)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        seed_hits.union(probe_shards(probes, candidate_shards))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def search_shard(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items in a shard; scores below its ``floor`` may be pruned."""
    query_vectors, item_vectors = _iter_padded_matrices(
        queries["vector"], items["vector"]
    )
    buckets = list(
        _iter_buckets(items["vec_id"].to_numpy(), item_vectors, copies=k + 1)
    )
    ids = queries["vec_id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    results = []
    for start in range(0, max(len(queries), 1), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        acc = _TopKAccumulator(ids[batch], query_vectors[batch], min_scores[batch], k)
        for bucket in buckets:
            if not acc.improve_from(bucket):
                break
        query_ids = acc.query_ids[acc.query]
        results.append(
            pa.table({"query_id": query_ids, "vec_id": acc.item, "score": acc.score})
        )
    return pa.concat_tables(results)


class Bucket:
    """Vectors of similar norm, largest first, with per-coordinate indexes of their directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths, self.directions = _normalize_vectors(vectors)
        self._orders: dict[int, np.ndarray] = {}

    def candidates(self, directions: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Return the (query, item) index pairs whose inner product may reach ``needed``.

        ``directions`` holds the unit query vectors. The result has shape ``(2, n_pairs)``.
        """
        # For cosines <= 0, smaller-norm items can outscore larger ones, so allow any angle.
        threshold = np.divide(
            needed, self.lengths[0], np.full(len(needed), -1.0), where=needed > 0
        )
        focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        angles = np.arccos(np.take_along_axis(directions, focus_coords, 1).clip(-1, 1))
        max_angle = np.arccos(threshold.clip(-1, 1))[:, None] + _TOLERANCE
        low = np.cos(np.minimum(angles + max_angle, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE

        norm_cutoffs = np.searchsorted(-self.lengths, -needed, "right")
        prune_by_norm = np.ones(len(needed), bool)
        pairs = []
        # An interval containing 0 matches most items, so only use the index for the others.
        is_selective = low[:, 0] * high[:, 0] > 0
        for coordinate in np.unique(focus_coords[is_selective, 0]):
            query_idx = np.flatnonzero(
                is_selective & (focus_coords[:, 0] == coordinate)
            )
            order = self._order(coordinate)
            values = self.directions[:, coordinate]
            starts = np.searchsorted(values, low[query_idx, 0], sorter=order)
            counts = (
                np.searchsorted(values, high[query_idx, 0], "right", order) - starts
            )
            use_index = counts * _LOOKUP_COST < norm_cutoffs[query_idx]
            prune_by_norm[query_idx[use_index]] = False
            counts *= use_index
            query_idx = np.repeat(query_idx, counts)
            item_idx = order[concat_ranges(starts, counts)]
            values = self.directions[item_idx[:, None], focus_coords[query_idx]]
            in_bounds = ((low[query_idx] <= values) & (values <= high[query_idx])).all(
                axis=1
            )
            pairs.append([query_idx[in_bounds], item_idx[in_bounds]])

        prefix = slice(norm_cutoffs[prune_by_norm].max(initial=0))
        products = (
            directions[prune_by_norm] @ self.directions[prefix].T * self.lengths[prefix]
        )
        query_idx, item_idx = np.nonzero(products >= needed[prune_by_norm, None])
        return np.concatenate(
            [*pairs, [np.flatnonzero(prune_by_norm)[query_idx], item_idx]], axis=1
        )

    def _order(self, coordinate: int) -> np.ndarray:
        if coordinate not in self._orders:
            self._orders[coordinate] = np.argsort(self.directions[:, coordinate])
        return self._orders[coordinate]


class _TopKAccumulator:
    """Running top-k for a batch of queries, in parallel arrays ``query``, ``item``, ``score``."""

    def __init__(
        self, query_ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.vectors = vectors
        self.floors = min_scores.copy()
        self.k = k
        self.lengths, self.directions = _normalize_vectors(vectors)
        self.query, self.item = np.zeros((2, 0), np.int64)
        self.score = np.zeros(0, vectors.dtype)

    def improve_from(self, bucket: Bucket) -> bool:
        """Merge a bucket into the top-k. Return False if every query prunes it by norm."""
        bounds = self.floors / np.where(self.lengths > 0, self.lengths, 1)
        bounds = (
            np.where(bounds > 0, bounds * (1 - _TOLERANCE), bounds)
            - _TOLERANCE * bucket.lengths[0]
        )
        bounds[self.floors <= np.iinfo(np.int64).min] = -np.inf
        active = np.flatnonzero(bounds <= bucket.lengths[0])
        query_idx, item_idx = bucket.candidates(self.directions[active], bounds[active])
        not_self_match = self.query_ids[active[query_idx]] != bucket.ids[item_idx]
        query_idx, item_idx = (
            active[query_idx[not_self_match]],
            item_idx[not_self_match],
        )
        batch_scores = [
            _compute_inner_products(
                self.vectors[query_idx[batch]], bucket.vectors[item_idx[batch]]
            )
            for batch in np.array_split(
                np.arange(len(query_idx)), 1 + len(query_idx) // _PAIR_BATCH_SIZE
            )
        ]

        query_idx, item_ids = np.append(self.query, query_idx), np.append(
            self.item, bucket.ids[item_idx]
        )
        scores = np.concatenate([self.score, *batch_scores])
        order = np.lexsort((~item_ids, scores, query_idx))[::-1]
        ranks = rank_within_runs(query_idx[order])
        top = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.query, self.item, self.score = query_idx[top], item_ids[top], scores[top]
        self.floors[query_idx[kth]] = np.maximum(
            self.floors[query_idx[kth]], scores[kth]
        )
        return len(active) > 0


def _iter_buckets(
    ids: np.ndarray, vectors: np.ndarray, copies: int
) -> Iterator[Bucket]:
    """Yield buckets in descending norm order.

    Duplicate vectors tie on score, so only the ``copies`` with the smallest ids are kept.
    """
    as_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    norms = _normalize_vectors(vectors)[0]
    order = np.lexsort((ids, group_ids, -norms))
    order = order[rank_within_runs(group_ids[order]) < copies]
    neg_norms, start = -norms[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(neg_norms, neg_norms[start] * _BUCKET_LENGTH_RATIO, "right")
            - start
        )
        # Keep the first buckets small: until queries have thresholds, every pair is verified.
        end = start + max(_BUCKET_ROWS[0], min(n_similar, start, _BUCKET_ROWS[-1]))
        yield Bucket(ids[order[start:end]], vectors[order[start:end]])
        start = end


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = (left * right).sum(axis=1)
    if left.dtype == np.int64:
        limits = np.iinfo(np.int64)
        may_overflow = np.abs(left * right.astype(float)).sum(axis=1) > limits.max / 2
        exact = (
            left[may_overflow].astype(object) * right[may_overflow].astype(object)
        ).sum(axis=1)
        products[may_overflow] = exact.clip(limits.min, limits.max)
    return products


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def _iter_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    flattened = [flatten_list_array(column) for column in columns]
    n_dims = max(sizes.max(initial=1) for _, sizes in flattened)
    for values, sizes in flattened:
        matrix = np.zeros((len(sizes), n_dims), values.dtype)
        matrix[np.arange(n_dims) < sizes[:, None]] = values
        yield matrix


def _filter_valid_vectors(df: DataFrame, dtype: str) -> DataFrame:
    """Cast and deduplicate vectors, dropping those whose norm (``length``) is not finite."""
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(vector AS array<{dtype}>) AS vector"
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    df = deduplicate_by_key(df, "vec_id", "vector").withColumn("length", norm)
    return df.where(F.col("length") < math.inf)


def _compute_partition_count(df: DataFrame, max_values: int) -> int:
    (n_values,) = df.selectExpr("sum(size(vector) + 1)").first()
    return math.ceil((n_values or 1) / max_values)
