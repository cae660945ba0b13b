"""Exact Jaccard self-join on word shingles, as a grouped prefix join (Bouros et al., 2012).

Two similar sets must share a prefix shingle. Sets with the same size and prefix get the same result
from every filter, so they are filtered as one *group*, and only the members of candidate group
pairs are compared.

Pairs are never materialised as rows. Each group is assigned to a home *anchor*, its most frequent
prefix shingle, which co-locates near-duplicates. The group is *resident* at that anchor, and is
replicated to every more frequent anchor whose resident groups share a prefix shingle with it. Each
candidate pair is therefore compared exactly once. Skewed anchors are split into tiles of bounded
size, and each tile emits one row per linked set.

Counting links requires every tile, but clustering alone does not: once the first row of tiles has
connected a cluster of near-duplicates, its members only need comparing with sets outside it.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from pricedock.llm.frames import deduplicate_by_key, exclude_keys
from pricedock.llm.shingles import build_ordered_shingle_sets
from pricedock.operators.components import connected_components
from pricedock.operators.joins import JoinSide, make_splittable
from pricedock.session import checkpoint

# Minimum weight of a set, in shingles. A tile has a matrix entry per pair, even for small sets.
_MIN_WEIGHT = 400
_COLUMN_BATCH_SIZE = 2048


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    slab_bytes: int = 6 << 20,
    tile_shingles: int = 400_000,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, using integer arithmetic. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and ``n_links`` counts direct links, including exact duplicates. A task
    holds at most about ``slab_bytes`` of text and twice ``tile_shingles`` shingles; neither setting
    affects the result.

    If ``count_links`` is false, the clusters are the same but ``n_links`` is omitted. The cost of
    a cluster of near-duplicates is then linear in its size rather than quadratic.

    Null texts and texts without words have an empty shingle set and no links. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    documents = deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    sets = checkpoint(
        build_ordered_shingle_sets(documents, shingle_words, ratio, slab_bytes)
    )
    candidate_sets = sets.where("digest IS NOT NULL")
    distinct_sets = checkpoint(_deduplicate_sets(candidate_sets))
    anchored_sets = checkpoint(
        distinct_sets.join(_assign_anchors(distinct_sets, ratio), "group").drop(
            "digest", "prefix"
        )
    )

    def compare_tiles(dealt: DataFrame) -> DataFrame:
        return checkpoint(
            candidate_sets.select("doc_id", "size", "prefix_size", "shared")
            .join(_tiles(dealt), "doc_id")
            .groupBy("anchor", "row", "column")
            .applyInArrow(
                lambda tile: _join_tile(tile, ratio), "a long, b long, n_links long"
            )
        )

    partitioned_sets = _partition_sets(
        anchored_sets.withColumn("is_united", F.lit(False)), tile_shingles
    )
    edges = (
        compare_tiles(partitioned_sets)
        if count_links
        else _find_spanning_edges(partitioned_sets, compare_tiles, tile_shingles)
    )
    clusters = _with_components(distinct_sets, connected_components(edges))
    columns = ["doc_id", "size AS n_shingles", "component AS component_id"]
    if count_links:
        link_counts = edges.groupBy(F.col("a").alias("doc_id")).agg(
            F.sum("n_links").alias("n_links")
        )
        clusters = clusters.join(link_counts, "doc_id", "left")
        columns.append("coalesce(n_links, 0) + copies - 1 AS n_links")
    clustered = candidate_sets.join(
        clusters.drop("doc_id", "size"), "digest"
    ).selectExpr(*columns)
    singletons = sets.where("digest IS NULL").selectExpr(
        "doc_id", "size AS n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    return clustered.union(singletons.select(*clustered.columns))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, unchanged."""
    documents = deduplicate_by_key(documents)
    clusters = cluster_near_duplicates(
        documents, shingle_words, threshold, count_links=False
    )
    return exclude_keys(
        documents,
        JoinSide.of(clusters.where("doc_id != component_id").select("doc_id")),
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate sets by digest, keeping the smallest ``doc_id``, and add a ``group`` key."""
    return (
        sets.selectExpr(
            "doc_id", "digest", "size", "slice(shared, 1, prefix_size) AS prefix"
        )
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("prefix").alias("prefix"),
        )
        .withColumn("group", F.expr("unhex(md5(to_json(struct(size, prefix))))"))
    )


def _assign_anchors(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each ``group`` to every ``anchor`` where it is compared, as a resident or a replica."""
    groups = distinct_sets.groupBy("group", "size").agg(
        F.count("*").alias("members"), F.first("prefix").alias("prefix")
    )
    postings = groups.select("group", "members", F.explode("prefix").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.sum("members").alias("sets"))
        .where("sets > 1")
    )
    home_anchors = (
        postings.join(make_splittable(shared_shingles), "shingle")
        .groupBy("group")
        .agg(F.max(F.struct("sets", "shingle")).alias("home"))
    )
    anchored_groups = checkpoint(groups.join(home_anchors, "group"))
    postings = anchored_groups.select(
        "group", "size", "home", F.explode("prefix").alias("shingle")
    )
    anchor_size_bounds = postings.groupBy("shingle", F.col("home").alias("host")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    numerator, denominator = threshold.as_integer_ratio()
    replicas = (
        postings.join(anchor_size_bounds, "shingle")
        .where("host > home")
        .where(
            f"{denominator} * size >= {numerator} * smallest AND {denominator} * largest >= {numerator} * size"
        )
        .selectExpr("group", "host.shingle AS anchor", "false AS is_resident")
        .distinct()
    )
    return replicas.union(anchored_groups.selectExpr("group", "home.shingle", "true"))


def _find_spanning_edges(
    dealt: DataFrame,
    compare_tiles: Callable[[DataFrame], DataFrame],
    tile_shingles: int,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    The first pass compares each anchor's first partition with all the others, which completes
    anchors with only one resident partition. For the remaining anchors, the second pass skips only
    the pairs within the largest component found so far.
    """
    first_row = dealt.withColumn(
        "last_partner", F.expr("if(part = 0, last_partner, 0)")
    )
    first_pass_edges = compare_tiles(first_row).select("a", "b")
    pending_sets = checkpoint(dealt.where("part > 0 AND resident_parts > 1"))
    if pending_sets.isEmpty():
        return first_pass_edges
    components = checkpoint(connected_components(first_pass_edges))
    pending_sets = _with_components(pending_sets, components)
    largest_components = (
        pending_sets.groupBy("anchor", "component")
        .count()
        .groupBy("anchor")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    flagged_sets = pending_sets.join(
        make_splittable(largest_components), "anchor"
    ).withColumn("is_united", F.col("component") == F.col("largest"))
    second_pass_edges = compare_tiles(
        _partition_sets(checkpoint(flagged_sets), tile_shingles)
    )
    return second_pass_edges.select("a", "b").union(
        components.select("node", "component")
    )


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to the set's own ``doc_id`` if it has no links."""
    joined = sets.join(
        components.selectExpr("node AS doc_id", "component"), "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _partition_sets(anchored_sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each set, per anchor, a partition (``part``) and a partition range to compare with.

    Pairs of replicas need no comparison, nor do pairs of already connected sets (``is_united``).
    Partitions are numbered in the order connected residents, other residents, other replicas,
    connected replicas, so that each category is compared with a contiguous range.
    """
    category = "if(is_resident, if(is_united, 0, 1), if(is_united, 3, 2))"
    weight = f"least(greatest(size, {_MIN_WEIGHT}) / {tile_shingles}, 1)"
    partition_bounds = (
        anchored_sets.groupBy("anchor")
        .agg(
            F.count("*").alias("sets"),
            *(
                F.expr(f"ceil(sum(if({category} = {k}, {weight}, 0))) AS n{k}")
                for k in range(4)
            ),
        )
        .where("sets > 1")
        .selectExpr(
            "anchor", "array(0, n0, n0 + n1, n0 + n1 + n2, n0 + n1 + n2 + n3) AS bounds"
        )
    )
    return anchored_sets.join(make_splittable(partition_bounds), "anchor").selectExpr(
        *("doc_id", "group", "size", "copies", "anchor", "is_resident"),
        f"bounds[{category}] + pmod(xxhash64(doc_id), bounds[{category} + 1] - bounds[{category}]) AS part",
        "bounds[int(is_united)] AS first_partner",
        "bounds[if(is_resident, 4 - int(is_united), 2)] - 1 AS last_partner",
        "bounds[2] AS resident_parts",
    )


def _tiles(dealt: DataFrame) -> DataFrame:
    """Explode each partitioned set into one row per tile ``(anchor, row, column)`` it is in."""
    return (
        dealt.where("first_partner <= last_partner")
        .selectExpr("*", "explode(sequence(first_partner, last_partner)) AS partner")
        .withColumns(
            {"row": F.least("part", "partner"), "column": F.greatest("part", "partner")}
        )
        .select("doc_id", "group", "copies", "part", "anchor", "row", "column")
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Run the similarity join within one tile.

    Return each linked set ``a`` with the smallest ID ``b`` in its component and its link count,
    both local to this tile.
    """
    tile = tile.sort_by("doc_id")
    ids, sizes, copies, partition_ids = (
        tile[c].to_numpy() for c in ("doc_id", "size", "copies", "part")
    )
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    left = np.flatnonzero(partition_ids == row)
    right = np.flatnonzero(partition_ids == column)

    candidates = _find_candidate_pairs(tile, left, right, threshold)
    if row == column:
        candidates = np.triu(candidates, 1)
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    candidates = candidates[left_mask][:, right_mask]
    overlaps = _compute_intersection_sizes(
        tile["shared"].take(left), tile["shared"].take(right)
    )
    a, b = np.nonzero(
        candidates & _meets_threshold(overlaps, sizes[left], sizes[right], threshold)
    )
    a, b = left[a], right[b]

    n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    roots = _label_components(a, b, len(ids))
    edges = pa.table({"a": ids, "b": ids[roots], "n_links": n_links.astype(np.int64)})
    return edges.filter(n_links > 0)


def _find_candidate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Apply prefix and size filters to group pairs, then expand the mask to their members."""
    group_ids = pc.dictionary_encode(tile["group"].combine_chunks()).indices.to_numpy()
    shared, n_shared = flatten_list_array(tile["shared"])
    sizes = tile["size"].to_numpy()
    prefix_sizes = tile["prefix_size"].to_numpy()
    prefixes = to_list_array(
        shared[concat_ranges(lengths_to_offsets(n_shared)[:-1], prefix_sizes)],
        prefix_sizes,
    )

    def deduplicate_by_group(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, inverse = np.unique(
            group_ids[members], return_index=True, return_inverse=True
        )
        return members[first_indices], inverse

    (a, left_groups), (b, right_groups) = deduplicate_by_group(
        left
    ), deduplicate_by_group(right)
    is_candidate = _compute_intersection_sizes(prefixes.take(a), prefixes.take(b)) > 0
    is_candidate &= _meets_threshold(
        np.minimum.outer(n_shared[a], n_shared[b]), sizes[a], sizes[b], threshold
    )
    return is_candidate[left_groups][:, right_groups]


def _meets_threshold(
    overlaps: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    union_sizes = np.add.outer(left_sizes, right_sizes) - overlaps
    return (
        np.int64(threshold.denominator) * overlaps >= threshold.numerator * union_sizes
    )


def _compute_intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes of two set columns by multiplying incidence matrices."""
    sides = [flatten_list_array(left), flatten_list_array(right)]
    common = pa.array(np.intersect1d(*(pc.unique(values) for values, _ in sides), True))
    entries = [
        (
            lengths_to_segment_ids(lengths),
            pc.index_in(values, common).fill_null(-1).to_numpy(),
            len(lengths),
        )
        for values, lengths in sides
    ]

    def build_incidence_matrix(
        rows: np.ndarray, columns: np.ndarray, n_rows: int, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_rows, min(_COLUMN_BATCH_SIZE, len(common) - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        a, b = (build_incidence_matrix(*side, start) for side in entries)
        overlaps += (a @ b.T).astype(np.int32)
    return overlaps


def _label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
