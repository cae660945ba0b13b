"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.operators.joins import make_splittable
from pricedock.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``component`` and ``size`` for each ``node`` linked to another by an edge ``(a, b)``.

    A component's ID is its smallest node. The graph is contracted until no edges remain: each node
    is relabeled with the lowest-ranked node among itself and its neighbours. The first iteration
    ranks by node ID, which contracts a star centred on its smallest node in one step. Later
    iterations rank by a reseeded hash. This removes a constant fraction of the nodes on average, so
    even a path graph converges in O(log n) iterations, each smaller than the last.
    """
    label_mappings = []
    edges = checkpoint(_normalize_edges(edges))
    while not label_mappings or not edges.isEmpty():
        leaders_df = checkpoint(_choose_leaders(edges, seed=len(label_mappings)))
        label_mappings.append(leaders_df)
        edges = checkpoint(
            _normalize_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges, "a", leaders_df), "b", leaders_df
                )
            )
        )
    membership_df = label_mappings.pop()
    for leaders_df in reversed(label_mappings):
        membership_df = leaders_df.join(
            membership_df.toDF("leader", "root"), "leader", "left"
        ).selectExpr("node", "coalesce(root, leader) AS leader")
    components_df = membership_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return membership_df.join(make_splittable(components_df), "leader").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_sql = (f"xxhash64({seed}, {{}})" if seed else "{}").format
    candidates_df = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank_sql('a')} <= {rank_sql('b')}, a, b) AS offer",
    )
    return candidates_df.groupBy("node").agg(
        F.expr(f"min_by(offer, {rank_sql('offer')}) AS leader")
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, leaders_df: DataFrame
) -> DataFrame:
    joined_df = edges.join(leaders_df.withColumnRenamed("node", endpoint), endpoint)
    return joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
