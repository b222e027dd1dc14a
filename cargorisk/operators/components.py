"""Connected components by randomised contraction.

Each iteration assigns every node to the node with the smallest hash among itself and its
neighbours, then contracts each group into a single node. This is expected to remove a constant
fraction of the nodes regardless of topology, so even a path graph converges in a logarithmic number
of iterations, each on a smaller graph
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import aliased_columns
from cargorisk.sources.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in an undirected edge list (``src``, ``dst``) with its ``component``.

    A component's label is the id of one of its nodes. Nodes with no edge to another are omitted.
    """
    contractions: list[DataFrame] = []
    edges = written(_normalize_edges(edges))
    while not contractions or not edges.isEmpty():
        assignments = written(_assign_components(edges, seed=len(contractions)))
        contractions.append(assignments)
        for endpoint in ("src", "dst"):
            edges = edges.join(
                assignments.withColumnRenamed("node", endpoint), endpoint
            ).selectExpr(
                f"* EXCEPT ({endpoint}, component)", f"component AS {endpoint}"
            )
        edges = written(_normalize_edges(edges))

    labels = contractions.pop()
    for assignments in reversed(contractions):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = assignments.join(parent_labels, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return canonical_edges.filter("src <> dst").distinct()


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64(src, {seed}) < xxhash64(dst, {seed}), src, dst)"
    return (
        edges.selectExpr(
            "explode(array(src, dst)) AS node", f"{min_hash_endpoint} AS candidate"
        )
        .groupBy("node")
        .agg(
            *aliased_columns(
                component=f"min_by(candidate, xxhash64(candidate, {seed}))"
            )
        )
    )
