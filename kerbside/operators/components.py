"""Connected components of a graph by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each step, every node takes the label of the node with the smallest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of topology, so even a chain
needs only O(log n) steps, and each step processes a smaller graph than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.workspace import materialize


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops, deduplicate undirected edges and materialize the result."""
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = join_broadcast_or_salted(
        df, labels.toDF(column, "_label"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _choose_labels(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(end: str) -> Column:
        return struct(xxhash64(lit(step), end).alias("lot"), col(end).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_node("a"), hash_node("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer.node", "offer.lot").alias("component")
    )


def component_labels(edges: DataFrame, start: str, end: str) -> DataFrame:
    """Return a materialized ``node`` to ``component`` mapping for nodes linked to another node.

    Each component is labelled with the id of one of its nodes.
    """
    graph = _simplify_graph(edges.select(col(start).alias("a"), col(end).alias("b")))
    contractions: list[DataFrame] = []
    while not graph.isEmpty():
        contractions.append(materialize(_choose_labels(graph, step=len(contractions))))
        graph = _simplify_graph(
            relabel(relabel(graph, "a", contractions[-1]), "b", contractions[-1])
        )

    labels = contractions.pop() if contractions else graph.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = materialize(relabel(contraction, "component", labels))
    return labels


def with_component(edges: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``component``, a node id that identifies each edge's connected component.

    Null endpoints do not connect edges. An edge with two null endpoints gets a null component.
    """
    labels = component_labels(edges, start, end)
    return relabel(
        edges.withColumn("component", coalesce(start, end)), "component", labels
    )
