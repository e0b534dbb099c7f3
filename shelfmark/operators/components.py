"""Connected components by hooking and pointer jumping (Liu and Tarjan, SOSA 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from shelfmark.operators.lookups import Lookup
from shelfmark.scratch import materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node.

    Root nodes are omitted. In each iteration, every node with a smaller neighbour takes the smallest
    one as its parent. The parent edge is redirected to the grandparent, and every other edge to the
    parents of its endpoints. This halves every path, and converges when each node has a single edge,
    pointing to its root.
    """
    edges = materialize(_orient_edges(edges))
    while True:
        parents = Lookup.store(edges.groupBy("a").agg(F.min("b").alias("above_a")))
        with_parents = parents.join(edges, ["a"], spread_by=["b"])
        with_parents = parents.renamed(a="b", above_a="above_b").join(
            with_parents, ["b"], spread_by=["a"], how="left"
        )
        updated_edges = with_parents.selectExpr(
            "if(b = above_a, a, above_a) AS a",
            "coalesce(above_b, b) AS b",
            "b != above_a OR above_b IS NOT NULL AS moved",
        )
        materialized, metrics = materialize_measured(
            updated_edges, moved=count_if("moved")
        )
        edges = _orient_edges(materialized)
        if not metrics["moved"]:
            return parents.rows.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
