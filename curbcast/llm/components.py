"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from curbcast.llm.frames import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. In each iteration, a node takes its smallest neighbour as parent
    and shortcuts to its grandparent, and its other edges are rewired to their endpoints' parents
    (Liu and Tarjan, 2019). Each iteration halves path lengths and never increases the edge count.
    """
    endpoint_cols = greatest("a", "b").alias("node"), least("a", "b").alias("other")
    edges = materialize(input_edges.filter("a != b").select(*endpoint_cols))
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("root")))
        rewired_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("other", "above"), "other", "left")
            .selectExpr(
                "if(other = root, node, root) AS a",
                "coalesce(above, other) AS b",
                "other != root OR above IS NOT NULL AS moved",
            )
        )
        edges = materialize(
            rewired_edges.filter("a != b").select(*endpoint_cols, "moved")
        )
        if edges.filter("moved").isEmpty():
            return parents
