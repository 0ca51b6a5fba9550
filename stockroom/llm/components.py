"""Connected components of a large graph by joins and aggregation.

Every node holds the least label seen so far.  In each round both ends of an edge take the
lesser of their labels, the nodes that their labels name take it too, and labels of labels
are followed, so distances halve and long chains need few rounds.  No step gathers the
neighbours of a node in one place: minima are aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stored import stored


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with the least label of each component.

    ``nodes`` has (node, label), where label is a struct that ends in the node as field
    ``key``; ``edges`` has (a, b), in any direction, between nodes of ``nodes``.
    """
    edges, labels, seen = stored(edges.select("a", "b").distinct(), "edges"), nodes, None
    while True:
        labels = stored(labels.groupBy("node").agg(F.min("label").alias("label")), "labels")
        state = labels.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if state == seen:
            return labels
        seen = state
        of_a, of_b = (labels.select(F.col("node").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab")
        hooks = edges.join(of_a, "a").join(of_b, "b").where("label_a != label_b").select(
            F.least("label_a", "label_b").alias("label"), F.explode(F.array("a", "b", "label_a.key", "label_b.key")).alias("node"))
        jumps = of_a.join(of_b, F.col("label_a.key") == F.col("b")).where("label_a != label_b").select("a", "label_b")
        labels = labels.unionAll(hooks.select("node", "label")).unionAll(jumps)
