"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.session import materialize


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node id in each connected component.

    Each round takes the minimum label over a node and its neighbours, then
    jumps each label to its own label (pointer doubling), which shortens
    long chains quickly. Rounds are checkpointed so lineage stays short.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = materialize(both)
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        nb = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
              .groupBy("src").agg(F.min("label").alias("nl")))
        step = (labels.join(nb.withColumnRenamed("src", "node"), "node", "left")
                .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jump = (step.join(step.select(F.col("node").alias("label"),
                                      F.col("label").alias("ll")), "label", "left")
                .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jump = materialize(jump)
        changed = (jump.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = jump
        if changed == 0:
            return labels
