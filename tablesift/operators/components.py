"""Connected components by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.session import materialize


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node id in each node's component.

    ``edges`` has ``src`` and ``dst``. A large star links the larger neighbours of every node to
    the smallest id around it, a small star its smaller neighbours and itself. Both keep
    components together and shorten all paths, until every node is linked to its
    component's smallest: even a chain takes a logarithmic number of rounds.
    """
    pair = lambda df, u, v: df.select(F.col(u).alias("u"), F.col(v).alias("v"))
    links = materialize(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                        .filter("u <> v").distinct())
    state = None
    while True:
        both = links.unionByName(pair(links, "v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        new = materialize(pair(small.filter("v <> m"), "v", "m").unionByName(pair(low, "u", "m")).distinct())
        links.unpersist()
        links = new
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            break
        state = now
    return materialize(nodes.select("node").join(links.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("label")))
