"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Of
all rates that give each source its target number of words, entropy balancing
takes those closest to one (in Kullback-Leibler divergence, weighted by
words). They have the form exp(lambda_source), and Newton's method finds the
lambdas from the convex dual; each step is a distributed sum over the
documents. Rates are then rounded to whole copies: within chunks of a source,
from its longest document to its shortest, the words gained or lost by
rounding are carried to the next document, so that what remains at the end is
less than the size of the chunk's shortest ones.

A NULL text has no words, and NULL is a source of its own, after all others.
Repeated rows are mixed like any others. Documents without words weigh nothing
and are taken once. An empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import WORD, ambiguous, small, stored

MIX_SCHEMA = ("doc_id long, source string, size long, source_size long, target double, "
              "rate double, copies long")


def targets_by_weight(sizes: Sequence[float], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``; no target exceeds ``most``
    times its size, and the excess is shared again among the others."""
    total, out = float(sum(sizes)), [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if total * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = total * weights[i] / weight
            break
        for i in full:
            out[i] = float(most * sizes[i])
        total -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def balance(sizes: DataFrame, targets: dict, steps: int = 50) -> dict:
    """The lambda of each source for which the words times exp(lambda) sum to
    its target. ``sizes`` has ``(source, size)`` rows."""
    spark = sizes.sparkSession
    tilt = {s: 0.0 for s, t in targets.items() if t > 0}
    for _ in range(steps):
        known = spark.createDataFrame([(s, v) for s, v in tilt.items()], "k string, tilt double")
        sums = (sizes.join(F.broadcast(known), sizes["source"].eqNullSafe(F.col("k")))
                .groupBy("k").agg((F.sum("size") * F.exp(F.max("tilt"))).alias("words")).collect())
        # Whole sizes are summed before tilting, so the order of rows cannot change a rate.
        # The dual's gradient is words - target and its Hessian is diagonal: words.
        worst = 0.0
        for r in sums:
            gap = (r.words - targets[r.k]) / r.words
            worst = max(worst, abs(r.words / targets[r.k] - 1))
            tilt[r.k] -= max(-2.0, min(2.0, gap))
        if worst < 1e-10:
            break
    return tilt


def round_copies(size: np.ndarray, rate: float, most: int) -> np.ndarray:
    """Whole copies for documents ordered from long to short, carrying the
    words that rounding adds or loses."""
    out, carry = np.empty(len(size), np.int64), 0.0
    for i, n in enumerate(size.tolist()):
        if not n:
            out[i] = 1
            continue
        due = rate * n + carry
        copies = min(most, max(0, math.floor(due / n + 0.5)))
        out[i], carry = copies, due - copies * n
    return out


def mix(docs: DataFrame, most: int = 3, weights: Sequence[float] = (1, 2, 3),
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        chunk_rows: int = 50_000) -> DataFrame:
    """Copies of every document, with its source's size and target in words.

    Sources, ordered by code point, weigh ``weights`` in turn. The mix has as
    many words as ``docs``; no document is taken more than ``most`` times.
    One row per source reaches the driver.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    stats = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    stats.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    goal = targets_by_weight([r["size"] for r in stats],
                             [weights[i % len(weights)] for i in range(len(stats))], most)
    tilt = balance(sizes, {r.source: t for r, t in zip(stats, goal)})
    table = docs.sparkSession.createDataFrame(
        [(r.source, r["size"], t, math.exp(tilt[r.source]) if r.source in tilt else 1.0,
          -(-r["n"] // chunk_rows)) for r, t in zip(stats, goal)],
        "k string, source_size long, target double, rate double, chunks long")

    def copy(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rows["copies"] = round_copies(rows["size"].to_numpy(), float(rows["rate"].iloc[0]), most)
        return rows.drop(columns=["chunk"])

    # Chunks of a source are hashed, so that a large source spreads over many tasks.
    return (sizes.join(F.broadcast(table), sizes["source"].eqNullSafe(F.col("k"))).drop("k")
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks"))).drop("chunks")
            .groupBy("source", "chunk").applyInPandas(copy, MIX_SCHEMA))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    id_col, columns = options.get("id_col", "doc_id"), docs.columns
    if ambiguous(docs, id_col):  # rows get a name of their own, and keep it
        docs = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
        id_col = options["id_col"] = "__row"
    copies = stored(mix(docs, **options).groupBy(F.col("doc_id").alias("__id"))
                    .agg(F.max("copies").alias("__copies")), "copies")
    out = docs.join(small(copies, 1_000_000), docs[id_col].eqNullSafe(F.col("__id")))
    return (out.filter("__copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
            .select(*[docs[c] for c in columns]))
