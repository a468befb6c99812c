"""Exact deduplication that keeps popular texts out of the shuffle.

Texts are compared by a SHA-256 digest of their characters without white
space. A digest shared by very many rows would send them all to one task, so
a Misra-Gries pass first finds every digest that can hold more than a fixed
share of the rows. Exact counts verify those candidates, and the verified
ones, at most ``counters`` of them, are broadcast: their rows are settled where
they lie. All other digests are rare and are grouped by an ordinary shuffle.

NULL texts count as empty, and all empty texts are equal. Of equal texts the
one with the most characters stays, then the one with the smallest id; a NULL
id is larger than any other. Repeated rows are copies like any others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.llm.text import SPACE, lean, small, stored


def digest(text_col: str) -> Column:
    """SHA-256 of a text without its white space; NULL is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE + "+", ""), 256))


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_chars, digest)`` of every row; digest is 32 bytes."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        digest(text_col).alias("digest"))


def merge_counters(counts: Counter, size: int) -> Counter:
    """Cut a Misra-Gries summary back to ``size`` counters: subtract the
    (size + 1)-th largest count from all and drop those that reach zero."""
    if len(counts) <= size:
        return counts
    cut = sorted(counts.values(), reverse=True)[size]
    return Counter({k: v - cut for k, v in counts.items() if v > cut})


def frequent_candidates(keys: DataFrame, size: int) -> list[bytes]:
    """At most ``size`` values of the binary column ``digest``, among them each
    one that fills more than 1 / (size + 1) of the rows."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            if "n" in batch.schema.names:
                for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    seen[k] += v
            else:
                seen.update(batch.column(0).to_pylist())
            seen = merge_counters(seen, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen.keys()), pa.binary()), pa.array(list(seen.values()), pa.int64())],
            names=["digest", "n"])

    part = keys.select("digest").mapInArrow(lean(summarize), "digest binary, n long")
    # Summaries are merged in two steps, each reading at most a few hundred of them.
    wide = part.repartition(16, F.spark_partition_id()).mapInArrow(lean(summarize), "digest binary, n long")
    merged = wide.coalesce(1).mapInArrow(lean(summarize), "digest binary, n long")
    return [bytes(r.digest) for r in merged.collect()]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = 500) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs``."""
    rows = stored(digests(docs, id_col, text_col), "digests")
    order = F.struct(F.col("n_chars").alias("a"), F.col("doc_id").isNull().cast("int").alias("b"),
                     (-F.col("doc_id")).alias("c"))
    best = F.max_by("doc_id", F.struct(order.getField("a"), -order.getField("b"), order.getField("c")))
    candidates = frequent_candidates(rows, counters)
    spark = docs.sparkSession
    listed = spark.createDataFrame([(k,) for k in candidates], "digest binary")
    total = rows.count()
    winners = (rows.join(F.broadcast(listed), "digest").groupBy("digest")
               .agg(best.alias("keep_id"), F.count("*").alias("group_size"))
               .filter(F.col("group_size") > F.lit(total / (counters + 1))))
    winners = stored(winners, "popular-digests")
    popular = rows.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
              .withColumn("keep_id", best.over(same))
              .withColumn("group_size", F.count("*").over(same)))
    cols = ["doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"]
    return popular.select(*cols).unionByName(others.select(*cols))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    counters: int = 500) -> DataFrame:
    """``docs`` without the rows whose text another row keeps. Columns are
    unchanged. Rows are told apart by id and text, as ids may be NULL or repeated;
    of those that share both, one with the most characters stays."""
    groups = stored(duplicate_groups(docs, id_col, text_col, counters), "exact-copies")
    gone = groups.filter(~F.col("kept")).select(
        F.col("doc_id").alias("__gone"), F.col("digest").alias("__copy")).distinct()
    kept = docs.join(small(gone, 1_000_000), docs[id_col].eqNullSafe(F.col("__gone"))
                     & (digest(text_col) == F.col("__copy")), "left_anti")
    repeated = (groups.filter("kept").groupBy("doc_id", "digest").count().filter("count > 1")
                .limit(1).count())
    if not repeated:
        return kept
    same = Window.partitionBy(id_col, digest(text_col)).orderBy(F.length(text_col).desc(), text_col)
    return kept.withColumn("__rank", F.row_number().over(same)).filter("__rank = 1").drop("__rank")
