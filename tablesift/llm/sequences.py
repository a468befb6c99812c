"""Long ordered groups of rows, such as the turns of a conversation, without gathering
a whole group in one task.

``numbered`` gives every row its place in its group. ``block`` then cuts a group of n
rows into about sqrt(n) blocks of at most about sqrt(n) rows each (and never under 64),
so that a block fits into one task and a group's blocks do too. ``digests`` hashes the
joined texts of a group from such blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablesift.llm.text import column, stored

#: Rows of a group's first block; block b has 2 b + 1 times as many.
FIRST_BLOCK = 64


def block(position: Column | str) -> Column:
    """The number of the block, from 0, that holds the 1-based ``position``."""
    at = F.col(position) if isinstance(position, str) else position
    return F.floor(F.sqrt(F.floor((at - 1) / FIRST_BLOCK).cast("double"))).cast("long")


def block_rows(number: Column) -> Column:
    """How many rows a full block has."""
    return (number * 2 + 1) * FIRST_BLOCK


def numbered(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position``, 1, 2, ... within each group of equal ``keys`` (64-bit
    integers, not NULL), by ``order`` with NULL first. Rows equal in all of these are
    numbered in any order.

    Rows are range-partitioned by keys and order and counted as they stream by. A group
    that begins in an earlier partition goes on from there: one row per partition,
    its last group, tells how far that group had come.
    """
    spark = rows.sparkSession
    names = [*keys, *order]
    ranged = rows.repartitionByRange(*names).sortWithinPartitions(*names).withColumn(
        "part", F.spark_partition_id())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            values = [column(batch, k).to_numpy(zero_copy_only=False) for k in keys]
            new = np.ones(batch.num_rows, bool)
            new[1:] = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
            new[0] = last != tuple(v[0] for v in values)
            starts = np.flatnonzero(new)
            at = np.arange(batch.num_rows)
            run = np.searchsorted(starts, at, "right") - 1
            local = np.where(run < 0, seen + at, at - starts[run] if len(starts) else 0) + 1
            last, seen = tuple(v[-1] for v in values), int(local[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(local.astype(np.int64))],
                                             names=[*batch.schema.names, "position"])

    schema = StructType([*ranged.schema, StructField("position", LongType())])
    local = stored(ranged.mapInArrow(count, schema), "numbered")
    ends = (local.groupBy("part").agg(F.max(F.struct(*keys, "position")).alias("last"))
            .orderBy("part").collect())
    carried, before = [], None
    for end in ends:
        group = tuple(end["last"][k] for k in keys)
        if before:
            carried.append((end["part"], *before))
        total = end["last"]["position"] + (before[-1] if before and before[:-1] == group else 0)
        before = (*group, total)
    types = dict(rows.dtypes)
    earlier = spark.createDataFrame(
        carried, "part int, " + ", ".join(f"{k} {types[k]}" for k in keys) + ", earlier long")
    return (local.join(F.broadcast(earlier), ["part", *keys], "left")
            .withColumn("position", F.col("position") + F.coalesce("earlier", F.lit(0)))
            .select(*rows.columns, "position"))


def digests(blocks: DataFrame, keys: list[str], number: str, text: str, separator: str) -> DataFrame:
    """``(keys, sha256)``: the SHA-256, in lowercase hex, of each group's texts joined by
    ``separator`` in the order of ``number``; NULL texts are left out.

    A hash runs over its input in sequence, so a group's blocks stream through one task,
    one batch at a time.
    """
    rows = (blocks.filter(F.col(text).isNotNull())
            .select(*keys, F.col(number).alias("number"), F.col(text).alias("text"))
            .repartition(*keys).sortWithinPartitions(*keys, "number"))
    between = separator.encode()
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None

        def out(done: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*done)] or [()] * (len(keys) + 1)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())],
                names=[*keys, "sha256"])

        for batch in batches:
            done = []
            for *key, text_part in zip(*(column(batch, k).to_pylist() for k in keys),
                                       column(batch, "text").to_pylist()):
                if key == group:
                    state.update(between)
                else:
                    if group is not None:
                        done.append((*group, state.hexdigest()))
                    group, state = key, hashlib.sha256()
                state.update(text_part.encode())
            yield out(done)
        if group is not None:
            yield out([(*group, state.hexdigest())])

    return rows.mapInArrow(run, ", ".join(f"{k} long" for k in keys) + ", sha256 string")
