"""Helpers shared by the text operators.

Words are maximal runs of characters other than space and U+0009..U+000D.
``WordBatch`` finds and hashes the words of many documents at once on the
UTF-8 bytes of an Arrow column, without a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.session import checkpoint_dir, materialize, work_path

#: White space between words, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least n of each."""
    have = _POWERS.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, _SLICE + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        up, down = (np.ones(size, np.uint64) for _ in range(2))
        up[1:], down[1:] = _BASE, inverse
        have = _POWERS[0] = np.cumprod(up), np.cumprod(down)
    return have


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


class WordBatch:
    """Word positions of several documents.

    ``data`` holds the documents' bytes end to end and ``edges`` their n + 1
    boundaries; ``start`` and ``end`` are the words' byte ranges, and
    ``first[i]:first[i + 1]`` are the words of document i.
    """

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        self.data, self.edges = data, edges
        inside = np.empty(len(data) + 2, bool)
        inside[0] = inside[-1] = False
        inside[1:-1] = ~is_space(data)
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cuts = edges[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        starts[cuts] = inside[1:-1][cuts]
        ends[cuts - 1] = inside[1:-1][cuts - 1]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, edges)
        self.counts = np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, limit: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of at most its first ``limit`` bytes."""
        end = self.end if limit is None else np.minimum(self.end, self.start + limit)
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            base = self.start[at]
            upto = max(at + 1, int(np.searchsorted(self.end, base + _SLICE, "right")))
            size = int(self.end[upto - 1] - base)
            up, down = powers(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[base:base + size]] * up[:size], out=sums[1:])
            s, e = self.start[at:upto] - base, end[at:upto] - base
            out[at:upto] = (sums[e] - sums[s]) * down[s]
            at = upto
        return mix64(out)

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def text_chunks(text: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of at most ``max_bytes`` (or one
    longer row): ``(first row, end row, bytes, boundaries)``. NULL is empty."""
    if not len(text):
        return
    text = text.cast(pa.large_string()) if not pa.types.is_large_string(text.type) else text
    if text.null_count:
        text = text.fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    buffer = text.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(text):
        upto = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        upto = min(len(text), max(at + 1, upto))
        yield at, upto, data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at]
        at = upto


def word_batches(text: pa.Array, max_bytes: int = 4 << 20,
                 lower: bool = False) -> Iterator[tuple[int, int, WordBatch]]:
    """``text_chunks`` with the words found; ``lower`` maps A-Z to a-z first."""
    for at, upto, data, edges in text_chunks(text, max_bytes):
        yield at, upto, WordBatch(lower_ascii(data) if lower else data, edges)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def _give_back() -> None:
    _POWERS.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def lean(run: Callable) -> Callable:
    """``run``, a function for mapInArrow, after which the memory it has freed goes back to
    the system. Python workers outlive their tasks, and would otherwise keep it while they
    wait and while other stages run beside them."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _give_back()

    return task


def small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting if it is counted to have at most
    ``max_rows`` narrow rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def ambiguous(rows: DataFrame, id_col: str) -> bool:
    """Whether ids are missing or repeated, so that they do not tell rows apart."""
    return not rows.groupBy(id_col).count().filter((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the session's checkpoint
    folder and read it back, so that later uses neither recompute it nor
    depend on the executors that made it. Without such a folder it is persisted."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return materialize(df)
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
