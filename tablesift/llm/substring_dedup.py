"""Repeated passages, found with prefix-partitioned suffix trees.

A suffix is the text from some word on. In a tree of all suffixes, every inner
node at least ``width`` words deep is a passage that occurs more than once; its
leaves are the places. All words of a passage are removed but for its first place:
the one with the smallest id, then the earliest.

The tree of a large corpus fits no machine, and few of its suffixes reach such a
node, so the work is split:

1. *Sifting.* A window of ``width`` words is represented by its smallest half-width
   word sequence (by hash). Equal windows have equal representatives, so only
   windows whose representative occurs twice can be repeated.
2. *Partitioning.* The suffixes at those windows are grouped by their first words.
   A common beginning is extended, up to three times, until no group holds
   more than ``group_size`` suffixes; the lengths come from one count over all texts.
3. *Subtrees.* Each group is sorted, which lays its subtree out in order: deep
   nodes are the runs of suffixes that agree on ``width`` words.

Before either shuffle a task settles what it can by itself: of each passage it sends
on only its own first place (or two, when sifting), so a passage that millions of documents
share costs a few rows per task.

Texts that are NULL have no words. Rows without an id are returned whole. Rows that
repeat an id count as one document and are never repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import WordBatch, ambiguous, column, mix64, word_batches
from tablesift.operators.results import with_row_id

CHUNK = 8 << 20
SLOTS = 1 << 16
_SEED = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)
#: Rows between tasks: arrays of suffix hashes (or sifting keys), ids and positions.
#: ``open`` rows still have to meet others; the rest is settled and only passes through.
PARCEL = "route int, open boolean, high binary, low binary, doc binary, pos binary"


def rolling(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, at the run's first word; zero where
    the words end before."""
    out = np.zeros(len(h), np.uint64)
    size = max(0, len(h) - width + 1)
    part = np.zeros(size, np.uint64)
    for k in range(width):
        part = part * _SEED + h[k:k + size]
    out[:size] = mix64(part)
    return out


def sliding(f: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """f over x[i:i + width] for every i that has so many."""
    have, part = 1, x
    while have * 2 <= width:
        part, have = f(part[:-have], part[have:]), have * 2
    rest = width - have
    return f(part[:len(part) - rest], part[rest:]) if rest else part


class Windows:
    """Windows of ``width`` words of a batch and their representatives."""

    def __init__(self, words: WordBatch, width: int):
        self.hashes, self.doc, self.half = words.hashes(), words.documents(), (width + 1) // 2
        n = len(self.hashes) - width + 1
        self.start = np.flatnonzero(self.doc[:n] == self.doc[width - 1:]) if n > 0 else np.empty(0, np.int64)
        self.place = self.start - words.first[self.doc[self.start]]
        self.width, self.span = width, width - self.half + 1
        if len(self.start):
            self.runs = rolling(self.hashes, self.half)
            self.least = sliding(np.minimum, self.runs[:n + self.span - 1], self.span)

    def representatives(self) -> tuple[np.ndarray, np.ndarray]:
        """``(key, document)`` of every place that represents some window."""
        if not len(self.start):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        # A place represents a window if it equals the largest of the minima of the
        # windows around it. Windows across two documents do not count.
        valid = np.zeros(len(self.least) + 2 * (self.span - 1), np.uint64)
        valid[self.start + self.span - 1] = self.least[self.start]
        around = sliding(np.maximum, valid, self.span)
        at = np.flatnonzero((around == self.runs[:len(around)]) & (around > 0))
        return self.runs[at], self.doc[at]

    def suffixes(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first ``width`` words from each window on, as four hashes of 32 bits
        in two columns that sort like the word sequences' hashes."""
        part = -(-self.width // 4)
        quarter = rolling(self.hashes, part) >> np.uint64(32)
        s = self.start[which]
        at = [s, s + part, s + min(2 * part, self.width - part), s + self.width - part]
        return ((quarter[at[0]] << np.uint64(32)) | quarter[at[1]],
                (quarter[at[2]] << np.uint64(32)) | quarter[at[3]])


def prefixes(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """Hashes of a suffix's first, first two, first three and all four quarters."""
    return [mix64(high >> np.uint64(32)), mix64(high), mix64(high * _SEED + (low >> np.uint64(32))),
            mix64(high * _SEED + low)]


def crowded_prefixes(docs: DataFrame, width: int, group_size: int) -> np.ndarray:
    """For three prefix lengths, the slots (hash modulo SLOTS) of all suffixes that hold
    more than ``group_size``. At most 3 x SLOTS counts reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, SLOTS), np.int64)
        for batch in batches:
            for _, _, words in word_batches(column(batch, "text"), CHUNK):
                w = Windows(words, width)
                if len(w.start):
                    for k, p in enumerate(prefixes(*w.suffixes(np.arange(len(w.start))))[:3]):
                        total[k] += np.bincount((p % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        flat = total.ravel()
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(flat[at])], names=["slot", "n"])

    rows = (docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot")
            .agg(F.sum("n").alias("n")).filter(F.col("n") > group_size).select("slot").collect())
    out = np.zeros(3 * SLOTS, bool)
    out[[r.slot for r in rows]] = True
    return out.reshape(3, SLOTS)


def parcels(route: np.ndarray, open_: bool, *columns: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One PARCEL row for each value of ``route``."""
    if not len(route):
        return
    order = np.argsort(route, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(route[order], prepend=-1)), len(order))
    data = []
    for c in columns:
        if c is None:
            data.append(pa.array([b""] * (len(cuts) - 1), pa.binary()))
        else:
            raw = np.ascontiguousarray(c[order])
            data.append(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
                None, pa.py_buffer((cuts * raw.itemsize).astype(np.int32)), pa.py_buffer(raw)]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(route[order][cuts[:-1]].astype(np.int32)), pa.array(np.full(len(cuts) - 1, open_)), *data],
        names=["route", "open", "high", "low", "doc", "pos"])


def unpack(batches: list[pa.RecordBatch], open_: bool) -> tuple[np.ndarray, ...]:
    """The columns of all parcels that are open or settled, end to end."""
    out = []
    for name, kind in (("high", np.uint64), ("low", np.uint64), ("doc", np.int64), ("pos", np.int32)):
        raw = [v for b in batches for v, o in zip(column(b, name).to_pylist(), column(b, "open").to_pylist())
               if o is open_]
        out.append(np.frombuffer(b"".join(raw), kind))
    return tuple(out)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted keys: where each value's run begins, and each row's run number."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new), np.cumsum(new) - 1


def settle(high: np.ndarray, low: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes into tree order. Returns the rows that come first at their
    node (one each) and those that an earlier place repeats."""
    order = np.lexsort((pos, doc, low, high))
    if not len(order):
        return order, order
    begin, run = runs(high[order], low[order])
    first = order[begin]
    again = (doc[order] != doc[first][run]) | (pos[order] != pos[first][run])
    return first, order[again]


def route_count(docs: DataFrame) -> int:
    """Parts that suffixes and documents are dealt to: enough for every shuffle partition."""
    return max(512, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def shared_keys(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, keys)``: each document's representatives that occur twice or more."""
    routes = route_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = column(batch, "doc_id").to_numpy()
            for at, upto, words in word_batches(column(batch, "text"), CHUNK):
                key, doc = Windows(words, width).representatives()
                if not len(key):
                    continue
                order = np.argsort(key, kind="stable")
                key, doc = key[order], ids[at:upto][doc[order]]
                begin, run = runs(key)
                # Two places are enough to show the others' tasks that a key is shared.
                rest = np.arange(len(key)) - begin[run] >= 2
                route = (mix64(key) % np.uint64(routes)).astype(np.int64)
                yield from parcels(route[~rest], True, key[~rest], None, doc[~rest], None)
                yield from parcels(route[rest], False, key[rest], None, doc[rest], None)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        key, _, doc, _ = unpack(batches, True)
        order = np.argsort(key, kind="stable")
        key, doc = key[order], doc[order]
        if len(key):
            begin, run = runs(key)
            twice = np.diff(np.append(begin, len(key)))[run] > 1
            key, doc = key[twice], doc[twice]
        settled = unpack(batches, False)
        key, doc = np.concatenate([key, settled[0]]), np.concatenate([doc, settled[2]])
        yield from parcels(doc % routes, False, key, None, doc, None)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, _, doc, _ = unpack(list(batches), False)
        yield from by_document(doc, key.view(np.int64), "keys")

    return (docs.mapInArrow(send, PARCEL).repartition("route").mapInArrow(meet, PARCEL)
            .repartition("route").mapInArrow(gather, "doc_id long, keys array<long>"))


def by_document(doc: np.ndarray, value: np.ndarray, name: str) -> Iterator[pa.RecordBatch]:
    """A row ``(doc_id, values)`` for each document."""
    if not len(doc):
        return
    order = np.lexsort((value, doc))
    begin, _ = runs(doc[order])
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[order][begin]), pa.ListArray.from_arrays(
            np.append(begin, len(doc)).astype(np.int32), pa.array(value[order]))], names=["doc_id", name])


def repeated_passages(docs: DataFrame, width: int, group_size: int) -> DataFrame:
    """``(doc_id, first, end)``: the word ranges that windows repeated from an earlier
    place cover, as two arrays."""
    crowded, routes = crowded_prefixes(docs, width, group_size), route_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(column(batch, "keys").is_valid())
            ids, keys = column(batch, "doc_id").to_numpy(), column(batch, "keys")
            for at, upto, words in word_batches(column(batch, "text"), CHUNK):
                w = Windows(words, width)
                if not len(w.start):
                    continue
                own = keys.slice(at, upto - at)
                of = np.repeat(np.arange(upto - at), own.value_lengths().to_numpy())
                tag = lambda key, doc: mix64(key + mix64(doc.astype(np.uint64)))
                known = np.unique(tag(own.flatten().to_numpy().view(np.uint64), of))
                mine = tag(w.least[w.start], w.doc[w.start])
                which = np.flatnonzero(known[np.minimum(np.searchsorted(known, mine), len(known) - 1)] == mine)
                high, low = w.suffixes(which)
                doc, pos = ids[at:upto][w.doc[w.start[which]]], w.place[which].astype(np.int32)
                first, again = settle(high, low, doc, pos)
                high, low = high[first], low[first]
                group, open_ = np.zeros(len(first), np.uint64), np.ones(len(first), bool)
                for k, p in enumerate(prefixes(high, low)):
                    group[open_] = p[open_]
                    if k < 3:
                        open_ &= crowded[k][(p % np.uint64(SLOTS)).astype(np.int64)]
                yield from parcels((group % np.uint64(routes)).astype(np.int64), True, high, low, doc[first], pos[first])
                yield from parcels(doc[again] % routes, False, None, None, doc[again], pos[again])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        high, low, doc, pos = unpack(batches, True)
        _, again = settle(high, low, doc, pos)
        settled = unpack(batches, False)
        doc, pos = np.concatenate([doc[again], settled[2]]), np.concatenate([pos[again], settled[3]])
        yield from parcels(doc % routes, False, None, None, doc, pos)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, doc, pos = unpack(list(batches), False)
        if not len(doc):
            return
        order = np.lexsort((pos, doc))
        doc, pos = doc[order], pos[order].astype(np.int64)
        # A passage ends where the next window starts after it, or in another document.
        new = np.append(True, (doc[1:] != doc[:-1]) | (pos[1:] > pos[:-1] + width))
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(doc)) - 1
        cuts, _ = runs(doc[begin])
        edges = np.append(cuts, len(begin)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[begin][cuts]), pa.ListArray.from_arrays(edges, pa.array(pos[begin])),
             pa.ListArray.from_arrays(edges, pa.array(pos[last] + width))], names=["doc_id", "first", "end"])

    # The same left join of the same columns as in remove_repeats, so that the texts are shuffled once.
    return (docs.join(shared_keys(docs.filter("doc_id IS NOT NULL"), width), "doc_id", "left")
            .select("doc_id", "text", "keys")
            .mapInArrow(send, PARCEL).repartition("route").mapInArrow(meet, PARCEL)
            .repartition("route").mapInArrow(gather, "doc_id long, first array<long>, end array<long>"))


def remove_repeats(docs: DataFrame, width: int = 20, group_size: int = 1_000_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, repeats, kept_text)`` for every row.

    ``repeats`` are the removed word ranges: maximal passages of at least ``width``
    words whose windows all start earlier too. ``kept_text`` joins the other words by spaces.
    Rows with the same id come one after another, by their text. Rows without an id are
    compared with nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if ambiguous(rows.filter("doc_id IS NOT NULL"), "doc_id"):
        placed = with_row_id(rows, ["doc_id", "text"], "row")
        row = F.when(F.col("doc_id").isNotNull(), F.col("row"))
        cut = remove_repeats(placed.select(row.alias("doc_id"), "text"), width, group_size)
        ids = placed.select(row.alias("row"), F.col("doc_id").alias("id")).filter("row IS NOT NULL")
        return cut.join(ids, cut["doc_id"] == ids["row"], "left").select(
            F.col("id").alias("doc_id"), *[c for c in cut.columns if c != "doc_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, end = (column(batch, c) for c in ("doc_id", "first", "end"))
            for at, upto, words in word_batches(column(batch, "text")):
                raw, edges, out = words.data.tobytes(), words.edges.tolist(), []
                for i, n in enumerate(words.counts.tolist()):
                    kept = raw[edges[i]:edges[i + 1]].split()
                    spans = list(zip(first[at + i].as_py() or (), end[at + i].as_py() or ()))
                    for a, b in reversed(spans):
                        del kept[a:b]
                    out.append((n, n - len(kept), [{"first": a, "end": b} for a, b in spans],
                                b" ".join(kept).decode("utf-8", "replace")))
                n, removed, spans, text = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, upto - at), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                     pa.array(text, pa.string())], names=["doc_id", "n_words", "n_removed", "repeats", "kept_text"])

    return (rows.join(repeated_passages(rows, width, group_size), "doc_id", "left")
            .select("doc_id", "text", "first", "end")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, "
                             "repeats array<struct<first:long,end:long>>, kept_text string"))
