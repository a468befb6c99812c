"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Two documents are linked
when their sets' Jaccard similarity reaches a threshold, and linked documents
form components.

1. Each set is reduced to minima of 1024 hash functions. Groups of four of the first
   128 minima are band keys; of every minimum only the low two bits are kept,
   packed into longs. Each set also gets a parity sketch: 2048 cells, each telling
   whether an odd number of shingles falls into it.
2. Documents with equal sets are one node from here on, so groups of copies of
   any size cost one node.
3. Each band bucket links its members to one of them only, the one that shares buckets
   with most others, as the original of many copies does. Candidates whose packed
   bits agree too little, after correcting for bits that agree by chance, are dropped,
   as are those whose parity sketches differ in more cells than the sets of a linked pair
   can differ in shingles, which loses no link. The rest are confirmed on their full sets.
4. Members that still lie in another component than the one their bucket gathered
   around are tried with all members of other components. Pairs inside one component need no test, so a
   large group of near copies never expands into all its pairs.

A pair at similarity 0.8 shares no band with a probability of 5e-8, and the bit
test loses it with about 1e-6.

Documents without words (NULL and empty texts) have no shingles and no links;
those with fewer words than a shingle have one, all their words. Rows without an
id are returned unlinked. Repeated rows are equal sets. An id may stand for several
texts: documents are told apart by id and a hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.components import connected_components
from tablesift.llm.text import WordBatch, column, lean, mix64, small, stored, word_batches

BANDS, ROWS = 32, 4
HASHES = 1024
#: Longs of a parity sketch, 64 cells each; must be a power of two.
PARITY_LONGS = 32
#: How far below the threshold an estimate may lie; its standard deviation is 0.015.
MARGIN = 0.07

_random = np.random.default_rng(20240301)
_SCALE = (_random.integers(0, 2**31, HASHES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFT = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_SEED = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all documents, end to end, and the
    documents' boundaries in them."""
    h = words.hashes()
    keys = np.zeros(len(h), np.uint64)
    size = max(len(h) - width + 1, 0)
    for k in range(width):
        keys[:size] = mix64(keys[:size] * _SEED + h[k:k + size])
    parts, edges = [], [0]
    for a, n in zip(words.first.tolist(), words.counts.tolist()):
        if n >= width:
            part = np.sort(keys[a:a + n - width + 1])
            part = part[np.append(True, part[1:] != part[:-1])]
        elif n:
            part = np.array([n], np.uint64)
            for k in range(n):
                part = mix64(part * _SEED + h[a + k:a + k + 1])
        else:
            part = np.empty(0, np.uint64)
        parts.append(part)
        edges.append(edges[-1] + len(part))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(edges)


def minima(keys: np.ndarray, edges: np.ndarray, block: int = 1 << 15) -> np.ndarray:
    """The minimum of each hash function over each non-empty set: (function, set)."""
    x = (keys >> np.uint64(32)).astype(np.uint32)
    start = edges[:-1]
    out = np.empty((len(_SCALE), len(start)), np.uint32)
    at = 0
    while at < len(start):
        upto = min(len(start), max(at + 1, int(np.searchsorted(edges, edges[at] + block, "right")) - 1))
        part, cuts = x[edges[at]:edges[upto]], start[at:upto] - edges[at]
        hashed = np.empty_like(part)
        for k in range(len(_SCALE)):
            np.multiply(part, _SCALE[k], out=hashed)
            hashed += _SHIFT[k]
            out[k, at:upto] = np.minimum.reduceat(hashed, cuts)
        at = upto
    return out


def parities(keys: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The parity sketch of each non-empty set: (set, long). Two sketches differ in at
    most as many cells as the sets differ in elements."""
    bit = np.uint64(1) << (keys & np.uint64(63))
    place = (keys >> np.uint64(6)) & np.uint64(PARITY_LONGS - 1)
    return np.stack([np.bitwise_xor.reduceat(np.where(place == np.uint64(k), bit, np.uint64(0)), edges[:-1])
                     for k in range(PARITY_LONGS)], axis=1)


def signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, set_a, set_b, bands, bits, parity)`` for every row.
    Equal ``set_a, set_b`` mean equal sets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = (2 * np.arange(32, dtype=np.uint64))[None, :, None]
        for batch in batches:
            ids, hashes = column(batch, "doc_id"), column(batch, "text_hash")
            for at, upto, words in word_batches(column(batch, "text"), lower=True):
                keys, edges = shingle_sets(words, width)
                n = np.diff(edges)
                full = np.flatnonzero(n)
                sums = np.zeros((2, len(n)), np.uint64)
                bands = np.zeros((len(n), BANDS), np.uint64)
                bits = np.zeros((len(n), HASHES // 32), np.uint64)
                parity = np.zeros((len(n), PARITY_LONGS), np.uint64)
                if len(full):
                    cuts = np.append(edges[:-1][full], edges[-1])
                    for row, seed in enumerate((0, 1)):
                        sums[row, full] = np.add.reduceat(mix64(keys + np.uint64(seed)), cuts[:-1])
                    parity[full] = parities(keys, cuts)
                    low = minima(keys, cuts).astype(np.uint64)
                    band = np.arange(BANDS, dtype=np.uint64)[:, None] + np.zeros((1, len(full)), np.uint64)
                    for k in range(ROWS):
                        band = mix64(band * _SEED + low[:BANDS * ROWS].reshape(BANDS, ROWS, -1)[:, k])
                    bands[full] = band.T
                    bits[full] = np.bitwise_or.reduce(
                        (low.reshape(-1, 32, len(full)) & np.uint64(3)) << place, axis=1).T
                long = lambda x: pa.array(np.ascontiguousarray(x).ravel().view(np.int64))
                lists = lambda x: pa.ListArray.from_arrays(
                    np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], long(x))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, upto - at), hashes.slice(at, upto - at), pa.array(n.astype(np.int64)),
                     long(sums[0]), long(sums[1]), lists(bands), lists(bits), lists(parity)],
                    names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands", "bits", "parity"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))
            .mapInArrow(lean(sign), "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, "
                              "bands array<long>, bits array<long>, parity array<long>"))


def estimate(a: str, b: str) -> F.Column:
    """Jaccard similarity estimated from two packed signatures: minima whose
    kept bits agree, corrected for the quarter that agrees by chance."""
    differ = None
    for k in range(HASHES // 32):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = F.bit_count(x) if differ is None else differ + F.bit_count(x)
    return 1 - differ / F.lit(HASHES * 0.75)


def may_reach(percent: int) -> F.Column:
    """Whether sets ``a`` and ``b`` can be ``percent`` similar: their parity sketches
    differ in no more cells than such sets can in shingles."""
    differ = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k]))
                  for k in range(PARITY_LONGS)), F.lit(0))
    return differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def full_sets(docs: DataFrame, needed: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``(node, keys)``: the shingle sets of the documents that ``needed`` lists as
    ``(node, __id, __hash)``, by id and hash of the text."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = column(batch, "node")
            for at, upto, words in word_batches(column(batch, "text"), lower=True):
                keys, edges = shingle_sets(words, width)
                yield pa.RecordBatch.from_arrays(
                    [nodes.slice(at, upto - at),
                     pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(keys.view(np.int64)))],
                    names=["node", "keys"])

    sets = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .join(small(needed, 1_000_000), (F.col("doc_id") == F.col("__id"))
                  & (F.xxhash64("text") == F.col("__hash")))
            .select("node", "text").mapInArrow(lean(collect), "node long, keys array<long>"))
    return stored(sets, "shingle-sets")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are at least ``percent`` similar."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("keys").alias("ka")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("keys").alias("kb")), "b"))
    common = F.size(F.array_intersect("ka", "kb"))
    return (both.select("a", "b", common.alias("n"), (F.size("ka") + F.size("kb") - common).alias("union"))
            .filter(F.col("n") * 100 >= F.col("union") * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row: documents whose sets of
    ``width``-word shingles are at least ``percent`` similar are linked, and
    ``component_id`` is the smallest id that links lead to."""
    return _grouped(docs, width, percent, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def _grouped(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component_id, kept)`` for every row; in each
    component one pair of ``doc_id`` and ``text_hash`` is kept."""
    signed = stored(signatures(docs, width, id_col, text_col), "signatures")
    linkable = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Nodes are numbered in the order of their first documents, so the smallest node of a
    # component has its smallest id.
    sets = (linkable.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
            .select("first.doc_id", "first.text_hash", "set_a", "set_b")
            .orderBy("doc_id", "text_hash", "set_a", "set_b"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "equal-sets")
    nodes = linkable.join(sets, ["doc_id", "text_hash", "set_a", "set_b"]).select(
        "node", "n_shingles", "bands", "bits", "parity")
    firsts = sets.select("node", F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(members.join(crowded, "key"), "band-buckets")
    sketches = stored(shared.groupBy("node").agg(F.sum("n").alias("met")).join(nodes, "node")
                      .dropDuplicates(["node"]), "sketches")
    hubs = stored(shared.join(sketches.select("node", "met"), "node").groupBy("key")
                  .agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("hub")), "hubs")
    star = stored(shared.join(hubs, "key").filter("node <> hub")
                  .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct(), "star")
    side = lambda x: sketches.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), *[
        F.col(name).alias(f"{name}_{x}") for name in ("bits", "bands", "parity")])
    alike = may_reach(percent) & (estimate("bits_a", "bits_b") >= percent / 100 - MARGIN)
    near = star.join(side("a").drop("bands_a"), "a").join(side("b").drop("bands_b"), "b").filter(alike).select("a", "b")
    near = stored(near, "star-pairs")
    needed = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(firsts, "node")
    links = stored(confirm(near, full_sets(docs, needed, width, id_col, text_col), percent), "links")
    labels = _components(links)

    # Strays lie in another component than their bucket's hub. They are tried with all
    # other components of the bucket, each pair in the first band that it shares.
    of_hub = (hubs.join(labels.select(F.col("node").alias("hub"), F.col("label").alias("main")), "hub", "left")
              .select("key", F.coalesce("main", "hub").alias("main")))
    placed = stored(shared.join(labels, "node", "left").join(of_hub, "key").select(
        "key", "band", "node", F.coalesce("label", "node").alias("label"), "main"), "placed")
    strays = placed.filter("label <> main")
    met = placed.join(strays.select("key").distinct(), "key", "left_semi")
    a = strays.select("key", "band", F.col("node").alias("a"), F.col("label").alias("la")).join(side("a"), "a")
    b = met.select(F.col("key").alias("key_b"), F.col("node").alias("b"), F.col("label").alias("lb"),
                   "main").join(side("b"), "b")
    first_shared = F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True) - 1
    rest = (a.join(b, (F.col("key") == F.col("key_b")) & (F.col("la") != F.col("lb"))
                   & ((F.col("lb") == F.col("main")) | (F.col("a") < F.col("b")))
                   & alike & (first_shared == F.col("band")))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    rest = stored(rest.join(star, ["a", "b"], "left_anti"), "cross-pairs")
    if rest.limit(1).count():
        needed = rest.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(firsts, "node")
        more = confirm(rest, full_sets(docs, needed, width, id_col, text_col), percent)
        labels = _components(stored(links.unionByName(more), "all-links"))

    roots = labels.filter("node = label").join(firsts, "node").select("label", F.col("__id").alias("root_id"))
    labels = labels.join(small(roots, 1_000_000), "label")
    named = (sets.join(labels, "node", "left")
             .select("set_a", "set_b", F.coalesce("root_id", "doc_id").alias("component"),
                     F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
                     (F.coalesce("label", "node") == F.col("node")).alias("root")))
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    first = F.col("root") & (F.col("doc_id") == F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "set_a", "set_b")
            .join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(linked, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(linked, first).otherwise(True).alias("kept")))


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(edges, edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct())


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest
    id. Columns are unchanged; repeated rows are reduced to one."""
    found = stored(_grouped(docs, width, percent, id_col, text_col), "near-copies")
    gone = found.filter("NOT kept").select(
        F.col("doc_id").alias("__gone"), F.col("text_hash").alias("__hash")).distinct()
    kept = docs.join(small(gone, 1_000_000), (docs[id_col] == F.col("__gone"))
                     & (F.xxhash64(text_col) == F.col("__hash")), "left_anti")
    repeated = found.filter("kept").groupBy("doc_id", "text_hash").count().filter("count > 1").limit(1).count()
    return kept.dropDuplicates([id_col, text_col]) if repeated else kept
