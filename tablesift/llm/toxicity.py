"""Toxic passages by maximum-scoring segment search.

A word's score is its log-odds of appearing in toxic rather than clean text,
learned from labelled documents. Dirichlet priors keep rare words moderate: an
unseen word is expected to behave like the words that share its first
characters, and an unseen beginning like text in general. One linear scan per
document then finds every segment of words whose total score no shorter or
longer neighbour improves. For chance segments in clean text such totals follow an
extreme-value law, which turns a segment's score and the document's length
into an expected number of equally good segments by chance. The best segment's
surprise, calibrated on the labelled documents, is the document's score.

NULL and empty texts have no segments and get the lowest score. Rows are scored
alone, so repeated ids and rows do not matter. Labels that are NULL are ignored;
without labels of both classes nothing can be learned and every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import WordBatch, column, lean, mix64, stored, word_batches

#: Bytes of a word's beginning that its prior is taken from.
STEM = 5
#: Score of a word that is not telling; passages end where such words prevail.
OTHER = -0.05

SEGMENTS = "array<struct<first:long,end:long,surprise:double>>"


@dataclass
class ToxicityModel:
    """Scores of telling words and stems by sorted hash, and the calibration."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    other: float          # score of every word not listed
    decay: float          # of the extreme-value law
    slope: float = 1.0
    offset: float = 0.0

    def scores(self, words: WordBatch) -> np.ndarray:
        out = np.full(len(words.start), self.other)
        for hashes, known, value in ((words.hashes(STEM), self.stems, self.stem_scores),
                                     (words.hashes(), self.words, self.word_scores)):
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                out[hit] = value[at[hit]]
        return out

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.offset, -30, 30)))


def best_segments(positions: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal segments ``(first word, end word, score)`` of a document whose
    word ``positions[i]`` scores ``scores[i]`` and any other word ``other`` < 0.

    A segment is kept with the running total before it (low) and after it
    (high), and with the nearest earlier segment whose low is smaller. Following
    those links keeps the scan linear. A new segment absorbs the linked one, and
    all between, for as long as that raises its score.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for p, s in zip(positions, scores):
        total += other * (p - at)
        at = p + 1
        start, low = p, total
        total += s
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, _, low, _, before = found[j]
            del found[j:]
            j = before
        found.append((start, p + 1, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def surprises(model: ToxicityModel, words: WordBatch) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """Per document, the surprise (negative natural logarithm of the expected number by
    chance) of its best segment, and all segments expected less than once."""
    scores = model.scores(words)
    told = np.flatnonzero(scores != model.other)
    cut = np.searchsorted(told, words.first)
    out, all_segments = np.zeros(len(words.counts)), []
    for i, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())):
        found = []
        if b > a:
            noise = math.log(max(int(words.counts[i]), 1))
            found = [(x, y, model.decay * s - noise) for x, y, s in best_segments(
                (told[a:b] - words.first[i]).tolist(), scores[told[a:b]].tolist(), model.other)]
            out[i] = max([0.0, *(s for _, _, s in found)])
        all_segments.append([f for f in found if f[2] > 0])
    return out, all_segments


def _first_of_copies(sample: DataFrame) -> DataFrame:
    """``sample`` with one document for each value of a one-hash MinHash of word
    pairs. Near copies nearly always share that value and unrelated texts hardly
    ever, so a text copied many times does not make its rare words look telling."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto, words in word_batches(column(batch, "text"), lower=True):
                h = words.hashes()
                pairs = mix64(h[:-1] * np.uint64(3) + h[1:]) if len(h) > 1 else h
                marks = [int(pairs[a:a + n - 1].min() >> np.uint64(1)) if n > 1 else -1
                         for a, n in zip(words.first.tolist(), words.counts.tolist())]
                rows = batch.slice(at, upto - at)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(marks, pa.int64())],
                                                 names=[*rows.schema.names, "mark"])
    return sample.mapInArrow(lean(mark), "text string, toxic int, mark long").dropDuplicates(["mark", "toxic"])


def _key_counts(sample: DataFrame) -> DataFrame:
    """``(stem, key, bad, n)``: toxic and all documents with a word or stem hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = column(batch, "toxic").to_numpy(zero_copy_only=False)
            for at, upto, words in word_batches(column(batch, "text"), lower=True):
                doc = words.documents()
                for stem, h in ((False, words.hashes()), (True, words.hashes(STEM))):
                    _, once = np.unique(mix64(h + mix64(doc.astype(np.uint64))), return_index=True)
                    key, of, n = np.unique(h[once], return_inverse=True, return_counts=True)
                    bad = np.bincount(of, toxic[at:upto][doc[once]], len(key))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), stem)), pa.array(key.view(np.int64)),
                         pa.array(bad.astype(np.int64)), pa.array(n.astype(np.int64))],
                        names=["stem", "key", "bad", "n"])
    return (sample.mapInArrow(lean(count), "stem boolean, key long, bad long, n long")
            .groupBy("stem", "key").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        max_documents: int = 30_000, max_keys: int = 50_000, prior: float = 2.0) -> ToxicityModel | None:
    """Learn from at most ``max_documents`` labelled documents, chosen by a hash
    of their id, and keep the ``max_keys`` most telling words and stems."""
    chosen = (labels.filter("toxic IN (0, 1)").select(F.col(id_col).alias("__id"), F.col("toxic").cast("int").alias("toxic"))
              .groupBy("__id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("__id"), "__id").limit(max_documents))
    sample = docs.join(F.broadcast(chosen), docs[id_col] == F.col("__id")).select(
        docs[text_col].alias("text"), "toxic")
    sample = stored(_first_of_copies(sample).select("text", "toxic"), "toxicity-sample")
    classes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return None
    counts = stored(_key_counts(sample), "toxicity-words")
    base = classes[1] / (classes[0] + classes[1])
    logit = math.log(base / (1 - base))
    # By chance, a word has so high a toxic share with a probability of at most
    # exp(-evidence); only words that stand out among all words are kept.
    share = F.col("bad") / F.col("n")
    evidence = F.col("n") * (share * F.log(share / base)
                             + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0))
    top = (counts.filter(share > base).withColumn("evidence", evidence)
           .filter(F.col("evidence") > math.log(max(counts.count(), 1)) + 1)
           .orderBy(F.desc("evidence"), "key").limit(max_keys))
    rows = top.toPandas()
    rate = (rows["bad"] + prior * base) / (rows["n"] + prior)
    rows["score"] = np.log(rate / (1 - rate)) - logit
    rows["hash"] = rows["key"].to_numpy(np.int64).view(np.uint64)
    rows = rows[rows["score"] > 0].sort_values("hash")
    word, stem = rows[~rows["stem"].astype(bool)], rows[rows["stem"].astype(bool)]
    # Clean text is made of the listed words, as often as clean documents have
    # them, and of other words, which speak slightly against toxicity.
    size = counts.filter("NOT stem").agg(F.sum(F.col("n") - F.col("bad")).alias("n")).first().n or 1
    clean = (word["n"] - word["bad"] + 0.5).to_numpy(float) / size
    scores = np.append(word["score"].to_numpy(float), OTHER)
    model = ToxicityModel(word["hash"].to_numpy(), scores[:-1], stem["hash"].to_numpy(),
                          stem["score"].to_numpy(float), OTHER,
                          _decay(scores, np.append(clean, max(1 - clean.sum(), 0.0))))
    _calibrate(model, sample)
    return model


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(decay * score)) = 1 over clean text."""
    low, high = 1e-3, 1.0
    value = lambda d: float((share * np.exp(np.minimum(d * scores, 700))).sum()) - 1
    while value(high) < 0 and high < 8:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 0 else (low, middle)
    return high


def _calibrate(model: ToxicityModel, sample: DataFrame) -> None:
    """Fit slope and offset of a logistic curve from surprise to label."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = column(batch, "toxic")
            for at, upto, words in word_batches(column(batch, "text"), lower=True):
                yield pa.RecordBatch.from_arrays(
                    [toxic.slice(at, upto - at), pa.array(np.round(surprises(model, words)[0], 1))],
                    names=["toxic", "x"])
    rows = (sample.mapInArrow(lean(measure), "toxic int, x double")
            .groupBy("toxic", "x").count().toPandas())
    x, y, n = rows["x"].to_numpy(), rows["toxic"].to_numpy(float), rows["count"].to_numpy(float)
    n /= n.sum()
    y = np.where(y == 1, 0.999, 0.001)
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (n * (p - y)) + 1e-4 * w
        step = np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + 1e-4 * np.eye(2), gradient)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.offset = max(float(w[0]), 1e-3), float(w[1])


def _judged(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    """``docs`` with the column ``__judged`` of score and significant segments."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    segment = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))

    @F.arrow_udf(f"struct<toxicity:double,segments:{SEGMENTS}>")
    def judge(texts: pa.Array) -> pa.Array:
        p, segments = [np.empty(0)], []
        for _, _, words in word_batches(texts, lower=True):
            x, found = surprises(shared.value, words)
            p.append(shared.value.probability(x))
            segments += [[{"first": a, "end": b, "surprise": s} for a, b, s in f] for f in found]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(p)), pa.array(segments, segment)],
                                          names=["toxicity", "segments"])

    return docs.withColumn("__judged", judge(F.col(text_col)))


def score(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_segments``, the word ranges
    of significant passages with their surprise."""
    if model is None:
        return docs.select("*", F.lit(0.0).alias("toxicity"), F.lit(None).cast(SEGMENTS).alias("toxic_segments"))
    return _judged(docs, model, text_col).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col("__judged.toxicity").alias("toxicity"),
        F.col("__judged.segments").alias("toxic_segments"))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, limit: float = 0.5,
               text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more."""
    if model is None:
        return docs
    return _judged(docs, model, text_col).filter(F.col("__judged.toxicity") < limit).drop("__judged")
