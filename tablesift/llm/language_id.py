"""Language identification with a bidirectional gated recurrent network.

The network reads UTF-8 bytes in both directions and labels every position of
a text with language probabilities; a document's probabilities are their mean.
It is trained here, in NumPy, by backpropagation through time on a bounded
sample of labelled documents. Texts are read whole, cut into windows that the
network processes side by side.

A text that is NULL or has no letter is undetermined: ``und`` with score 0. So
is every text when no labelled document exists to learn from. Rows are judged
alone, so repeated ids and rows do not matter; documents without a language are
not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesift.llm.text import column, text_chunks

SCHEMA = "doc_id long, lang_pred string, score double"

#: Bytes of a window; each window starts from an empty state in both directions.
WINDOW = 96


class ByteNetwork:
    """One gated recurrent layer per direction over byte embeddings, and a
    softmax over both directions' states at every position.

    Arrays are laid out (direction, unit, window). The first two thirds of the
    gate units are the update and reset gates, the last third the candidate.
    """

    def __init__(self, languages: list[str], units: int = 6, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"input": draw(2, 3 * units, 256), "state": draw(2, 3 * units, units),
                        "out": draw(len(languages), 2 * units),
                        "bias": np.zeros((len(languages), 1), np.float32)}

    def states(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States at every position, (position, 2 * units, window), for windows
        ``x`` of shape (position, window). ``keep`` collects what training needs."""
        w_in, w_state, k = self.weights["input"], self.weights["state"], self.units
        length, n = x.shape
        out = np.empty((length, 2, k, n), np.float32)
        h = np.zeros((2, k, n), np.float32)
        a, g = np.empty((2, 2, 3 * k, n), np.float32)
        new = np.empty_like(h)
        for t in range(length):
            np.take(w_in[0], x[t], axis=1, out=a[0], mode="clip")
            np.take(w_in[1], x[length - 1 - t], axis=1, out=a[1], mode="clip")
            np.matmul(w_state, h, out=g)
            gates, inner = a[:, :2 * k], g[:, 2 * k:]
            gates += g[:, :2 * k]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            np.multiply(gates[:, k:], inner, out=new)
            new += a[:, 2 * k:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h.copy(), gates.copy(), new.copy(), inner.copy()))
            h -= new
            h *= gates[:, :k]
            h += new
            out[t, 0], out[length - 1 - t, 1] = h
        return out.reshape(length, 2 * k, n)

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities, (position, language, window)."""
        p = self.weights["out"] @ states
        p += self.weights["bias"]
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the positions that hold text."""
        keep: list = []
        states, k = self.states(x, keep), self.units
        length, n = x.shape
        error = self.probabilities(states)
        error[:, label, np.arange(n)] -= 1
        error *= (x > 0)[:, None] / max(1, int((x > 0).sum()))
        grad = {"out": np.einsum("tcn,tkn->ck", error, states, optimize=True),
                "bias": error.sum(axis=(0, 2))[:, None]}
        back = (self.weights["out"].T @ error).reshape(length, 2, k, n)
        w_state = self.weights["state"]
        d_in = np.empty((length, 2, 3 * k, n), np.float32)
        d_state, dh = np.zeros_like(w_state), np.zeros((2, k, n), np.float32)
        for t in reversed(range(length)):
            h, gates, new, inner = keep[t]
            update, reset = gates[:, :k], gates[:, k:]
            dh[0] += back[t, 0]
            dh[1] += back[length - 1 - t, 1]
            d_new = dh * (1 - update) * (1 - new * new)
            d = np.concatenate([dh * (h - new) * update * (1 - update),
                                d_new * inner * reset * (1 - reset), d_new], axis=1)
            d_in[t, 0], d_in[length - 1 - t, 1] = d
            d[:, 2 * k:] *= reset
            d_state += d @ h.transpose(0, 2, 1)
            dh = dh * update + w_state.transpose(0, 2, 1) @ d
        seen = np.zeros((256, x.size), np.float32)
        seen[x.ravel(), np.arange(x.size)] = 1
        flat = d_in.transpose(1, 2, 0, 3).reshape(6 * k, -1)
        grad["input"], grad["state"] = (flat @ seen.T).reshape(2, 3 * k, 256), d_state
        return grad

    def train(self, x: np.ndarray, label: np.ndarray, steps: int = 200, batch: int = 128,
              rate: float = 0.02, seed: int = 2) -> None:
        """Adam steps on random batches of the windows ``x`` (window, position)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            for k, g in self.gradients(np.ascontiguousarray(x[rows].T), label[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                size = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
                self.weights[k] -= size * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)


def windows(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents into windows of WINDOW bytes, padded with zeros:
    ``(bytes (window, position), document of each window)``."""
    size = np.diff(edges)
    count = -(-size // WINDOW)
    out = np.zeros(int(count.sum()) * WINDOW, np.uint8)
    for to, a, b in zip((np.cumsum(count) - count) * WINDOW, edges, edges[1:]):
        out[to:to + b - a] = data[a:b]
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(size)), count)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = 400, steps: int = 200) -> ByteNetwork | None:
    """Train on at most ``per_language`` documents of each language, chosen by a
    hash of their id. Their texts reach the driver."""
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"))
              .withColumn("nth", nth).filter(F.col("nth") <= per_language).select(F.col("doc_id").alias("__id")))
    rows = (labelled.join(F.broadcast(chosen.distinct()), docs[id_col] == F.col("__id"))
            .select(docs[id_col].alias("doc_id"), docs[lang_col].alias("lang"),
                    docs[text_col].alias("text")).toArrow().sort_by("doc_id"))
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    if not languages:
        return None
    label = np.array([languages.index(v) for v in rows["lang"].to_pylist()])
    parts = [(windows(data, edges), label[at:upto])
             for at, upto, data, edges in text_chunks(rows["text"].combine_chunks())]
    x = np.concatenate([w for (w, _), _ in parts])
    y = np.concatenate([part[doc] for (_, doc), part in parts])
    network = ByteNetwork(languages)
    if len(x):
        network.train(x, y, steps)
    return network


def classify(network: ByteNetwork, data: np.ndarray, edges: np.ndarray,
             side_by_side: int = 4096) -> np.ndarray:
    """Mean language probabilities over each document's bytes, (document, language)."""
    x, doc = windows(data, edges)
    sums = np.zeros((len(edges) - 1, len(network.languages)))
    for a in range(0, len(x), side_by_side):
        part = np.ascontiguousarray(x[a:a + side_by_side].T)
        p = network.probabilities(network.states(part))
        total = np.einsum("tcn,tn->nc", p, (part > 0).astype(np.float32))
        for c in range(total.shape[1]):
            sums[:, c] += np.bincount(doc[a:a + side_by_side], total[:, c], len(sums))
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if network is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = np.array([*net.languages, "und"], object)
        for batch in batches:
            ids, texts = column(batch, "doc_id"), column(batch, "text")
            letters = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            for at, upto, data, edges in text_chunks(texts, 2 << 20):
                p = classify(net, data, edges)
                found = letters[at:upto] & (p.sum(axis=1) > 0)
                best = np.where(found, p.argmax(axis=1), len(names) - 1)
                value = np.where(found, np.clip(p.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, upto - at), pa.array(names[best], pa.string()), pa.array(value)],
                    names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(judge, SCHEMA)
