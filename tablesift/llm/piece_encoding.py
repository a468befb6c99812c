"""SentencePiece encoding by a Viterbi search over a word lattice, and decoding.

The lattice holds every substring of a word that is a piece. It is built and searched with
NumPy on columns, for many distinct words at once and inside each task: from left to right,
the best-scored way to reach every position is kept. A task remembers words that it has
encoded. Sending every occurrence of a word to a table of words and back would instead
shuffle the corpus several times.

A word takes the one space before it along; other white space is encoded by itself, and
characters without a piece as their bytes. Decoding therefore returns exactly the text.
NULL is encoded as NULL and the empty text as no pieces. Rows are encoded alone, so
repeated ids and rows do not matter.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import column, lean, text_chunks

_SEGMENT = re.compile(rb"\x20?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]")
#: Score of a byte of a character that no piece covers.
BYTE_SCORE = -100.0
#: Bytes of texts taken together, of words encoded together, and of words remembered.
TEXTS, WORDS, REMEMBERED = 1 << 20, 1 << 18, 48 << 20


def read_model(path: str | None = None) -> list[tuple[int, bytes, float]]:
    """``(id, text, score)`` of a SentencePiece model's pieces, by default those of
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Such a model ranks its pieces by frequency but holds no probabilities; a piece's
    score is the logarithm of one that falls with its rank. Byte pieces have their
    byte as text and BYTE_SCORE.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            out.append((i, bytes([int(piece[3:5], 16)]), BYTE_SCORE))
        elif not (model.is_control(i) or model.is_unknown(i)):
            out.append((i, piece.replace("▁", " ").encode(), -math.log(i + 1) - 1))
    return out


class Lattice:
    """The piece table as a trie of byte steps, which joins all substrings with a
    common beginning at once."""

    def __init__(self, pieces: Iterable[tuple[int, bytes, float]]):
        steps: list[dict[int, int]] = [{}]
        ends: dict[int, tuple[int, float]] = {}
        self.text: dict[int, bytes] = {}
        self.byte_ids = np.full(256, -1)
        for i, text, score in pieces:
            self.text[i] = text
            if score == BYTE_SCORE:
                self.byte_ids[text[0]] = i
                continue
            node = 0
            for byte in text:
                if byte not in steps[node]:
                    steps[node][byte] = len(steps)
                    steps.append({})
                node = steps[node][byte]
            ends[node] = i, score
        self.step = np.zeros((len(steps), 256), np.uint16 if len(steps) < 1 << 16 else np.int32)
        for node, after in enumerate(steps):
            if after:
                self.step[node, list(after)] = list(after.values())
        self.piece = np.full(len(steps), -1, np.int32)
        self.score = np.zeros(len(steps))
        for node, (i, score) in ends.items():
            self.piece[node], self.score[node] = i, score

    def matches(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every substring that is a piece: ``(from, to, piece, score)``. ``end`` is
        where the word of each position ends."""
        at = np.arange(len(data))
        to, node, found = at, np.zeros(len(data), np.int32), []
        while len(at):
            node = self.step[node, data[to]].astype(np.int32)
            to = to + 1
            hit = self.piece[node] >= 0
            found.append((at[hit], to[hit], self.piece[node[hit]], self.score[node[hit]]))
            go = np.flatnonzero((node > 0) & (to < end[at]))
            at, to, node = at[go], to[go], node[go]
        return tuple(np.concatenate(c) for c in zip(*found))

    def encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its best piece ids, as packed 32-bit integers. The lattice of some
        ``WORDS`` bytes of words is held at a time."""
        at = size = 0
        for i, word in enumerate(words):
            size += len(word)
            if size >= WORDS or i == len(words) - 1:
                yield from zip(words[at:i + 1], self.best(words[at:i + 1]))
                at, size = i + 1, 0

    def best(self, words: list[bytes], with_bytes: bool = False) -> list[bytes]:
        """The best piece ids of each word. With bytes, every byte counts as a piece as well."""
        size = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        edge = np.append(0, np.cumsum(size))
        begin, end = np.repeat(edge[:-1], size), np.repeat(edge[1:], size)
        a, b, piece, score = self.matches(data, end)
        if with_bytes:
            each = np.arange(len(data))
            a, b = np.append(a, each), np.append(b, each + 1)
            piece = np.append(piece, self.byte_ids[data])
            score = np.append(score, np.full(len(data), BYTE_SCORE))
        # Positions are shifted by the word number, so that each word has its own start and end.
        word = np.repeat(np.arange(len(words)), size)
        depth = b - begin[a]
        a, b = a + word[a], b + word[a]
        order = np.argsort(depth * (len(data) + len(words) + 1) + b, kind="stable")
        a, b, piece, score, depth = a[order], b[order], piece[order], score[order], depth[order]
        best = np.full(len(data) + len(words), -np.inf)
        best[edge[:-1] + np.arange(len(words))] = 0
        came, by = np.zeros(len(best), np.int64), np.full(len(best), -1, np.int32)
        cuts = np.flatnonzero(np.diff(depth, prepend=0, append=0)) if len(depth) else []
        for low, high in zip(cuts[:-1], cuts[1:]):
            total = best[a[low:high]] + score[low:high]
            target = b[low:high]
            first = np.flatnonzero(np.diff(target, prepend=-1))
            top = np.maximum.reduceat(total, first)
            run = np.repeat(np.arange(len(first)), np.diff(np.append(first, high - low)))
            win = np.flatnonzero(total == top[run])[::-1]
            best[target[first]] = top
            came[target[win]], by[target[win]] = a[low:high][win], piece[low:high][win]
        # Walk back from all word ends together.
        at, who = edge[1:] + np.arange(len(words)), np.arange(len(words))
        reached = np.isfinite(best[at])
        start = edge[:-1] + np.arange(len(words))
        at, who, back = at[reached], who[reached], []
        while len(at):
            back.append((who, by[at]))
            at = came[at]
            go = at > start[who]
            at, who = at[go], who[go]
        out = [b""] * len(words)
        if back:
            who = np.concatenate([w for w, _ in back])[::-1]
            ids = np.concatenate([p for _, p in back])[::-1]
            order = np.argsort(who, kind="stable")
            raw, cut = ids[order].astype(np.int32).tobytes(), np.append(0, np.cumsum(np.bincount(who, minlength=len(words)))) * 4
            out = [raw[x:y] for x, y in zip(cut[:-1].tolist(), cut[1:].tolist())]
        if not with_bytes and not reached.all():
            rest = np.flatnonzero(~reached).tolist()
            for i, ids in zip(rest, self.best([words[i] for i in rest], True)):
                out[i] = ids
        return out



def encode(docs: DataFrame, model: list[tuple[int, bytes, float]], id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``(doc_id, pieces, n_pieces, exact)`` for every row. ``exact`` tells whether
    decoding the pieces gives the text again."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, known, size = Lattice(shared.value), {}, 0
        for batch in batches:
            ids, texts = column(batch, "doc_id"), column(batch, "text")
            null = texts.is_null().to_numpy(zero_copy_only=False)
            for at, upto, data, edges in text_chunks(texts, TEXTS):
                raw, cuts = data.tobytes(), edges.tolist()
                # A text starts as if after a space, like any word; decoding drops it.
                split = [_SEGMENT.findall(b" " + raw[a:b]) if b > a else [] for a, b in zip(cuts, cuts[1:])]
                if size > REMEMBERED:
                    known, size = {}, 0
                for word, ids_of in lattice.encode(list({w for words in split for w in words if w not in known})):
                    known[word] = ids_of
                    size += len(word) + len(ids_of) + 150
                packed = [b"".join([known[w] for w in words]) for words in split]
                flat = np.frombuffer(b"".join(packed), np.int32)
                lengths = np.array([len(p) // 4 for p in packed])
                ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
                pieces, exact = flat.tolist(), []
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    back = b"".join(map(lattice.text.__getitem__, pieces[ends[i]:ends[i + 1]]))
                    exact.append(back[1:] == raw[a:b])
                gone = null[at:upto]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, upto - at),
                     pa.ListArray.from_arrays(pa.array(ends, mask=np.append(gone, False)), pa.array(flat)),
                     pa.array(lengths.astype(np.int64), mask=gone), pa.array(exact, mask=gone)],
                    names=["doc_id", "pieces", "n_pieces", "exact"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(lean(run), "doc_id long, pieces array<int>, n_pieces long, exact boolean"))


def decode(encoded: DataFrame, model: list[tuple[int, bytes, float]]) -> DataFrame:
    """``encoded`` with the ``text`` of its ``pieces``."""
    shared = encoded.sparkSession.sparkContext.broadcast(dict((i, t) for i, t, _ in model))

    @F.arrow_udf("string")
    def join(pieces: pa.Array) -> pa.Array:
        text = shared.value
        return pa.array([None if p is None else b"".join(text[i] for i in p)[1:].decode("utf-8", "replace")
                         for p in pieces.to_pylist()], pa.string())

    return encoded.withColumn("text", join("pieces"))
