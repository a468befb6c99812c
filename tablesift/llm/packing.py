"""Packing of tokenised documents into training sequences of equal length and cost.

A sequence costs its tokens, and for each piece of a document in it the attention among
the piece's tokens, which grows with the square of its length. Documents are taken by
descending cost, and each goes to the sequence with the lowest cost so far that has room for
it. A document that fits nowhere whole is cut. All sequences but the last few of a window are
full; these have lengths that are powers of two, so nothing is padded.

Documents are packed in windows of a bounded number of tokens within a partition, in the order
in which they are read. Tasks thus need nothing from each other, and a task that runs again on
the same rows packs them in the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import column, word_batches

#: Tokens for which attention costs as much as all else: six times the model's width.
ATTENTION_SCALE = 6 * 1024
#: Tokens packed together: 1,024 sequences of 4,096.
WINDOW = 1 << 22
#: Bytes of remembered words and their ids at which a Python worker begins anew.
REMEMBERED = 96 << 20


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    return tokens + tokens * tokens / ATTENTION_SCALE


def assign(sizes: np.ndarray, length: int) -> np.ndarray:
    """Pack documents of these ``sizes`` into sequences of at most ``length`` tokens.

    Returns one row ``(document, start, tokens, sequence, offset)`` per piece. The sequences
    hold all tokens exactly: as many full ones as possible, then one for each binary digit
    of the rest.
    """
    sizes = np.asarray(sizes, np.int64)
    total = int(sizes.sum())
    rest = total % length
    room = np.array([length] * (total // length) + [1 << b for b in range(length.bit_length()) if rest >> b & 1], np.int64)
    capacity, spent, pieces = room.copy(), np.zeros(len(room)), []
    # Parts of a whole sequence's length fill one each.
    whole = np.repeat(np.arange(len(sizes)), sizes // length)
    first = np.cumsum(sizes // length) - sizes // length
    for sequence, document in enumerate(whole.tolist()):
        pieces.append((document, (sequence - int(first[document])) * length, length, sequence, 0))
    room[:len(whole)] = 0
    start, left = sizes - sizes % length, sizes % length
    open_ = np.arange(len(whole), len(room))
    for document in np.argsort(-left, kind="stable").tolist():
        at, tokens = int(start[document]), int(left[document])
        while tokens:
            free = room[open_]
            fits = free >= tokens
            here = int(np.argmin(np.where(fits if fits.any() else free > 0, spent[open_], np.inf)))
            sequence = int(open_[here])
            part = min(tokens, int(free[here]))
            pieces.append((document, at, part, sequence, int(capacity[sequence] - free[here])))
            room[sequence] -= part
            spent[sequence] += cost(part)
            at, tokens = at + part, tokens - part
            if not room[sequence]:
                open_ = np.delete(open_, here)
    return np.array(pieces, np.int64).reshape(-1, 5)


class _Tokens:
    """Ids of whole texts, put together from those of their words.

    A word is encoded once; its ids are remembered in flat arrays sorted by the word's hash.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.names, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.begin, self.count = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, names: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new ``words`` with these ascending ``names``."""
        found = []
        for at in range(0, len(words), 10_000):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(words[at:at + 10_000], add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))
        at = np.searchsorted(self.names, names)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.names = np.insert(self.names, at, names)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, text: pa.Array, closing: int) -> Iterator[np.ndarray]:
        for _, _, words in word_batches(text):
            names, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            if 24 * len(self.names) + 4 * len(self.ids) > REMEMBERED:
                self.forget()
            at = np.searchsorted(self.names, names)
            new = np.flatnonzero(np.append(self.names, np.uint64(0))[at] != names) if len(self.names) else np.arange(len(names))
            if len(new):
                raw = words.data.tobytes()
                begin, end = words.start[first[new]].tolist(), words.end[first[new]].tolist()
                self.learn(names[new], [raw[a:b].decode() for a, b in zip(begin, end)])
                at = np.searchsorted(self.names, names)
            counts = self.count[at][which]
            to = np.append(0, np.cumsum(counts))
            ids = self.ids[np.repeat(self.begin[at][which] - to[:-1], counts) + np.arange(to[-1])]
            for a, b in zip(to[words.first[:-1]].tolist(), to[words.first[1:]].tolist()):
                yield np.append(ids[a:b], np.uint32(closing))


@lru_cache(1)
def _tokens(path: str) -> _Tokens:
    """Shared by the tasks that a Python worker runs one after another."""
    return _Tokens(path)


def pack(docs: DataFrame, tokenizer: str | None = None, closing: int = 2, length: int = 4096,
         window: int = WINDOW) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``, one row per piece
    of a document in ``docs`` (``doc_id``, ``text``).

    A document's tokens are those of its text (NULL: none) and ``closing``. ``start`` and
    ``length`` tell which of its ``doc_tokens`` the piece holds, ``ids`` are these as
    little-endian 32-bit integers, and ``offset`` is where the piece begins in its sequence.
    ``tokenizer`` is a file of the tokenizers library that splits at white space, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Every row is packed, also
    rows with a repeated or NULL id.
    """
    if length & (length - 1):
        raise ValueError("the length of sequences must be a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ids, held, size, sequences = _tokens(path), [], [], 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            base = column(batch, "part")[0].as_py() << 33
            for doc, found in zip(column(batch, "doc_id").to_pylist(), tokens.encode(column(batch, "text"), closing)):
                ids.append(doc)
                held.append(found)
                size += len(found)
                if size >= window:
                    yield out(ids, held, base + sequences)
                    sequences += size // length + length.bit_length()
                    ids, held, size = [], [], 0
        if held:
            yield out(ids, held, base + sequences)

    def out(ids: list, held: list[np.ndarray], base: int) -> pa.RecordBatch:
        pieces = assign(np.array([len(t) for t in held]), length)
        document, start, tokens, sequence, offset = pieces.T
        raw = [held[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(document.tolist(), start.tolist(), tokens.tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[d] for d in document.tolist()], pa.int64()), pa.array(start), pa.array(tokens),
             pa.array(raw, pa.binary()), pa.array(np.array([len(t) for t in held], np.int64)[document]),
             pa.array(base + sequence), pa.array(offset)],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().alias("part")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
