"""Token counts by greedy longest match, in one pass over each word.

A word is split into the longest vocabulary piece at its start, then the
longest continuation piece, and so on. The vocabulary is compiled into a trie
whose nodes carry a failure link and the number of pieces that following the
link completes. Scanning a word then moves forward one character at a time and
only adds up completed pieces; no piece is built and no character read twice.

A word that the vocabulary cannot cover counts as one unknown token. NULL and
empty texts have no tokens. Each row is counted alone, so repeated ids and rows
do not matter.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesift.llm.text import column, text_chunks

SCHEMA = "doc_id long, n_words long, n_tokens long, n_unknown long"


class PieceCounter:
    """The automaton. ``initial`` pieces start a word, ``inner`` ones continue it. An empty
    initial piece stands for a token of its own that goes before a word's first inner piece."""

    def __init__(self, initial: Collection[str], inner: Iterable[str]):
        # Node 0 is the start of a word, node 1 the start of a continuation.
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((0, initial), (1, inner)):
            for piece in pieces:
                node = root
                for c in piece:
                    found = self.next[node].get(c)
                    if found is None:
                        found = self.next[node][c] = len(self.next)
                        self.next.append({})
                        ends.append(False)
                    node = found
                if piece:
                    ends[node] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.pops = [0] * len(self.next)
        if "" in initial:
            self.fail[0], self.pops[0] = 1, 1
        self._link(ends)

    def _link(self, ends: list[bool]) -> None:
        """Breadth first, so a node's parent and all shorter paths are linked before it.
        A node that ends a piece completes that piece and restarts at node 1;
        any other extends what its parent's link leaves over."""
        queue = deque((0, 1))
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if ends[node]:
                    self.fail[node], self.pops[node] = 1, 1
                    continue
                at, pops = self.fail[parent], self.pops[parent]
                while at is not None and c not in self.next[at]:
                    pops += self.pops[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[node], self.pops[node] = self.next[at][c], pops

    def count(self, word: str) -> int:
        """Pieces of the word, or 0 if they cannot cover it."""
        step, fail, pops = self.next, self.fail, self.pops
        node = total = 0
        for c in word:
            while (found := step[node].get(c)) is None:
                total += pops[node]
                node = fail[node]
                if node is None:
                    return 0
            node = found
        while node != 1:
            total += pops[node]
            node = fail[node]
            if node is None:
                return 0
        return total


def read_pieces(path: str | None = None) -> tuple[list[str], list[str]]:
    """Word-initial and continuation pieces of a SentencePiece model file, by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. The
    bare word mark is the empty word-initial piece."""
    import sentencepiece
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    mark = "▁"
    return ([p[1:] for p in pieces if p.startswith(mark) and mark not in p[1:]],
            [p for p in pieces if mark not in p])


def count_tokens(docs: DataFrame, pieces: tuple[list[str], list[str]], id_col: str = "doc_id",
                 text_col: str = "text", remembered: int = 500_000) -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_unknown)`` for every row. A task
    remembers the counts of up to ``remembered`` words it has met."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PieceCounter(*shared.value)

        class Known(dict):
            def __missing__(self, word: bytes) -> int:
                if len(self) >= remembered:
                    self.clear()
                n = self[word] = automaton.count(word.decode("utf-8", "replace"))
                return n

        known = Known()
        for batch in batches:
            ids = column(batch, "doc_id")
            for at, upto, data, edges in text_chunks(column(batch, "text")):
                raw, cuts, rows = data.tobytes(), edges.tolist(), []
                for a, b in zip(cuts, cuts[1:]):
                    counts = [known[w] for w in raw[a:b].split()]
                    unknown = counts.count(0)
                    rows.append((len(counts), sum(counts) + unknown, unknown))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, upto - at)] + [pa.array(x, pa.int64()) for x in zip(*rows)],
                    names=["doc_id", "n_words", "n_tokens", "n_unknown"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(count, SCHEMA))
