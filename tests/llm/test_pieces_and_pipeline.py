"""Piece paths against a search of all paths, and the corpus pipeline as a whole. The texts are
made up for the tests."""

import os
import random

import numpy as np

import corpus_pipeline
from tablesift.llm.piece_encoding import BYTE_SCORE, Lattice


def _best_score(word, scores):
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            best[end] = max(best[end], best[start] + scores.get(word[start:end], float("-inf")))
    return best[-1]


def test_paths_have_the_best_score():
    rng = random.Random(6)
    texts = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 4))) for _ in range(40)} | {b"a", b"b"}
    pieces = [(256 + i, t, -rng.random() * 5) for i, t in enumerate(sorted(texts))]
    lattice = Lattice([(b, bytes([b]), BYTE_SCORE) for b in range(256)] + pieces)
    scores = {t: s for _, t, s in pieces}
    by_id = {i: s for i, _, s in pieces} | dict.fromkeys(range(256), BYTE_SCORE)
    words = [bytes(rng.choice(b"abcx") for _ in range(rng.randint(1, 12))) for _ in range(500)] + [b"ab" * 500]
    for word, ids in lattice.encode(words):
        ids = np.frombuffer(ids, np.int32).tolist()
        assert b"".join(lattice.text[i] for i in ids) == word
        best = _best_score(word, scores)
        if best == float("-inf"):
            best = _best_score(word, {bytes([b]): BYTE_SCORE for b in range(256)} | scores)
        assert abs(sum(by_id[i] for i in ids) - best) < 1e-6


def test_all_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    out = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert 0 < len(ids) < docs.count() and out.filter("not exact").count() == 0
