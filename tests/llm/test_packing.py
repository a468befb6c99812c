"""Packing: tokens against the tokenizer itself, and exact cover of documents and sequences."""

import collections
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablesift.llm import packing

SCHEMA = "doc_id long, text string, length string, ids string"


def _texts():
    rng = random.Random(4)
    words = ["Don't", "über", "naïve", "éclair", "x" * 300, "12345", "<|endoftext|>", "ΣΑΣ", "a b", " ", "日本語", "..!", "'s"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    return texts + [None, "", " \n\t", " ".join(words) * 900, texts[0], "a"]


def test_pieces_cover_documents_and_sequences(spark):
    texts = _texts()
    rows = [(None if i == 5 else i, t, "n", None) for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(3), length=256, window=5000).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    of_document, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    assert len(of_document) == len(texts)
    for i, text in enumerate(texts):
        mine = sorted(of_document[None if i == 5 else i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in mine] == [0, *np.cumsum([p.length for p in mine])[:-1]]
        assert {p.doc_tokens for p in mine} == {len(ids)} and all(len(p.ids) == 4 * p.length > 0 for p in mine)
    short = 0
    for inside in of_sequence.values():
        inside.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in inside]).tolist()
        assert [p.offset for p in inside] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
        short += ends[-1] < 256
    assert short < len(of_sequence) / 2


def test_costs_are_balanced():
    sizes = np.random.default_rng(1).lognormal(5.5, 1, 5000).astype(int) % 4000 + 1
    pieces = packing.assign(sizes, 4096)
    costs, tokens = collections.Counter(), collections.Counter()
    for _, _, n, sequence, _ in pieces.tolist():
        costs[sequence] += packing.cost(n)
        tokens[sequence] += n
    full = [costs[s] for s in costs if tokens[s] == 4096]
    in_order = [sum(packing.cost(int(n)) for n in part) for part in np.array_split(sizes, len(full))]
    assert len(pieces) < len(sizes) + len(costs) and np.std(full) < np.std(in_order) / 2


@pytest.mark.parametrize("sizes", [[], [1], [4096], [3, 3], [10_000, 1, 1]])
def test_small_windows(sizes):
    pieces = packing.assign(np.array(sizes, int), 4096)
    assert pieces[:, 2].sum() == sum(sizes)


def test_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([], SCHEMA), length=1000)
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0
