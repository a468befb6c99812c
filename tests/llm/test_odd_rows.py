"""Repeated and missing ids, and prose that resembles page furniture. The texts are made up for the
tests."""

import collections

from tablesift.llm import mixing, quality, substring_dedup


def test_passages_go_only_where_they_repeat(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (3, b + " end"), (None, a), (None, c)]
    cut = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    got = collections.Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in cut.collect())
    assert got == collections.Counter([(1, 30, 0, a), (2, 30, 30, ""), (2, 30, 0, b), (3, 31, 30, "end"),
                                       (None, 30, 0, a), (None, 30, 0, c)])


def test_mix_meets_targets_with_missing_and_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else i % 7, " ".join(["w"] * (i % 11 + 1)), "ab"[i % 5 == 0]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = collections.Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    targets = dict(zip("ab", mixing.targets_by_weight([size["a"], size["b"]], [1, 2], 3)))
    taken = collections.Counter()
    out = mixing.apply_mix(docs)
    for r in out.collect():
        taken[r.source] += len(r.text.split())
    assert out.columns == docs.columns and all(abs(taken[s] - targets[s]) <= 12 for s in "ab")


def test_prose_is_not_boilerplate():
    prose = ["She wanted to read more books about the sea.", "He could not sign in because the clerk was away."]
    page = ["Read more", "© 2020 Example. All rights reserved.", "Alle Rechte vorbehalten."]
    _, stay = quality.line_report("\n".join(prose + page).encode(), 0.3, 4)
    assert stay == [line.encode() for line in prose]
