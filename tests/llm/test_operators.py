"""Text operators against plain brute-force versions, on rows built here: invented
words, NULL and empty texts, copies, near copies, one long text and repeated rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesift.llm import (exact_dedup, language_id, mixing, near_dedup, personal_data, piece_encoding,
                           quality, substring_dedup, token_counts, toxicity)

WORD = re.compile("[^\x20\x09-\x0D]+")
# "keep_id", "bands" and "kept" are also names that operators use for their own columns.
SCHEMA = "doc_id long, text string, source string, keep_id string, bands string, kept string"


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    make = lambda n: [word() for _ in range(n)]
    passage, texts = make(45), []
    for i in range(60):
        w = make(rng.randint(1, 160))
        if i % 4 == 0:
            at = rng.randint(0, len(w))
            w[at:at] = passage[rng.randint(0, 5):]
        texts.append(" ".join(w))
        if i % 5 == 0:
            texts.append("\n".join(w))
            w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    return texts + [None, "", " \n", "a b " * 60, "x", " ".join(make(4000)), "Z " * 30]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "k", "b", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, nothing):
    key = lambda t: re.sub("[\x20\x09-\x0D]", "", t or "")
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[key(t)].append(i)
    for counters in (1, 500):
        for r in exact_dedup.duplicate_groups(docs, counters=counters).collect():
            same = groups[key(texts[r.doc_id])]
            best = min(same, key=lambda i: (-len(texts[i] or ""), i))
            assert (r.keep_id, r.group_size, r.kept) == (best, len(same), best == r.doc_id)
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates])
def test_copies_go_by_row_when_ids_repeat(spark, drop):
    a, b, c, d, e = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcde")
    near = drop is near_dedup.drop_near_duplicates
    copy = lambda t: t + " more" if near else t.replace(" ", "\n")
    rows = [(1, a), (2, copy(a)), (2, b), (2, c), (5, d), (5, copy(d)), (6, e)]
    rows += [] if near else [(None, a), (None, "alone"), (None, "also alone"), (None, "also  alone")]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(kept) == (5 if near else 7)
    assert {(1, a), (2, b), (2, c), (6, e)} < set(map(tuple, kept))
    assert [r.doc_id for r in kept].count(5) == 1
    assert near or {r.text for r in kept if r.doc_id is None} == {"alone", "also  alone"}


def test_near_copies_of_a_repeated_id_are_told_apart(spark):
    a, b = (" ".join(f"{x}{k}" for k in range(60)) for x in "ab")
    rows = [(1, a), (2, a + " more"), (2, b), (3, b + " more")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(1, 1), (2, 1), (2, 2), (3, 2)]


def test_frequent_keys_survive_merging():
    counts = exact_dedup.merge_counters(collections.Counter(a=9, b=3, c=2, d=1), 2)
    assert counts == {"a": 7, "b": 1}


def _sets(texts, width):
    out = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        n = min(width, len(w))
        out[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
    return out


def test_near_copies(docs, texts, nothing):
    sets = _sets(texts, 2)
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in texts):
            break
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert {i: r.component_id for i, r in got.items()} == label
    assert all(got[i].n_shingles == len(sets[i]) for i in texts)
    assert near_dedup.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("size", [1, 150, 20_000])
def test_parity_sketches_never_differ_more_than_their_sets(size):
    rng = np.random.default_rng(size)
    a, b = (np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)) for _ in range(2))
    b[:size * 9 // 10] = a[:size * 9 // 10]
    sketch = near_dedup.parities(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
    differ = sum(int(x).bit_count() for x in sketch[0] ^ sketch[1])
    assert 0 < differ <= len(set(a.tolist()) ^ set(b.tolist()))


@pytest.mark.parametrize("group_size", [1, 1_000_000])
def test_repeated_passages(docs, texts, nothing, group_size):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        w, gone = WORD.findall(t or ""), set()
        for k in range(len(w) - 19):
            gone |= set(range(k, k + 20)) if tuple(w[k:k + 20]) in seen else set()
            seen.add(tuple(w[k:k + 20]))
        want[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    got = substring_dedup.remove_repeats(docs, group_size=group_size)
    assert {r.doc_id: r.kept_text for r in got.collect()} == want
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_mix_meets_targets(docs, texts, nothing):
    rows = mixing.mix(docs).collect()
    by_source = collections.defaultdict(list)
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.copies <= 3
        by_source[r.source].append(r)
    for part in by_source.values():
        taken = sum(r.copies * r.size for r in part)
        assert abs(taken - part[0].target) <= max(5, 0.02 * part[0].target)
    assert set(map(tuple, rows)) == set(map(tuple, mixing.mix(docs.repartition(3)).collect()))
    assert mixing.targets_by_weight([100, 10], [1, 9], 3) == [80.0, 30.0]
    assert mixing.mix(nothing).count() == 0 and mixing.apply_mix(docs).columns == docs.columns


def test_line_quality(docs, texts, nothing):
    for r in quality.clean_lines(docs).collect():
        t = texts[r.doc_id] or ""
        w = WORD.findall(t)
        times = collections.Counter(zip(w, w[1:], w[2:]))
        twice = {k + j for k in range(len(w) - 2) if times[tuple(w[k:k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(twice))
        assert r.base_failed == (len(w) < 50 or 100 * len(twice) > 50 * len(w))
    assert quality.line_report(b"Click here\nA full sentence stands here.\nA full sentence stands here.", 0.3, 4) == (
        1, [b"A full sentence stands here."])
    assert quality.clean_lines(nothing).count() == 0


def test_cleaned_text_lacks_only_the_failing_lines(spark):
    good = ["The été was long, and nobody in the village wanted it to end.", "", "  A second sentence follows it here."]
    text = "\n".join(["Home | News | About", good[0], "Click here to read more", *good[1:], good[0], "short line"])
    rows = [(1, text), (2, "\n".join(good)), (3, None)]
    got = {r.doc_id: r for r in quality.clean_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), min_words=10).collect()}
    assert got[1].clean_text == got[2].clean_text == "\n".join(good) and got[3].clean_text == ""
    assert got[1].n_kept_words == got[2].n_kept_words == got[2].n_words == len(WORD.findall("\n".join(good)))


def _greedy(word, initial, inner):
    """Tokens of a word by trying every length; 0 if the pieces cannot cover it."""
    n = at = 0
    pieces = initial
    while at < len(word):
        size = max((k for k in range(len(word) - at + 1) if word[at:at + k] in pieces), default=None)
        if size is None:
            return 0
        n, at, pieces = n + 1, at + size, inner
    return n


@pytest.mark.parametrize("bare", [[], [""]])
def test_token_counts_are_greedy(docs, texts, bare):
    initial, inner = ["a", "ab", "abc", "d", "é", *bare], ["a", "b", "c", "cd", "d", "de", "bcde"]
    for r in token_counts.count_tokens(docs, (initial, inner)).collect():
        assert r.n_tokens == sum(_greedy(w, initial, inner) or 1 for w in WORD.findall(texts[r.doc_id] or ""))


def test_words_without_an_initial_piece_are_split():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = token_counts.read_pieces()
    automaton, (initial, inner) = token_counts.PieceCounter(*pieces), map(set, pieces)
    for word in ("4785380592391139", "ñandú", "ça", "être", "word", "tokens"):
        assert automaton.count(word) == _greedy(word, initial, inner) > 0
    assert automaton.count("4785380592391139") > 1


def test_pieces_decode_to_the_text(docs, texts):
    model = [(0, b" ", -3.0), *[(i + 1, p.encode(), -2.0 - i / 9) for i, p in enumerate([" a", "ab", "b", "c", "de", "a"])]]
    model += [(100 + b, bytes([b]), piece_encoding.BYTE_SCORE) for b in range(256)]
    encoded = piece_encoding.encode(docs, model)
    assert {r.doc_id: r.text for r in piece_encoding.decode(encoded, model).collect()} == texts
    assert encoded.filter("NOT exact").count() == 0


def test_personal_data_and_contexts(spark):
    # All names, numbers and addresses are made up for the test.
    numbers = [f"4000{i:04d}" for i in range(12)]
    rows = [(i, f"é badge {n} and more words here") for i, n in enumerate(numbers)]
    rows += [(50 + i, f"badge user{i}@mail.example.com, ok") for i in range(40)]
    rows += [(99, "1.2.3.400 10.0.0.1 4111 1111 1111 1111 +1 (555) 010-9999"), (None, None), (98, "7 " * 5000)]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.value for s in got[99].ip] == ["10.0.0.1"]
    assert [s.value for s in got[99].phone] == ["+1 (555) 010-9999"]
    assert [(s.start, s.value) for s in got[3].id] == [(8, numbers[3])]
    assert got[None].email == [] and got[50].email[0].start == 6


@pytest.mark.parametrize("label", ["badge:", 'badge="', "badge (", "tax-no.", "#", "badge '", "l'id "])
def test_values_attached_to_their_context(spark, label):
    # All numbers and addresses are made up for the test.
    rows = [(i, f"see {label}4000{i:04d}) and more") for i in range(12)]
    rows += [(50 + i, f"see {label}10.0.0.{i} and more") for i in range(40)]
    rows += [(100 + i, "see and see (again) more 'see' of it: badge-like") for i in range(60)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.id for r in found.collect()}
    assert [[s.value for s in got[i]] for i in range(12)] == [[f"4000{i:04d}"] for i in range(12)]


def test_credentials_and_short_identifiers(spark):
    # All values are made up for the test.
    rows = [(i, f'x token = "{"ab1c2d3e4f" * 3}{i}" y') for i in range(6)]
    rows += [(20 + i, f"desk{' ' * 200}'k-{i}' or the year 1999, room {i} and commit {'ab1c2d3e4f' * 3}") for i in range(9)]
    rows += [(50 + i, f"desk 10.0.0.{i} and more") for i in range(40)]
    got = {r.doc_id: [s.value for s in r.id] for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(6)] == [["ab1c2d3e4f" * 3 + str(i)] for i in range(6)]
    assert [got[20 + i] for i in range(9)] == [[f"k-{i}"] for i in range(9)]


def test_toxic_segments_and_held_out_accuracy(spark):
    assert toxicity.best_segments([2, 4, 50], [3.0, 2.0, 1.0], -0.5) == [(2, 5, 4.5), (50, 51, 1.0)]
    rng = random.Random(1)
    # "zog" and "vark" play the toxic words.
    text = lambda bad: " ".join("vark" if bad and k % 9 == 0 else "zog" if bad and k % 7 == 0
                                else "".join(rng.choice("abcd") for _ in range(3)) for k in range(80))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.drop("toxic"), df.filter("doc_id < 160").select("doc_id", "toxic"))
    scored = toxicity.score(df.filter("doc_id >= 160"), model)
    assert scored.filter((F.col("toxicity") >= 0.5) != (F.col("toxic") == 1)).count() == 0
    assert toxicity.fit(df.drop("toxic"), df.filter("toxic = 0")) is None


def test_language_of_held_out_documents(spark):
    rng = random.Random(2)
    letters = {"aa": "abcde", "bb": "vwxyzé"}
    rows = [(i, " ".join("".join(rng.choice(letters[l]) for _ in range(5)) for _ in range(30)), l)
            for i, l in enumerate(["aa", "bb"] * 60)] + [(900, None, None), (901, "12 !", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(df.filter("doc_id < 60"), steps=60)
    found = language_id.identify(df.filter("doc_id >= 60"), network).join(df, "doc_id")
    assert found.filter("lang_pred <> coalesce(lang, 'und')").count() == 0
