"""Prefix tries and subtree totals against brute force. All turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from tablesift.llm import sequences
from tablesift.llm.prefix_trie import prefix_trie, subtree_totals

TURNS = "conv_id long, turn long, role string, text string, a string, block string"


def _turns(seed, conversations=60):
    rng, rows = random.Random(seed), []
    for c in range(conversations):
        n = rng.choice([1, 2, 3, 5, 8, 90 if c % 20 == 0 else 4])
        for t in range(n):
            role = ["user", "assistant", None][t % 2 if rng.random() < 0.95 else 2]
            rows.append((c * 7, None if rng.random() < 0.03 else t, role,
                         rng.choice(["ja", "né", "", None]) if t < 3 else f"{t} {rng.random() < 0.1}", "x", None))
    return rows + rows[:3]


def _expected(rows, extra=()):
    chats = collections.defaultdict(list)
    for c in extra:
        chats[c]
    for c, turn, role, text, *_ in rows:
        chats[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in chats.items()}
    members = collections.defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    out = set()
    for path, inside in members.items():
        below = [p for p in members if p[:len(path)] == path]
        kids = {p for p in below if len(p) == len(path) + 1}
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) == len(p) + 1 for q in below)]
        ends = ",".join(map(str, sorted(c for c in inside if len(paths[c]) == len(path))))
        out.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), len(kids), len(leaves),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_brute_force(spark, seed):
    rows = _turns(seed)
    extra = spark.createDataFrame([(5,), (1000,), (0,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(4), extra).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _expected(rows, (5, 1000))


def test_trie_without_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie(nothing).count() == 0
    only = prefix_trie(nothing, spark.createDataFrame([(3,), (20,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,20").hexdigest())]


def test_totals_over_chains_stars_and_random_trees(spark):
    rng, parents = random.Random(3), {0: None, 1: None}
    parents |= {i: i - 1 for i in range(2, 300)}                      # a chain
    parents |= {i: 150 for i in range(300, 400)}                      # a star within it
    parents |= {i: rng.choice([i - 1, rng.randrange(i)]) for i in range(400, 700)}
    depth, below, own = {}, collections.Counter(), {i: rng.randint(0, 9) for i in parents}
    for i, p in parents.items():
        depth[i] = 0 if p is None else depth[p] + 1
    children = collections.Counter(p for p in parents.values() if p is not None)
    for i in parents:
        at = i
        while at is not None:
            below[at] += own[i]
            at = parents[at]
    tree = spark.createDataFrame([(i, p, depth[i], children[i], own[i]) for i, p in parents.items()],
                                 "node long, parent long, depth long, n_children long, w long")
    assert {r.node: r.w for r in subtree_totals(tree, ["w"]).collect()} == dict(below)


def test_positions_go_on_across_partitions(spark):
    rows = [(1, i) for i in range(500)] + [(2, None)] + [(2, i) for i in range(3)] + [(3, i) for i in range(300)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, at long").repartition(7)
    for r in sequences.numbered(df, ["k"], ["at"]).collect():
        assert r.position == (1 if r.at is None else r.at + 1 + (r.k == 2))


def test_blocks_grow_with_the_root(spark):
    at = spark.range(1, 100_001).select(sequences.block("id").alias("b"))
    sizes = dict(at.groupBy("b").count().collect())
    assert sorted(sizes) == list(range(len(sizes))) and len(sizes) < 45
    assert all(n == sequences.FIRST_BLOCK * (2 * b + 1) for b, n in sizes.items() if b < max(sizes))
