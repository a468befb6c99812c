"""Conversation repair against a search over all edits. All turns are made up for the
tests, with faults put in on purpose."""

import collections
import hashlib
import random
import re

import pytest

from tablesift.llm import sequences
from tablesift.llm.conversation_repair import conversation_digests, repair, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string, block string"


def _cheapest(rows):
    """(cost, letters, turns) of the best edits: every edit is tried before every turn."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    name = {"u": "user", "a": "assistant"}
    best = {"": (0, "", []), "a": (0, "", []), "u": (5, "I", [("assistant", "")]),
            "s": (10, "II", [("user", ""), ("assistant", "")])}
    for role, text, fault in reversed(rows):
        plain = {}
        for last in follows:
            cost, letters, out = best[last]
            options = [(cost + 2, "D" + letters, out)]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                to = follows[last]
                cost, letters, out = best[to]
                options.append((cost + 1 + extra, "R" + letters, [(name[to], text)] + out))
                if role[:1] == to or (role[:1] == "s" and last == ""):
                    cost, letters, out = best[role[:1]]
                    options.append((cost + extra, "K" + letters, [(role, text)] + out))
            plain[last] = min(options)
        for _ in range(3):
            for last, to in follows.items():
                cost, letters, out = plain[to]
                plain[last] = min(plain[last], (cost + 5, "I" + letters, [(name[to], "")] + out))
        best = plain
    return best[""]


def _expected(turns):
    seen, rows = set(), []
    for _, _, role, text in turns:
        solid = re.sub("[\x20\x09-\x0D]", "", text)
        rows.append((role, text, "blank" if not solid else "duplicate" if (role, text) in seen
                     else None if solid[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t[1] for t in turns if t[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    count = collections.Counter(r[2] for r in rows)
    cost, letters, out = _cheapest(rows)
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, letters), out


@pytest.mark.parametrize("first_block", [2, 64])
def test_repair_equals_search_over_all_edits(spark, monkeypatch, first_block):
    monkeypatch.setattr(sequences, "FIRST_BLOCK", first_block)
    rng, rows = random.Random(first_block), []
    for c in range(150):
        for t in range(rng.choice([1, 2, 3, 4, 6, 9, 70 if c % 30 == 0 else 5])):
            role = rng.choice(["system"] * (t < 2) + ["user", "assistant"] * 3 + ["tool", None])
            text = rng.choice(["Yes.", "no", " \n", "Why?\t", None, f"Turn {t}!", f"Turn {t}", f"é{t}."])
            rows.append((c, None if rng.random() < 0.02 else t + rng.choice([0, 0, 0, 1]), role, text, "x", None))
    report, blocks = repair(spark.createDataFrame(rows, TURNS).repartition(5))
    chats = collections.defaultdict(list)
    for c, turn, role, text, *_ in rows:
        chats[c].append((turn is not None, turn or 0, role or "", text or ""))
    expected = {c: _expected(sorted(turns)) for c, turns in chats.items()}
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
            for r in report.collect()} == {c: e[0] for c, e in expected.items()}
    got = collections.defaultdict(list)
    for r in sorted(repaired_turns(blocks).collect()):
        assert r.turn == len(got[r.conv_id])
        got[r.conv_id].append((r.role, r.text))
    assert got == {c: e[1] for c, e in expected.items() if e[1]}
    assert dict(conversation_digests(blocks).collect()) == {
        c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest() for c, turns in got.items()}


def test_no_turns(spark):
    report, blocks = repair(spark.createDataFrame([], TURNS))
    assert report.count() == 0 and repaired_turns(blocks).count() == 0 and conversation_digests(blocks).count() == 0
