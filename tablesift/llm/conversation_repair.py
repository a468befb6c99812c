"""Repair of conversations whose turns are empty, repeated, cut off or out of turn.

A sound conversation has no turns, or an optional system turn and then user and assistant
turns in alternation, beginning with the user and ending with the assistant. The
cheapest edits lead there: K keeps a turn (free), R gives it the role user or assistant (1),
D deletes it (2; blank and repeated turns must go), and I inserts an empty user or assistant
turn (5). A turn that stays although its text breaks off costs 5 more. Of equally cheap
edits, those whose letters come first in ASCII order are taken.

The search is a dynamic program over the turns. Seen from the end, the cost still to come
depends only on whose turn came last, so four numbers, a checkpoint, sum up the rest of
a conversation. Checkpoints are kept only between blocks of about the square root of a
conversation's length. Walking forward, a block works out its own costs again
from the checkpoint at its end and follows edits that keep to them. No task holds more of a
conversation than one block with its text, and the checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tablesift.llm.sequences import block, block_rows, digests, numbered
from tablesift.llm.text import column, stored

#: What a conversation ended with so far: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Cost from each of them to a sound end.
AT_END = [0, 10, 5, 0]
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
_NEVER = 1 << 40
_ROLES = {USER: "user", ASSISTANT: "assistant"}


def _next(last: int) -> int:
    """Whose turn it is after ``last``."""
    return ASSISTANT if last == USER else USER


def _kept(last: int, initial: str) -> int | None:
    """What a turn of the role with this initial leads to, None if it may not follow."""
    if initial == "s":
        return SYSTEM if last == NOTHING else None
    after = _next(last)
    return after if initial == _ROLES[after][0] else None


def _turn_costs(initial: str, fault: str | None, after: list[int]) -> list[int]:
    """Costs before a turn, given those after it."""
    costs = []
    for last in range(4):
        best = after[last] + DELETE
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault == "truncated" else 0
            best = min(best, after[_next(last)] + REROLE + extra)
            kept = _kept(last, initial)
            if kept is not None:
                best = min(best, after[kept] + KEEP + extra)
        costs.append(best)
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, assistant + INSERT), min(assistant, user + INSERT)
    for last in (NOTHING, SYSTEM):
        costs[last] = min(costs[last], costs[USER] + INSERT)
    return costs


def costs_back(turns: list[dict], end: list[int]) -> list[list[int]]:
    """Costs before every turn of a block, and at its end."""
    costs = [end]
    for turn in reversed(turns):
        costs.append(_turn_costs(turn["initial"], turn["fault"], costs[-1]))
    return costs[::-1]


def walk(turns: list[dict], end: list[int], last: int, closes: bool) -> tuple[str, list[tuple[str, str]], int]:
    """``(letters, turns, last)`` of the cheapest edits from ``last`` through a block;
    ``closes`` tells that the conversation ends with it."""
    costs, letters, out = costs_back(turns, end), [], []
    for turn, here, after in zip(turns, costs, costs[1:]):
        extra = CUT_OFF if turn["fault"] == "truncated" else 0
        gone = turn["fault"] in ("blank", "duplicate")
        while True:
            if here[last] == after[last] + DELETE:
                letters.append("D")
                break
            if here[last] == here[_next(last)] + INSERT:
                letters.append("I")
                last = _next(last)
                out.append((_ROLES[last], ""))
                continue
            kept = None if gone else _kept(last, turn["initial"])
            if kept is not None and here[last] == after[kept] + KEEP + extra:
                letters.append("K")
                last = kept
                out.append((turn["role"], turn["text"]))
            else:
                letters.append("R")
                last = _next(last)
                out.append((_ROLES[last], turn["text"]))
            break
    while closes and AT_END[last]:
        letters.append("I")
        last = _next(last)
        out.append((_ROLES[last], ""))
    return "".join(letters), out, last


@F.udf(ArrayType(ArrayType(LongType())), useArrow=True)
def _through(turns, rows):
    """Cost from each ending before a block to each after it. The last block of a
    conversation is not full and has the cost to the conversation's end instead."""
    if len(turns) < rows:
        return [costs_back(turns, AT_END)[0]]
    return [costs_back(turns, [0 if i == j else _NEVER for i in range(4)])[0] for j in range(4)]


@F.udf(ArrayType(ArrayType(LongType())), useArrow=True)
def _checkpoints(through):
    """The costs at the end of every block of one conversation."""
    ends, at = [], AT_END
    for costs in reversed(through):
        ends.append(at)
        at = costs[0] if len(costs) == 1 else [
            min(costs[after][before] + at[after] for after in range(4)) for before in range(4)]
    return ends[::-1]


@F.udf(ArrayType(IntegerType()), useArrow=True)
def _leads_to(turns, end):
    """What a block ends with for everything that may come before it."""
    return [walk(turns, end, last, False)[2] for last in range(4)]


@F.udf(ArrayType(IntegerType()), useArrow=True)
def _entries(leads_to):
    """What came before every block of one conversation."""
    before = [NOTHING]
    for after in leads_to:
        before.append(after[before[-1]])
    return before[:-1]


def _per_block(blocks: DataFrame, value: str, fold, name: str) -> DataFrame:
    """``(conv_id, block, name)``: ``fold`` over a conversation's blocks in order. It gets
    one value per block, about the square root of the number of turns."""
    return (blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", value))).alias("all"))
            .select("conv_id", F.arrays_zip(F.col("all.block").alias("block"),
                                            fold(F.col(f"all.{value}")).alias(name)).alias("each"))
            .select("conv_id", F.inline("each")))


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order with ``position`` (from 1) and ``fault``: blank (no character but
    white space), duplicate (role and text of an earlier turn), truncated (does not end with
    ``.``, ``!`` or ``?``), or NULL. A turn's first fault counts."""
    place = numbered(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")),
        ["conv_id"], ["turn", "role", "text"])
    # Joining by position keeps a turn that is repeated very often from meeting in one task.
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    first = place.groupBy("conv_id", same.alias("same")).agg(F.min("position").alias("position")).select(
        "conv_id", "position", F.lit(True).alias("first"))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return place.join(first, ["conv_id", "position"], "left").select(
        "conv_id", "position", "turn", "role", "text",
        F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated").alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, blocks)`` of the cheapest repair of every conversation in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    The turns go by ``turn`` (NULL first), then role and text. NULL roles and texts count as
    empty; rows without a conversation are left out. The report has, per conversation,
    ``gaps`` (turn numbers missing between the least and the greatest), the number of
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours that are not
    system-user, user-assistant or assistant-user), ``cost``, and ``audit`` (the edits'
    letters). ``blocks`` holds the repaired conversations; see ``repaired_turns``.
    """
    row = F.struct("position", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), "fault")
    blocks = stored(faults(turns).groupBy("conv_id", block("position").alias("block"))
                    .agg(F.array_sort(F.collect_list(row)).alias("turns")), "turn-blocks")

    # Only conversations with a full first block can have more than one.
    full = F.size("turns") == block_rows(F.col("block"))
    long = blocks.filter((F.col("block") > 0) | full).select("conv_id", "block", F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["initial"].alias("initial"), t["fault"].alias("fault"),
                                    F.lit("").alias("text"))).alias("turns"))
    costs = long.select("conv_id", "block", _through("turns", block_rows(F.col("block"))).alias("through"))
    ends = stored(_per_block(costs, "through", _checkpoints, "end"), "checkpoints")
    paths = long.join(ends, ["conv_id", "block"]).select("conv_id", "block", _leads_to("turns", "end").alias("leads_to"))
    checkpoints = ends.join(_per_block(paths, "leads_to", _entries, "before"), ["conv_id", "block"])
    last = blocks.groupBy("conv_id").agg(F.max("block").alias("block")).select("conv_id", "block", F.lit(True).alias("closes"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            audits, repaired, costs = [], [], []
            for rows, end, before, closes in zip(*(column(batch, c).to_pylist()
                                                   for c in ("turns", "end", "before", "closes"))):
                letters, out, _ = walk(rows, end or AT_END, before or NOTHING, bool(closes))
                audits.append(letters)
                repaired.append([{"role": r, "text": t} for r, t in out])
                costs.append(costs_back(rows, end or AT_END)[0][NOTHING])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [column(batch, c) for c in kept] + [pa.array(audits, pa.string()), pa.array(repaired, kind),
                                                    pa.array(costs, pa.int64())],
                names=[*kept, "audit", "repaired", "cost"])

    initials, numbers = F.col("turns.initial"), F.filter("turns.turn", lambda t: t.isNotNull())
    kept = ["conv_id", "block", "blank", "duplicate", "truncated", "illegal", "first_initial", "last_initial",
            "low", "high", "distinct"]
    count = lambda fault: F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("long").alias(fault)
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns")),
                       lambda a, b: F.concat(a, b))
    summary = blocks.join(checkpoints, ["conv_id", "block"], "left").join(last, ["conv_id", "block"], "left").select(
        "conv_id", "block", count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        initials[0].alias("first_initial"), F.element_at(initials, -1).alias("last_initial"),
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"),
        F.size(F.array_distinct(numbers)).cast("long").alias("distinct"), "turns", "end", "before", "closes")
    schema = ("conv_id long, block long, blank long, duplicate long, truncated long, illegal long, first_initial string, "
              "last_initial string, low long, high long, distinct long, audit string, "
              "repaired array<struct<role: string, text: string>>, cost long")
    edited = stored(summary.mapInArrow(edit, schema), "repaired")

    previous = Window.partitionBy("conv_id").orderBy("block")
    joint = F.concat(F.lag("last_initial").over(previous), "first_initial")
    report = (edited.select("*", (~joint.isin("su", "ua", "au")).cast("long").alias("illegal_joint"),
                            (F.lag("high").over(previous) == F.col("low")).cast("long").alias("same_turn"))
              .groupBy("conv_id").agg(
                  F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct") + F.coalesce(F.sum("same_turn"), F.lit(0)),
                             F.lit(0)).alias("gaps"),
                  *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
                  (F.sum("illegal") + F.coalesce(F.sum("illegal_joint"), F.lit(0))).alias("illegal"),
                  F.min_by("cost", "block").alias("cost"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda b: b["audit"]), "")
                  .alias("audit")))
    return report, edited.select("conv_id", "block", "repaired")


def repaired_turns(blocks: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of repaired conversations, ``turn`` from 0."""
    return numbered(blocks.select("conv_id", "block", F.posexplode("repaired").alias("at", "it")).select(
        "conv_id", "block", "at", "it.role", "it.text"), ["conv_id"], ["block", "at"]).select(
        "conv_id", (F.col("position") - 1).alias("turn"), "role", "text")


def conversation_digests(blocks: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of every repaired conversation that has turns, each written as
    ``role:text`` on a line."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return digests(blocks.select("conv_id", "block", F.when(F.size("repaired") > 0, lines).alias("lines")),
                   ["conv_id"], "block", "lines", "\n")
