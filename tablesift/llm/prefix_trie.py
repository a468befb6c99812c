"""The trie of shared beginnings of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns, so the
trie shows what a model has to read only once. A turn is its role and text. ``prefix_trie``
builds the nodes; ``subtree_totals`` sums values over every subtree of any tree by
parallel tree contraction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesift.llm.sequences import block, digests, numbered
from tablesift.llm.text import stored


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``(node, values)``: each of ``values`` summed over the node and all below it.

    ``tree`` has ``node`` and ``parent`` (NULL for a root), ``depth`` (greater than the
    parent's), ``n_children`` and the values, none of them NULL.

    A round rakes and compresses. Rake: every leaf is finished and gives its total to
    its parent. Compress: of the nodes with one child, every other one is spliced out,
    and its child remembers what to add on the way up. Depths tell which, by one of
    their binary digits in each round, so a chain of any length takes a
    logarithmic number of rounds. Then the rounds are taken back in reverse order: a
    spliced node's total is its child's and the difference noted with it.
    """
    deepest = tree.agg(F.max("depth")).first()[0]
    if deepest is None:
        return tree.select("node", *values)
    digits = max(1, int(deepest).bit_length())
    ahead = [f"ahead_{v}" for v in values]  # to be added on the way from a node to its parent
    active = tree.select("node", "parent", "depth", "n_children", *values,
                         *[F.lit(0).cast("long").alias(a) for a in ahead])
    rounds = []
    while True:
        turn = len(rounds) % digits
        picked = lambda depth: F.shiftright(depth, turn).bitwiseAND(F.lit(1)) == 1
        leaf = F.col("n_children") == 0
        below = (active.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
            F.count(F.when(leaf, 1)).alias("raked"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(a))), F.lit(0)).alias(f"from_{v}")
              for v, a in zip(values, ahead)],
            F.max(F.struct("node", "n_children", "depth", *ahead)).alias("child")))
        child = F.col("child")
        splice = ((F.col("n_children") == 1) & F.col("parent").isNotNull() & picked(F.col("depth"))
                  & (child["n_children"] > 0) & ~((child["n_children"] == 1) & picked(child["depth"])))
        done = stored(active.join(below, "node", "left").select(
            "node", "parent", "depth", *ahead,
            F.when(leaf, "leaf").when(splice, "spliced").otherwise("kept").alias("state"),
            (F.col("n_children") - F.coalesce("raked", F.lit(0))).alias("n_children"),
            *[(F.col(v) + F.coalesce(f"from_{v}", F.lit(0))).alias(v) for v in values],
            child["node"].alias("child"), *[child[a].alias(f"child_{a}") for a in ahead]), "contracted")
        rounds.append(done)
        kept = done.filter("state = 'kept'")
        if kept.isEmpty():
            break
        spliced = done.filter("state = 'spliced'").select(
            F.col("child").alias("node"), F.col("parent").alias("over"),
            *[(F.col(v) + F.col(a)).alias(f"more_{v}") for v, a in zip(values, ahead)])
        active = kept.join(spliced, "node", "left").select(
            "node", F.coalesce("over", "parent").alias("parent"), "depth", "n_children", *values,
            *[(F.col(a) + F.coalesce(f"more_{v}", F.lit(0))).alias(a) for v, a in zip(values, ahead)])
    finished: list[DataFrame] = []
    for done in reversed(rounds):
        new = done.filter("state = 'leaf'").select("node", *values)
        if finished:
            later = reduce(DataFrame.unionByName, finished).select(
                F.col("node").alias("child"), *[F.col(v).alias(f"total_{v}") for v in values])
            new = new.unionByName(done.filter("state = 'spliced'").join(later, "child").select(
                "node", *[(F.col(f"total_{v}") + F.col(v) + F.col(f"child_{a}")).alias(v)
                          for v, a in zip(values, ahead)]))
        finished.append(stored(new, "expanded"))
    return reduce(DataFrame.unionByName, finished)


def _fingerprint(running: DataFrame) -> DataFrame:
    """Two 64-bit names of each row's beginning (a, b) and of the one before it (a0, b0).

    A beginning's name is the exclusive or of the hashes of its turns with their
    positions. It is taken within blocks first, then over the blocks of a conversation.
    """
    both = ("a", "b")
    up_to = Window.partitionBy("conv_id", "block").orderBy("position")
    sums = running.groupBy("conv_id", "block").agg(*[F.expr(f"bit_xor(t{c})").alias(f"sum_{c}") for c in both])
    # Conversations of one block need no sums of earlier blocks.
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("conv_id", "block", *[F.expr(f"bit_xor(sum_{c})").over(earlier).alias(f"before_{c}")
                                               for c in both]).filter("block > 0")
    joined = (running.select("*", *[F.expr(f"bit_xor(t{c})").over(up_to).alias(f"run_{c}") for c in both])
              .join(before, ["conv_id", "block"], "left"))
    name = {c: F.col(f"run_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in both}
    return joined.select("conv_id", "position", "n_chars", *[name[c].alias(c) for c in both],
                         *[name[c].bitwiseXOR(F.col(f"t{c}")).alias(f"{c}0") for c in both])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, in the order of ``turn``
    (NULL first, then by role and text); NULL roles and texts count as empty, rows without
    a conversation are left out. ``conversations`` (``conv_id``) may name conversations
    without turns as well. Repeated turns are turns of their own.

    Returns ``conv_id`` (the smallest conversation with this beginning), ``depth`` (its
    turns; the root has none), ``parent_conv_id``, ``n_convs`` (conversations with this
    beginning), ``n_children``, ``n_leaves`` and ``saved_chars`` (over its subtree: leaves,
    and characters of turns that are repeated in further conversations) and
    ``ends_sha256`` (SHA-256 of the ids of conversations that end here, ascending and
    joined by commas). Without conversations there is no row.
    """
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null"))
    place = numbered(turns, ["conv_id"], ["turn", "role", "text"])
    steps = stored(_fingerprint(place.select(
        "conv_id", "position", block("position").alias("block"), F.length("text").cast("long").alias("n_chars"),
        F.xxhash64("position", "role", "text").alias("ta"),
        F.xxhash64(F.lit("second name"), "text", "position", "role").alias("tb"))), "beginnings")
    root = F.lit(0).cast("long")
    ends = (steps.groupBy("conv_id").agg(F.max(F.struct("position", "a", "b")).alias("last"))
            .select("conv_id", F.col("last.a").alias("a"), F.col("last.b").alias("b"))
            .join(ids.distinct(), "conv_id", "right")
            .select("conv_id", F.coalesce("a", root).alias("a"), F.coalesce("b", root).alias("b")))
    ends = stored(ends, "ends")

    grouped = steps.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("position").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("a0").alias("a0"), F.min("b0").alias("b0"), F.min("n_chars").alias("n_chars"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        root.alias("a"), root.alias("b"), "conv_id", root.alias("depth"), "n_convs",
        F.lit(None).cast("long").alias("a0"), F.lit(None).cast("long").alias("b0"), root.alias("n_chars"))
    nodes = stored(grouped.unionByName(top).withColumn("node", F.monotonically_increasing_id()), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("a0").alias("a"), F.col("b0").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("a").alias("a0"), F.col("b").alias("b0"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    tree = stored(nodes.join(children, ["a", "b"], "left").join(above, ["a0", "b0"], "left").select(
        "node", "parent", "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", root).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_chars")), "tree")
    totals = subtree_totals(tree, ["n_leaves", "saved_chars"])

    listed = numbered(ends, ["a", "b"], ["conv_id"]).groupBy("a", "b", block("position").alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
        .alias("ids"))
    return (tree.drop("n_leaves", "saved_chars").join(totals, "node")
            .join(digests(listed, ["a", "b"], "block", "ids", ","), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
