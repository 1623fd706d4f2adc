"""The tree of shared beginnings of conversations, and what sharing them saves.

Conversations that begin alike share a way down from the root. Totals of whole
subtrees come from contracting the tree in rounds: leaves are added to their
parents, and of the nodes with a single child, every other one is taken out of
its chain. A few rounds leave only the root, however deep or broad the tree is.
The nodes taken out then get their totals in the opposite order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillguard.session import run_dir

#: Turn numbers, and ids of conversations, that one group holds.
STRETCH = 1024
#: Groups that the children of one node are split into when they ask for its first conversation.
SHARES = 256


def _stretches(turns: DataFrame, totals: dict) -> DataFrame:
    """Per conversation and stretch of turns, the ``totals`` (name to aggregate, column) of all stretches before."""
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    return turns.groupBy("conv_id", "stretch").agg(*[total(column).alias(name) for name, (total, column) in totals.items()]).select(
        "conv_id", "stretch", *[F.coalesce(total(name).over(earlier), F.lit(0)).alias(name)
                                for name, (total, _) in totals.items()])


def numbered(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation, from 1.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and texts become
    empty. Turns without a number come first, and those that share one follow by
    role and text. Rows without a conversation are left out. ``stretch`` numbers
    the groups that a long conversation is worked on in.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62)).alias("stretch"))
    order = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    before = _stretches(rows.withColumn("one", F.lit(1).cast("long")), {"before": (F.sum, "one")})
    return rows.withColumn("number", F.row_number().over(order)).join(before, ["conv_id", "stretch"]).select(
        "conv_id", "stretch", (F.col("before") + F.col("number")).alias("place"), "role", "text")


def _ways(turns: DataFrame) -> DataFrame:
    """Every turn with its node, the node before it and the bytes of its text.

    A node is known by two hashes that combine those of all turns so far.
    """
    marks = {"a": F.xxhash64("place", "role", "text"), "b": F.xxhash64(F.lit("b"), "text", "role", "place")}
    rows = numbered(turns).select("conv_id", "stretch", "place", F.octet_length("text").cast("long").alias("size"), *[
        mark.alias(name) for name, mark in marks.items()])
    before = _stretches(rows, {f"{name}_before": (F.bit_xor, name) for name in marks})
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("place")
    nodes = {name: F.bit_xor(name).over(so_far).bitwiseXOR(F.col(f"{name}_before")) for name in marks}
    return rows.join(before, ["conv_id", "stretch"]).select(
        "conv_id", F.col("place").alias("depth"), "size", "a", "b",
        F.struct(*[node.alias(name) for name, node in nodes.items()]).alias("node"),
    ).withColumn("parent", F.struct(*[F.col("node")[name].bitwiseXOR(F.col(name)).alias(name) for name in marks])).drop("a", "b")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the parts of each node, which follow each other in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for at, part in zip(batch.column("node").to_pylist(), batch.column("part").to_pylist(), strict=True):
            if at == node:
                digest.update(b",")
            else:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = at, hashlib.sha256()
            digest.update(part.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.schema.field("node").type), pa.array(digests, pa.string())],
                                         ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], batch.schema.field("node").type), pa.array([digest.hexdigest()])],
                                         ["node", "ends_sha256"])


def subtree_totals(tree: DataFrame, sums: list[str], folder: str) -> DataFrame:
    """``node`` and its ``sums`` added up over its whole subtree.

    ``tree`` has ``node`` (unique), ``parent`` (null at a root), ``depth`` (a whole
    number that grows from parent to child), ``n_children`` and the columns ``sums``.
    ``folder`` is a new folder for the tables of the rounds.
    """
    spark = tree.sparkSession
    tree.select("node", "parent", "depth", F.col("n_children").alias("open"), *sums,
                *[F.lit(0).cast("long").alias(f"up_{s}") for s in sums]).write.parquet(f"{folder}/live_0")
    live = spark.read.parquet(f"{folder}/live_0")
    bits = max((live.agg(F.max("depth")).first()[0] or 0).bit_length(), 1)
    turn = 0
    while True:
        # Rake: leaves go to their parents. ``up_`` columns hold what nodes taken out above a node add to its total.
        inner = F.col("open") > 0
        told = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(inner).alias("left"),
            F.min(F.when(inner, F.struct("depth", "node", *[f"up_{s}" for s in sums]))).alias("child"),
            *[F.sum(F.when(~inner, F.col(s) + F.col(f"up_{s}")).otherwise(0)).alias(f"more_{s}") for s in sums])
        # Compress: depths that differ in the bit of the round tell which of two neighbours goes.
        bit = 1 << turn % bits
        out = (F.col("left") == 1) & F.col("parent").isNotNull() & (F.col("depth").bitwiseAND(bit) == 0) & (
            F.col("child.depth").bitwiseAND(bit) != 0)
        live.where(inner).join(told, "node").select(
            "node", "parent", "depth", F.col("left").alias("open"), *[(F.col(s) + F.col(f"more_{s}")).alias(s) for s in sums],
            *[f"up_{s}" for s in sums], "child", out.alias("out")).write.parquet(f"{folder}/raked_{turn}")
        raked = spark.read.parquet(f"{folder}/raked_{turn}")
        if raked.isEmpty():
            break
        above = raked.where("out").select(
            F.col("child.node").alias("node"), F.col("parent").alias("higher"),
            *[(F.col(s) + F.col(f"up_{s}")).alias(f"more_{s}") for s in sums])
        turn += 1
        raked.where("not out").join(above, "node", "left").select(
            "node", F.coalesce("higher", "parent").alias("parent"), "depth", "open", *sums,
            *[(F.col(f"up_{s}") + F.coalesce(f"more_{s}", F.lit(0))).alias(f"up_{s}") for s in sums],
        ).write.parquet(f"{folder}/live_{turn}")
        live = spark.read.parquet(f"{folder}/live_{turn}")
    # A node taken out in a round has a child that became a leaf, or was taken out, in a later one.
    leaves = lambda first: spark.read.parquet(*[f"{folder}/live_{k}" for k in range(first, turn + 1)]).where(
        "open = 0").select("node", *sums)
    taken = []
    for k in reversed(range(turn)):
        known = leaves(k + 1)
        if taken:
            known = known.union(spark.read.parquet(*taken))
        gone = spark.read.parquet(f"{folder}/raked_{k}").where("out").select(
            F.col("node").alias("gone"), F.col("child.node").alias("node"),
            *[(F.col(s) + F.col(f"child.up_{s}")).alias(f"own_{s}") for s in sums])
        gone.join(known, "node").select(F.col("gone").alias("node"), *[(F.col(s) + F.col(f"own_{s}")).alias(s) for s in sums]).write.parquet(
            f"{folder}/taken_{k}")
        taken.append(f"{folder}/taken_{k}")
    return leaves(0).union(spark.read.parquet(*taken)) if taken else leaves(0)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of all beginnings of conversations.

    ``turns`` is as for ``numbered``; ``conversations`` has the ``conv_id`` of all
    conversations if some have no turns. A node of depth d is a distinct sequence
    of d turns (role and text); the conversations that begin with it are its members.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null at the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (bytes of text that members share with an earlier one, summed
    over its subtree) and ``ends_sha256``, a digest of the members that end at the node: their ids in
    ascending order, joined by commas. Without conversations there is no root.
    Beginnings are compared by 128-bit hashes.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix-tree")
    _ways(turns).write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways")
    ids = (turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))).select(
        "conv_id").where("conv_id is not null").distinct()
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    zero = F.lit(0).cast("long")

    grown = ways.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"),
        F.max("size").alias("size"), F.max("parent").alias("parent"))
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), "conv_id", "n_convs", zero.alias("depth"), zero.alias("size"),
        F.lit(None).cast(grown.schema["parent"].dataType).alias("parent"))
    below = grown.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    grown.unionByName(top).join(below, "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    last = ways.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parts = ids.join(last, "conv_id", "left").groupBy(
        F.coalesce("node", root).alias("node"), F.floor(F.col("conv_id") / STRETCH).alias("stretch"),
    ).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part"))
    ends = parts.repartition("node").sortWithinPartitions("node", "stretch").select("node", "part").mapInArrow(
        _digest, "node struct<a: long, b: long>, ends_sha256 string")

    # A node can have any number of children, so they ask in groups for its first conversation.
    share = F.pmod(F.xxhash64("node"), F.lit(SHARES)).alias("share")
    asked = nodes.where("parent is not null").select("parent", share).distinct()
    parents = asked.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    sums = ["n_leaves", "saved_tokens"]
    return (
        nodes.drop(*sums).withColumn("share", share).join(parents, ["parent", "share"], "left")
        .join(subtree_totals(nodes, sums, f"{folder}/rounds"), "node").join(ends, "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums,
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
