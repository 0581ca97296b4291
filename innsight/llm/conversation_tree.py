"""The prefix tree of conversations, with totals of every subtree.

1. Turns are numbered by a sort over all of them. Hashes of number, role and text, added up from a conversation's
   start, name its prefixes; sums over parts of a long conversation are put together afterwards, so no task needs a
   whole one. Equal prefixes are one node, known by its smallest conversation and its depth.
2. Totals come from a centroid decomposition. A node weighs as much as the turns that its members have from there on,
   a sum known at once. Each round takes from every component the lightest node that still weighs the largest power of
   two found there: the centroid. The total below it is due to every node on the path up to the component's top. The
   subtrees of its children and the rest above it are the next round's components, all lighter than that power, so the
   logarithm of the number of turns bounds the rounds, however deep the tree or large a node's family.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.tables import column, stored

LANES = ["h1", "h2", "h3", "h4"]  # 32 bits of hash each; their sums name a prefix


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """``conv_id``, ``number`` (from 1 in each conversation), ``role`` and ``text``, with the sums of ``LANES`` so far.

    Turns are in order of ``turn_col``, null first, then role and text. Null roles and texts are empty. Rows without a
    conversation are left out.
    """
    rows = turns.where(column(conv_col).isNotNull()).select(
        column(conv_col).alias("conv_id"), column(turn_col).alias("turn"),
        *[F.coalesce(column(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    order = ["turn", "role", "text"]
    dealt = stored(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    here = Window.partitionBy("conv_id", "part").orderBy(*order)
    sizes = dealt.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A conversation has a row here for each task that holds some of it, mostly one.
    starts = sizes.select("conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = (dealt.withColumn("k", F.row_number().over(here)).join(starts, ["conv_id", "part"])
                .select("conv_id", "part", (F.col("start") + F.col("k")).alias("number"), "role", "text"))
    hashes = [F.xxhash64(F.lit(salt), "number", "role", "text") for salt in (1, 2)]
    lanes = [part for h in hashes for part in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    hashed = stored(numbered.withColumns(dict(zip(LANES, lanes))), "numbered-turns")
    whole = hashed.groupBy("conv_id", "part").agg(*[F.sum(h).alias(h) for h in LANES])
    starts = whole.select("conv_id", "part", *[F.coalesce(F.sum(h).over(before), F.lit(0)).alias(f"{h}_start") for h in LANES])
    running = Window.partitionBy("conv_id", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (hashed.withColumns({h: F.sum(h).over(running) for h in LANES}).join(starts, ["conv_id", "part"])
            .select("conv_id", "number", "role", "text", *[(F.col(h) + F.col(f"{h}_start")).alias(h) for h in LANES]))


@dataclass
class ConversationTree:
    """``nodes``: a row for each node; ``ends``: the conversations (``member``) that have no turn after a node's.

    A node is known by ``conv_id``, its smallest member, and ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``conv_id``, ``depth`` and the sums of ``values`` over each node's subtree.

    ``nodes`` has ``weight``, the number of turns below; ``paths`` has for each conversation (``member``) and ``depth`` the node's
    ``conv_id`` and that of the ``next`` node.
    """
    node, top = ["conv_id", "depth"], ["top_conv", "top_depth"]
    root = nodes.where("depth = 0").first()  # the first component is the whole tree
    left = nodes.select(*node, "weight", *values, F.lit(root and root["conv_id"]).cast(nodes.schema["conv_id"].dataType).alias("top_conv"),
                        F.lit(0).cast("long").alias("top_depth"))
    rounds = []
    while not rounds or not left.isEmpty():
        centroids = stored(left.groupBy(*top).agg(F.max(F.struct(
            F.floor(F.log2("weight")).alias("power"), (-F.col("weight")).alias("lightest"), *node)).alias("c"))
            .select(*top, F.col("c.conv_id").alias("c_conv"), F.col("c.depth").alias("c_depth"), (-F.col("c.lightest")).alias("c_weight")), "centroids")
        # Of a node and the centroid, the upper one must lie on the path of the lower one.
        lower = F.col("depth") >= F.col("c_depth")
        looked_up = paths.select("member", F.col("depth").alias("at"), F.col("conv_id").alias("found"), "next")
        step = stored(left.join(centroids, top)
                      .withColumns({"member": F.when(lower, F.col("conv_id")).otherwise(F.col("c_conv")), "at": F.least("depth", "c_depth")})
                      .join(looked_up, ["member", "at"])
                      .withColumn("related", F.col("found") == F.when(lower, F.col("c_conv")).otherwise(F.col("conv_id")))
                      .select(*node, "weight", *values, *top, "c_depth", "c_weight", "next", (lower & F.col("related")).alias("below"),
                              (F.col("related") & (~lower | (F.col("depth") == F.col("c_depth")))).alias("on_path")), f"round-{len(rounds)}")
        rounds.append(step.withColumn("round", F.lit(len(rounds))))
        cut = F.col("below")
        left = step.where("not (below and on_path)").select(
            *node, (F.col("weight") - F.when(F.col("on_path"), F.col("c_weight")).otherwise(0)).alias("weight"), *values,
            F.when(cut, F.col("next")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(cut, F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))
    steps = rounds[0]
    for step in rounds[1:]:
        steps = steps.unionByName(step)
    due = steps.where("below").groupBy("round", *top).agg(*[F.sum(v).alias(v) for v in values])
    return (steps.where("on_path").select("round", *top, *node).join(due, ["round", *top])
            .groupBy(*node).agg(*[F.sum(v).alias(v) for v in values]))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> ConversationTree:
    """The tree of all conversations' beginnings; ``columns`` as for ``numbered_turns``.

    ``conversations`` (``conv_id``) adds conversations that have no turns. Each node has ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_characters``: characters of turns that members share, each counted once less than it occurs, over its subtree.
    Conversations whose turns are equal end at one node. Repeated turns stay. Without conversations there is no node.
    """
    numbered = stored(numbered_turns(turns, **columns).select("conv_id", F.col("number").alias("depth"), F.length("text").alias("length"), *LANES), "prefixes")
    lengths = numbered.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    if conversations is not None:
        lengths = lengths.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("turns")))
        lengths = lengths.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    starts = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("length"),
                            *[F.lit(0).cast("long").alias(h) for h in LANES], "turns")
    prefixes = stored(numbered.join(lengths, "conv_id").unionByName(starts).withColumnRenamed("conv_id", "member"), "prefixes")
    named = stored(prefixes.groupBy("depth", *LANES).agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("length"),
        F.sum(F.col("turns") - F.col("depth") + 1).alias("weight")), "nodes")
    on_path = stored(prefixes.join(named.select("depth", *LANES, "conv_id"), ["depth", *LANES])
                     .select("member", "depth", "turns", "conv_id"), "paths")
    following = on_path.select("member", (F.col("depth") - 1).alias("depth"), F.col("conv_id").alias("next"))
    paths = stored(on_path.join(following, ["member", "depth"], "left"), "paths")
    # The smallest member of a node is on its parent's path too.
    parents = paths.where("member = next").select(F.col("next").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    children = parents.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = (named.join(parents, ["conv_id", "depth"], "left").join(children, ["conv_id", "depth"], "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "weight",
                     F.col("n_children").isNull().cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("length")).alias("saved_characters")))
    nodes = stored(nodes, "nodes")
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_characters"])
    return ConversationTree(nodes.drop("weight", "n_leaves", "saved_characters").join(totals, ["conv_id", "depth"]),
                            paths.where("depth = turns").select("conv_id", "depth", "member"))


def member_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``sha256``, in hex, of the node's ``member`` ids in rising order, joined by commas.

    A digest can't be put together from parts, so a node's ids pass through one task, but as a stream that is never held.
    """
    id_type = ends.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for conv, depth, member in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "depth", "member")]):
                if (conv, depth) == node:
                    running.update(f",{member}".encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (conv, depth), hashlib.sha256(str(member).encode())
            yield rows(done, batch.schema)
        if node:
            yield rows([(*node, running.hexdigest())], batch.schema)

    def rows(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        kinds = [schema.field("conv_id").type, schema.field("depth").type, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)], ["conv_id", "depth", "sha256"])

    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
            .mapInArrow(digest, f"conv_id {id_type}, depth bigint, sha256 string"))
