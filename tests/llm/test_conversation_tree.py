"""The conversation tree on made-up chat turns with a known tree."""

from __future__ import annotations

import hashlib

from innsight.llm.conversation_tree import conversation_tree, member_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string, next int"


def test_nodes_and_totals_of_a_small_tree(spark):
    # Made-up turns: 1 and 2 are equal, 3 leaves them after "hello", 4 begins otherwise, 9 has no turns.
    turns = [(1, 0, "user", "hello"), (1, 5, "bot", "yes"), (2, None, "user", "hello"), (2, 1, "bot", "yes"), (3, 1, "user", "hello"),
             (3, 2, "bot", None), (3, 3, None, "é!"), (4, 1, "bot", "hello"), (None, 1, "user", "hello")]
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    tree = conversation_tree(frame, spark.createDataFrame([(9,), (1,)], "conv_id long"))
    nodes = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_characters"]) for r in tree.nodes.collect()}
    assert nodes == {(1, 0): (None, 5, 2, 3, 13), (1, 1): (1, 3, 2, 2, 13), (4, 1): (1, 1, 0, 1, 0), (1, 2): (1, 2, 0, 1, 3),
                     (3, 2): (1, 1, 1, 1, 0), (3, 3): (3, 1, 0, 1, 0)}
    digests = {(r["conv_id"], r["depth"]): r["sha256"] for r in member_digests(tree.ends).collect()}
    assert digests == {k: hashlib.sha256(v).hexdigest() for k, v in {(1, 0): b"9", (1, 2): b"1,2", (3, 3): b"3", (4, 1): b"4"}.items()}


def test_a_very_long_conversation_and_no_conversation(spark):
    # Made-up turns: one conversation holds most rows, a second leaves it half-way.
    long = [(7, i, "user", f"turn {i}", "x", 1) for i in range(600)] + [(8, i, "user", f"turn {i}" if i < 300 else "stop", "x", 1) for i in range(302)]
    tree = conversation_tree(spark.createDataFrame(long, SCHEMA))
    nodes = {(r["conv_id"], r["depth"]): r for r in tree.nodes.collect()}
    assert len(nodes) == 603 and nodes[7, 0]["n_leaves"] == 2 and nodes[7, 301]["n_leaves"] == 1
    assert nodes[7, 250]["saved_characters"] == sum(len(f"turn {i}") for i in range(249, 300))
    empty = conversation_tree(spark.createDataFrame([], SCHEMA))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0 and member_digests(empty.ends).count() == 0
