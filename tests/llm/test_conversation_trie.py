"""The conversation trie on made-up conversations."""

import hashlib
import random

from pyspark.sql import functions as F

from tiffin.llm.conversation_trie import conversation_trie, member_digests, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def test_totals_of_long_chains_and_bushy_trees(spark):
    rng = random.Random(5)
    parent = {0: None} | {i: i - 1 for i in range(1, 300)}  # a chain, then branches at random places
    parent |= {i: rng.randrange(max(0, i - 150), i) if i % 3 else i - 1 for i in range(300, 900)}
    depth, children = {0: 0}, dict.fromkeys(parent, 0)
    for i in range(1, 900):
        depth[i] = depth[parent[i]] + 1
        children[parent[i]] += 1
    total = {i: i for i in parent}
    for i in sorted(parent, key=depth.get, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    rows = [(i, depth[i], p, None if p is None else depth[p], children[i]) for i, p in parent.items()]
    nodes = spark.createDataFrame(
        rows, "conv_id long, depth int, parent_conv_id long, parent_depth int, n_children long")
    got = subtree_totals(nodes, {"value": F.col("conv_id")}).collect()
    assert len(got) == 900 and {r["conv_id"]: r["value"] for r in got} == total


def test_small_trie(spark):
    talks = {1: "ab", 2: "abc", 3: "abc", 5: "ab", 7: "x"}
    rows = [(i, k, "user", text, "kept") for i, texts in talks.items() for k, text in enumerate(texts)]
    rows += [(8, None, None, None, None), (None, 0, "user", "a", None)]
    listed = spark.createDataFrame([(i,) for i in (*talks, 8, 9)], "conv_id long")
    nodes, members = conversation_trie(spark.createDataFrame(rows, SCHEMA), listed)
    got = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"])
           for r in nodes.collect()}
    assert got == {(1, 0): (None, 7, 3, 3, 7), (1, 1): (1, 4, 1, 1, 7), (1, 2): (1, 4, 1, 1, 4), (2, 3): (1, 2, 0, 1, 1),
                   (7, 1): (1, 1, 0, 1, 0), (8, 1): (1, 1, 0, 1, 0)}
    assert sorted(map(tuple, members.collect())) == [(1, 0, 9), (1, 2, 1), (1, 2, 5), (2, 3, 2), (2, 3, 3), (7, 1, 7), (8, 1, 8)]


def test_digest_of_a_node_with_many_members(spark):
    members = spark.range(100_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("conv_id"), F.lit(2).alias("depth"), F.col("id").alias("member"))
    got = {r["conv_id"]: r["sha256"] for r in member_digests(members.repartition(6)).collect()}
    want = ",".join(str(i) for i in range(100_000) if i % 10)
    assert got[1] == hashlib.sha256(want.encode()).hexdigest() and len(got) == 10_001


def test_no_conversations(spark):
    nodes, members = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and members.collect() == [] and member_digests(members).collect() == []
