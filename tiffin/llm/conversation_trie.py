"""Prefix trie of conversations: what they share, and what sharing it saves.

Conversations that begin with the same turns share a node for each of these turns. Totals
over subtrees come from parallel tree contraction: every round rakes all leaves into their
parents and takes every other node out of unary chains, so the number of rounds grows with
the logarithm of the longest conversation. Afterwards the nodes taken out are put back,
last ones first, and get the totals of what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.storage import staged

#: A node is named by its smallest member and its depth.
NODE, PARENT = ["conv_id", "depth"], ["parent_conv_id", "parent_depth"]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text; by turn (null first), then role and text, null counting as empty.

    Rows without a conv_id belong to no conversation and are left out.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (turns.filter("conv_id is not null").select("conv_id", "turn", *text)
            .withColumn("place", F.row_number().over(order)).drop("turn"))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every beginning of every conversation, with its key, that of the beginning before, and its last text's bytes.

    A key joins two 64-bit hashes over all turns so far; each turn is hashed with its place, so a
    running exclusive-or tells sequences apart without gathering them.
    """
    so_far = (Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    parts = [F.xxhash64("place", "role", "text"), F.xxhash64("text", "role", F.lit("second"), "place")]
    halves = [F.bit_xor(part).over(so_far) for part in parts]
    rows = turns.select("conv_id", F.col("place").alias("depth"), F.struct(
        *[half.alias(name) for half, name in zip(halves, "ab")]).alias("key"), F.octet_length("text").alias("bytes"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = conversations.select("conv_id", F.lit(0).alias("depth"), root.alias("key"), F.lit(0).alias("bytes"))
    last = Window.partitionBy("conv_id").orderBy("depth")
    return (rows.unionByName(roots).withColumn("before", F.lag("key").over(last))
            .withColumn("ends", F.lead("key").over(last).isNull()))


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node: its smallest member and depth, the parent's, and how many conversations share it."""
    nodes = staged(prefixes.groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("before").alias("before"),
        F.first("bytes").alias("bytes")), "trie-keys")
    parents = nodes.select(F.col("key").alias("before"), F.col("conv_id").alias("parent_conv_id"),
                           F.col("depth").alias("parent_depth"))
    return nodes.join(parents.withColumn("depth", F.col("parent_depth") + 1), ["before", "depth"], "left").drop("before")


def _taken_out(bit: int) -> Column:
    """Nodes to take out of unary chains this round: never two neighbours, and every other one of a whole chain."""
    return ((F.col("n_below") == 1) & F.col("parent_depth").isNotNull()
            & (F.col("depth").bitwiseAND(1 << bit) != 0) & (F.col("parent_depth").bitwiseAND(1 << bit) == 0))


def subtree_totals(nodes: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Sum ``values`` over the subtree of every node, its top included, by tree contraction.

    ``nodes`` has conv_id and depth, parent_conv_id and parent_depth (null at the root) and
    n_children; parents are less deep than their children. Returns conv_id, depth and the sums.
    """
    names = list(values)
    # x: what a live node has gathered; x_above: what nodes taken out above it add on the way to its parent.
    live = nodes.select(*NODE, *PARENT, F.col("n_children").alias("n_below"), *[
        value.cast("long").alias(x) for x, value in values.items()], *[
        F.lit(0).cast("long").alias(f"{x}_above") for x in names])
    bits = max(1, int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    leaf, rounds, finished = F.col("n_below") == 0, [], []
    while True:
        finished.append(live.filter(leaf).select(*NODE, *names))
        rest = live.filter(~leaf)
        below = live.filter("parent_depth is not null").groupBy(*PARENT).agg(
            F.count_if(~leaf).alias("n_left"),
            *[F.sum(F.when(leaf, F.col(x) + F.col(f"{x}_above"))).alias(f"{x}_raked") for x in names],
            F.min(F.when(~leaf, F.struct(*NODE, *[f"{x}_above" for x in names]))).alias("child"))
        below = below.withColumnsRenamed(dict(zip(PARENT, NODE)))
        raked = staged(rest.join(below, NODE).select(
            *NODE, *PARENT, F.col("n_left").alias("n_below"), "child", *[
                (F.col(x) + F.coalesce(f"{x}_raked", F.lit(0))).alias(x) for x in names],
            *[f"{x}_above" for x in names]), "trie-round")
        if raked.isEmpty():
            break
        out = _taken_out(len(rounds) % bits)
        removed = raked.filter(out)
        rounds.append(removed.select(*NODE, F.col("child.conv_id").alias("below_id"), F.col("child.depth").alias("below_depth"),
                                     *[(F.col(x) + F.col(f"child.{x}_above")).alias(x) for x in names]))
        moved = removed.select(
            F.col("child.conv_id").alias("conv_id"), F.col("child.depth").alias("depth"),
            *[F.col(x).alias(f"new_{x}") for x in PARENT],
            *[(F.col(x) + F.col(f"{x}_above")).alias(f"{x}_more") for x in names])
        moves = F.col("new_parent_depth").isNotNull()
        live = raked.filter(~out).join(moved, NODE, "left").select(
            *NODE, *[F.when(moves, F.col(f"new_{x}")).otherwise(F.col(x)).alias(x) for x in PARENT], "n_below", *names,
            *[(F.col(f"{x}_above") + F.coalesce(f"{x}_more", F.lit(0))).alias(f"{x}_above") for x in names])
    known = finished[0]
    for more in finished[1:]:
        known = known.unionByName(more)
    known = staged(known, "trie-totals")
    for removed in reversed(rounds):
        below = known.select(F.col("conv_id").alias("below_id"), F.col("depth").alias("below_depth"),
                             *[F.col(x).alias(f"{x}_below") for x in names])
        back = staged(removed.join(below, ["below_id", "below_depth"]).select(
            *NODE, *[(F.col(x) + F.col(f"{x}_below")).alias(x) for x in names]), "trie-back")
        known = known.unionByName(back)
    return known


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node that follow each other in a batch."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        ids = table.group_by(NODE, use_threads=False).aggregate([("member", "list"), ("member", "min")])
        joined = [",".join(map(str, x)) for x in ids.column("member_list").to_pylist()]
        yield from ids.select([*NODE, "member_min"]).append_column("ids", pa.array(joined, pa.string())).rename_columns(
            [*NODE, "first", "ids"]).combine_chunks().to_batches()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs of ids, taken in as they arrive."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(batch.column(x).to_pylist() for x in [*NODE, "ids"])):
            if (conv_id, depth) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip([*NODE, "sha256"], row)) for row in rows],
        pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("sha256", pa.string())]))


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) of the ids ``member`` of each node, in ascending order, joined by commas.

    All tasks join stretches of sorted ids first, also those of one node; a digest then reads
    few long strings, one after the other, and never holds a node's list.
    """
    runs = (members.repartitionByRange(*NODE, "member").sortWithinPartitions(*NODE, "member")
            .mapInArrow(_id_runs, "conv_id long, depth int, first long, ids string"))
    return (runs.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(_digests, "conv_id long, depth int, sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the trie of ``turns`` (conv_id, turn, role, text), in the order of :func:`ordered_turns`.

    ``conversations`` lists every conv_id once, also those without a turn; by default it is
    those of ``turns``. Repeated rows are turns of their own, other columns are ignored. Returns (nodes, members). ``nodes`` has one row per distinct beginning,
    named by its smallest member and its depth, from the root without a turn on: parent_conv_id,
    n_convs (conversations that begin so), n_children, n_leaves (nodes without children in the
    subtree) and saved_bytes (bytes of text that the subtree's conversations needn't repeat).
    ``members`` says at which node (conv_id, depth) each conversation (member) ends. Without
    conversations both are empty.
    """
    turns = ordered_turns(turns)
    conversations = turns.select("conv_id").distinct() if conversations is None else conversations
    prefixes = staged(_prefixes(turns, conversations), "trie-prefixes")
    nodes = _nodes(prefixes)
    children = nodes.filter("parent_depth is not null").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children.withColumnsRenamed(dict(zip(PARENT, NODE))), NODE, "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    totals = subtree_totals(nodes, {"n_leaves": (F.col("n_children") == 0).cast("long"),
                                    "saved_bytes": (F.col("n_convs") - 1) * F.col("bytes")})
    members = prefixes.filter("ends").select("key", "depth", F.col("conv_id").alias("member")).join(
        nodes.select("key", *NODE), ["key", "depth"]).select(*NODE, "member")
    return nodes.select(*NODE, "parent_conv_id", "n_convs", "n_children").join(totals, NODE), members
