"""The prefix trie of a set of conversations, to see how much of their text a prefix cache would save.

Conversations that begin with the same turns share the nodes of these turns. A node is known by a 128-bit hash of its turns:
each turn is hashed with its place, and the hashes up to a turn are combined with XOR, which needs no turn to wait for the
one before it. Totals over subtrees come from :mod:`tripmart.llm.tree_totals`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import attach_groups, stored, with_stored_place
from tripmart.llm.tree_totals import subtree_totals

WORD = r"[^\x20\x09-\x0D]+"

# Turns of one conversation that a task combines in a row; longer conversations are spread over several tasks.
BLOCK_TURNS = 1000


@dataclass
class PrefixTrie:
    """``nodes (prefix, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)``, of which ``prefix``
    is the key, and ``ends (conv_id, prefix)``, which names the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns (conv_id, turn, role, text, ...)``, from the root, which has no turn, to whole conversations.

    Per node: ``conv_id``, the smallest conversation that begins with these ``depth`` turns, and that of its parent;
    ``n_convs`` of them; ``n_children``; ``n_leaves`` of its subtree, and ``saved_tokens``, the words of its subtree that need
    not be read again because an earlier conversation began alike.

    Turns are ordered by ``turn``, null first, and equal numbers by role and text; a repeated row is a turn of its own. A null
    role or text counts as empty. ``conversations (conv_id)`` adds those without any turn. Rows without a ``conv_id`` belong
    to no conversation. Without conversations there is no node.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    numbered = _numbered(turns)
    lengths = numbered.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    whole = ids.dropna().distinct().join(lengths, "conv_id", "left")
    begun = whole.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.coalesce("n_turns", F.lit(0)).alias("n_turns"),
                         _prefix(F.lit(0), F.lit(0)).alias("prefix"), _no_prefix().alias("parent"), F.lit(0).alias("words"))
    members = stored(_prefixes(numbered).unionByName(begun), "prefixes")
    nodes = members.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("words").alias("words"))
    return PrefixTrie(_with_totals(with_stored_place(stored(nodes, "nodes"), "node")),
                      members.filter("depth = n_turns").select("conv_id", "prefix"))


def _prefix(first, second):
    return F.struct(first.cast("bigint").alias("first"), second.cast("bigint").alias("second"))


def _no_prefix():
    return F.lit(None).cast("struct<first: bigint, second: bigint>")


def _numbered(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, n_turns, first, second, words)`` per turn: its place from 1, two hashes and the words of its text.

    Turns are sorted over all tasks, so a conversation may have any number of them.
    """
    order = ["conv_id", "turn", "role", "text"]
    said = turns.dropna(subset="conv_id").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = said.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.xxhash64("role", "text").alias("first"), F.xxhash64("text", "role").alias("second"),
        F.regexp_count("text", F.lit(WORD)).alias("words"))
    placed = with_stored_place(stored(ordered, "turns"), "place")
    starts = placed.groupBy("conv_id").agg(F.min("place").alias("start"), F.count("*").alias("n_turns"))
    depth = F.col("place") - F.col("start") + 1
    return attach_groups(placed, starts, "conv_id", "n_turns").select(
        "conv_id", depth.alias("depth"), "n_turns", F.xxhash64(depth, "first").alias("first"),
        F.xxhash64(depth, "second").alias("second"), "words")


def _prefixes(numbered: DataFrame) -> DataFrame:
    """``(conv_id, depth, n_turns, prefix, parent, words)``: the hashes up to each turn and up to the one before it.

    Blocks of a conversation are combined on their own; what comes before a block is added from the totals of the blocks.
    """
    hashes = ["first", "second"]
    blocks = numbered.withColumn("block", F.expr(f"(depth - 1) DIV {BLOCK_TURNS}"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy("conv_id", "block").agg(*[F.bit_xor(h).alias(h) for h in hashes]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"before_{h}") for h in hashes])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    running = blocks.select("*", *[F.bit_xor(h).over(so_far).alias(f"so_far_{h}") for h in hashes]).join(
        before, ["conv_id", "block"])
    up_to = [F.col(f"before_{h}").bitwiseXOR(F.col(f"so_far_{h}")) for h in hashes]
    return running.select(
        "conv_id", "depth", "n_turns", _prefix(*up_to).alias("prefix"),
        _prefix(*[total.bitwiseXOR(F.col(h)) for total, h in zip(up_to, hashes)]).alias("parent"), "words")


def _with_totals(nodes: DataFrame) -> DataFrame:
    """Nodes with what is known of their parents and subtrees; ``node`` numbers them."""
    children = nodes.dropna(subset="parent").groupBy("parent").agg(F.count("*").alias("n_children"))
    parents = stored(nodes.select(
        F.col("prefix").alias("parent"), F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")).join(
        children, "parent"), "parents")
    own = nodes.join(parents.select(F.col("parent").alias("prefix"), "n_children"), "prefix", "left").select(
        *nodes.columns, F.coalesce("n_children", F.lit(0)).alias("n_own"))
    linked = stored(attach_groups(own, parents, "parent", "n_children").select(
        "prefix", "node", "conv_id", "depth", "parent_node", "parent_conv_id", "n_convs", F.col("n_own").alias("n_children"),
        (F.col("n_own") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "linked")
    values = ["n_leaves", "saved_tokens"]
    totals = subtree_totals(linked.select("node", F.col("parent_node").alias("parent"), "depth", *values), values)
    return linked.drop(*values).join(totals, "node").select(
        "prefix", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values)


def ends_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes of a trie with ``ends_sha256``, a digest of the conversations that end there.

    It is the SHA-256 of their ids in ascending order, joined by commas. A task reads the sorted ids as a stream, so any
    number of equal conversations may end at one node.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            first, second, ids = (column.to_numpy() for column in batch.columns)
            changes = np.flatnonzero((np.diff(first) != 0) | (np.diff(second) != 0)) + 1
            done = []
            for start, end in zip([0, *changes.tolist()], [*changes.tolist(), len(ids)]):
                key, text = (first[start], second[start]), ",".join(map(str, ids[start:end].tolist())).encode()
                if key == current:
                    digest.update(b"," + text)
                    continue
                if digest:
                    done.append((*current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(text)
            yield _as_batch(done)
        if digest:
            yield _as_batch([(*current, digest.hexdigest())])

    def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["first", "second", "found"])

    key = ["first", "second"]
    found = trie.ends.select("prefix.*", F.col("conv_id").cast("bigint").alias("conv_id")).repartition(*key).sortWithinPartitions(
        *key, "conv_id").mapInArrow(digests, "first bigint, second bigint, found string")
    return trie.nodes.join(found.select(F.struct(*key).alias("prefix"), "found"), "prefix", "left").select(
        *trie.nodes.columns, F.coalesce("found", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
