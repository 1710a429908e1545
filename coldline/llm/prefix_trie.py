"""Conversations as a trie of shared beginnings: who shares which turns, and what that saves.

A node stands for all conversations that begin with the same turns. Conversations are cut
into shards of neighbouring ids. Inside a shard, every (position, turn) has a bitset of the
conversations with that turn there. A node's bitset, intersected with the bitsets of the
next position, gives its children, so a shard's trie is walked without comparing texts.

Nodes of several shards are the same if their turns are, which a digest of the whole
beginning tells. Their counts are added up. A turn that a conversation shares with one of a
smaller id need not be computed again; a conversation shares its first turns only, so such
savings also add up over shards, below every node at once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import words_of
from coldline.session import materialize

#: A shard ends after so many conversations, or once it has so many turns.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 17
NO_ENDS = hashlib.sha256(b"").hexdigest()

Turn = tuple[bytes, int]
SHARD_NODES = ("shard bigint, at int, above int, node binary, parent binary, depth int, conv_id bigint, "
               "members bigint, words bigint, ends string")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``turns``): the turns of each conversation by ``turn`` (nulls first), then role and text.

    A missing role or text becomes empty, repeated rows stay, and rows without a ``conv_id``
    are left out, as no conversation can be named for them.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where(F.col("conv_id").isNotNull())
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def shard_nodes(conv_ids: list[int], turns: list[list[Turn]]) -> Iterator[tuple]:
    """The nodes of one shard, parents first; ``conv_ids`` ascend, ``turns`` are (digest, words).

    Yields (position of the parent node, digest of the beginning, its parent's, depth, smallest
    member, number of members, words of the last turn, ids of those that end here).
    """
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, said in enumerate(turns):
        ending[len(said)] |= 1 << i
        for depth, (digest, _) in enumerate(said):
            having[depth, digest] |= 1 << i

    waiting = [(-1, b"", None, 0, 0, (1 << len(conv_ids)) - 1)]
    at = 0
    while waiting:
        above, node, parent, depth, words, members = waiting.pop()
        ends = members & ending[depth]
        yield (above, node, parent, depth, conv_ids[_lowest(members)], members.bit_count(), words,
               ",".join(str(conv_ids[i]) for i in _ones(ends)) or None)
        rest = members ^ ends
        while rest:
            digest, count = turns[_lowest(rest)][depth]
            child = rest & having[depth, digest]
            rest ^= child
            waiting.append((at, hashlib.sha256(node + digest).digest(), node, depth + 1, count, child))
        at += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _ones(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shards(sizes: list[int]) -> Iterator[slice]:
    """Cut conversations of these numbers of turns into shards."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (i - start == SHARD_CONVERSATIONS or held + size > SHARD_TURNS):
            yield slice(start, i)
            start, held = i, 0
        held += size
    if sizes:
        yield slice(start, len(sizes))


def _walk_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SHARD_NODES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 3, pa.string()]
    for batch in batches:
        conv_ids = batch.column("conv_id").to_pylist()
        turns = [list(zip(digests, words)) for digests, words in zip(
            batch.column("digests").to_pylist(), batch.column("words").to_pylist())]
        for part in _shards([len(t) for t in turns]):
            rows = [(conv_ids[part.start], at, *node)
                    for at, node in enumerate(shard_nodes(conv_ids[part], turns[part]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def end_digests(nodes: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, ascending.

    A node's lists come in order of their shards and are read one after the other, so only
    one of them is in memory at a time, however many conversations end there.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for found, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if state is not None and found == node:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append((node, state.hexdigest()))
                    node, state = found, hashlib.sha256()
                state.update(ends.encode())
            yield _digest_rows(done)
        if state is not None:
            yield _digest_rows([(node, state.hexdigest())])

    return (nodes.where(F.col("ends").isNotNull()).select("node", "shard", "ends")
            .repartition("node").sortWithinPartitions("node", "shard")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                       pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def _below(shard: pd.DataFrame) -> pd.DataFrame:
    """Leaves and saved words at and below every node of one shard, and its parent's smallest member.

    A node's smallest member pays for its last turn; all others save it.
    """
    shard = shard.sort_values("at")
    first = shard["conv_id"].to_numpy() == shard["smallest"].to_numpy()
    leaves = (first & (shard["children"].to_numpy() == 0)).astype("int64").tolist()
    saved = ((shard["members"].to_numpy() - first) * shard["words"].to_numpy()).tolist()
    above = shard["above"].tolist()
    for at in range(len(above) - 1, 0, -1):
        leaves[above[at]] += leaves[at]
        saved[above[at]] += saved[at]
    smallest = shard["smallest"].tolist()
    return pd.DataFrame({"node": shard["node"], "n_leaves": leaves, "saved_tokens": saved,
                         "parent_conv_id": pd.array([None if a < 0 else smallest[a] for a in above], "Int64")})


def prefix_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations: the nodes of their trie.

    ``conversations`` has one row per ``conv_id`` with its ``turns``, an array of (``role``,
    ``text``), as :func:`ordered_turns` makes it; rows without an id or turns are left out. A node is named by its smallest member
    ``conv_id`` and its ``depth``, the number of turns. ``n_convs`` counts the conversations
    that begin so, ``n_children`` and ``n_leaves`` the next nodes and the childless ones at or
    below it, ``saved_tokens`` the words at or below it that need no second computation, and
    ``ends_sha256`` digests the ids of the conversations that end there. Conversations
    with an empty array end at the root. An empty table has no nodes.
    """
    def digest(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        said = F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], F.lit("")))
        return F.unhex(F.sha2(said, 256))

    prepared = (conversations.where(F.col("conv_id").isNotNull() & F.col("turns").isNotNull()).select(
        "conv_id", F.transform("turns", digest).alias("digests"),
        F.transform("turns", lambda t: F.size(words_of(F.coalesce(t["text"], F.lit("")))).cast("bigint"))
        .alias("words"))
        .repartitionByRange("conv_id").sortWithinPartitions("conv_id"))
    parts = materialize(spark, prepared.mapInArrow(_walk_shards, SHARD_NODES), "trie_shards")

    nodes = parts.groupBy("node").agg(
        F.min("conv_id").alias("smallest"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.sum("members").alias("n_convs"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    nodes = materialize(spark, nodes.drop("parent").join(children, "node", "left")
                        .withColumn("children", F.coalesce("children", F.lit(0))), "trie_nodes")

    below = (parts.select("node", "shard", "at", "above", "conv_id", "members", "words")
             .join(nodes.select("node", "smallest", "children"), "node")
             .groupBy("shard").applyInPandas(
                 _below, "node binary, n_leaves bigint, saved_tokens bigint, parent_conv_id bigint")
             .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
                                  F.first("parent_conv_id").alias("parent_conv_id")))
    return (nodes.join(below, "node").join(end_digests(parts), "node", "left")
            .select(F.col("smallest").alias("conv_id"), F.col("depth").cast("bigint"), "parent_conv_id", "n_convs",
                    F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
