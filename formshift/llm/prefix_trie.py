"""The tree of turns that conversations share from their start.

Conversations that begin alike share work: a prefix that many of them have needs
to be encoded once.  Each distinct sequence of first turns is a node, from the
root, which has no turns, down to whole conversations.

A turn (role and text) becomes a 16-byte digest, so a conversation is one short
row however long its texts are.  Spark sorts these rows into range shards.  A
task reads its shard in blocks and lays each out as a matrix of turn ids, padded
to the longest conversation.  In sorted rows a node starts wherever this column
or one before it changes, and one ``reduceat`` over the columns laid end to end
aggregates the nodes of every depth.  Nodes at a block's edges may go on in the
next one, so their parts are added up afterwards, without what two blocks counted twice.

Turns are ordered by number, nulls first, then by digest.  A null role or text is
empty.  Repeated rows are turns of their own, turns without a conversation are
left out, extra columns are ignored, and empty tables give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formshift.llm.tables import keep, passing_tables, text_or_empty

KEY = 16  # bytes of a turn's digest
CELLS = 1 << 20  # of a block's matrix
ROWS = 1 << 14  # of a block
NOBODY = np.iinfo(np.int64).max

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: Nodes at edges carry their key, the ids that end there as text, and their place in the order of blocks.
PART = f"{NODE}, key binary, parent_key binary, shard int, block int, ends string, turns binary, sizes array<long>"
COLUMNS = [column.split()[0] for column in PART.split(", ")]
_INTEGERS = {c.split()[0]: "Int64" for c in PART.split(", ") if c.split()[1] in ("long", "int")}


class Row(NamedTuple):
    """A conversation: its turns' digests end to end, and the UTF-8 bytes of their texts."""

    conv_id: int
    turns: bytes
    sizes: np.ndarray


def _frame(columns: dict) -> pd.DataFrame:
    return pd.DataFrame({name: columns.get(name) for name in COLUMNS}).astype(_INTEGERS)


def _path(turns: bytes) -> list[bytes]:
    """Keys of the nodes that a conversation passes, the root first."""
    running, keys = hashlib.md5(), [b""]
    for at in range(0, len(turns), KEY):
        running.update(turns[at:at + KEY])
        keys.append(running.digest())
    return keys


def _ends(ids: np.ndarray) -> str:
    return ",".join(map(str, ids))


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _nodes(rows: list[Row], shard: int, block: int) -> pd.DataFrame:
    """The nodes of one block.  Column 0 of its matrix is the root, which all rows share."""
    lengths = np.array([len(row.turns) // KEY for row in rows]) + 1
    there = np.arange(lengths.max()) < lengths[:, None]
    ids, sizes = np.zeros(there.shape, np.int64), np.zeros(there.shape, np.int64)
    turns = there.copy()
    turns[:, 0] = False
    ids[turns] = np.unique(np.frombuffer(b"".join(row.turns for row in rows), f"S{KEY}"), return_inverse=True)[1] + 1
    sizes[turns] = np.concatenate([row.sizes for row in rows])
    convs = np.array([row.conv_id for row in rows], np.int64)
    order = np.lexsort((convs, *ids.T[::-1]))
    ids, sizes, there, lengths, convs = (values[order] for values in (ids, sizes, there, lengths, convs))

    starts = np.ones(there.shape, bool)
    starts[1:] = np.logical_or.accumulate(ids[1:] != ids[:-1], 1)
    shared = np.append((~starts[1:]).sum(1), 0)  # columns that each row has in common with the next
    starts &= there
    last = shared < lengths  # nothing follows that repeats the row or goes on from it

    def below(values: np.ndarray) -> np.ndarray:
        return values[:, ::-1].cumsum(1)[:, ::-1]

    def end_to_end(values: np.ndarray) -> np.ndarray:
        return np.broadcast_to(values if values.ndim > 1 else values[:, None], there.shape).T.ravel()

    at = np.flatnonzero(end_to_end(starts))
    column, first = np.divmod(at, len(rows))

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(end_to_end(values * there if values.ndim > 1 else values[:, None] * there), at, dtype=np.int64)

    members = np.minimum.reduceat(end_to_end(np.where(there, convs[:, None], NOBODY)), at)
    number = (end_to_end(starts).cumsum() - 1).reshape(there.shape[::-1]).T  # of the node that covers each cell
    parent = np.where(column > 0, number[first, column - 1], 0)
    ending = total(lengths[:, None] == np.arange(1, there.shape[1] + 1))
    ends = [_ends(convs[row:row + n]) if n else "" for row, n in zip(first, ending, strict=True)]

    keys = np.full(len(at), None, object)
    for edge in (0, -1):
        keys[number[edge, :lengths[edge]]] = _path(rows[order[edge]].turns)
    return _frame({
        "conv_id": members, "depth": column, "parent_conv_id": np.where(column > 0, members[parent], NOBODY),
        "n_convs": total(there), "n_children": total(np.pad(starts[:, 1:], ((0, 0), (0, 1)))),
        "n_leaves": total(last), "saved_tokens": total(below(sizes) - below(sizes * starts)),
        "ends_sha256": [_sha(text) if key is None else None for text, key in zip(ends, keys, strict=True)],
        "key": keys, "parent_key": np.where(column > 0, keys[parent], None), "shard": shard, "block": block,
        "ends": [None if key is None else text for text, key in zip(ends, keys, strict=True)]})


def _seam(before: Row, after: Row) -> pd.DataFrame:
    """What two blocks, the first ending in ``before`` and the next beginning with ``after``, both counted."""
    keys = _path(before.turns)
    both = sum(1 for _ in _same(before.turns, after.turns))
    depth = np.arange(both + 1)
    sizes = np.concatenate(([0], before.sizes[:both])).astype(np.int64)
    # If ``before`` ends where the two part, the next block says whether anything follows there.
    return _frame({
        "conv_id": NOBODY, "depth": depth, "n_convs": 0, "n_children": -(depth < both).astype(int),
        "n_leaves": -int(both == len(keys) - 1), "saved_tokens": sizes[::-1].cumsum()[::-1],
        "key": keys[:both + 1], "parent_key": [None, *keys[:both]], "shard": -1, "block": 0, "ends": ""})


def _same(one: bytes, other: bytes) -> Iterator[int]:
    for at in range(0, min(len(one), len(other)), KEY):
        if one[at:at + KEY] != other[at:at + KEY]:
            return
        yield at


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[Row]]]:
    rows, width, shard = [], 1, 0
    for batch in batches:
        for shard, *values in batch[["shard", "conv_id", "turns", "sizes"]].itertuples(index=False):
            row = Row(*values)
            longest = max(width, len(row.turns) // KEY + 1)
            if rows and (longest * (len(rows) + 1) > CELLS or len(rows) == ROWS):
                yield shard, rows
                rows, longest = [], len(row.turns) // KEY + 1
            rows.append(row)
            width = longest
    if rows:
        yield shard, rows


def _shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of a shard, then its first and last conversation, whose neighbours are in other shards."""
    first = before = shard = None
    for block, (shard, rows) in enumerate(_blocks(batches)):
        yield _nodes(rows, shard, block)
        if before:
            yield _seam(before, rows[0])
        first, before = first or rows[0], rows[-1]
    if first:
        yield _frame({"shard": shard, "block": [0, 1], "turns": [first.turns, before.turns],
                      "sizes": [first.sizes, before.sizes]})


def _seams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for before, sizes, after in batch.itertuples(index=False):
            yield _seam(Row(0, before, sizes), Row(0, after, sizes))


def _join_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of each node, which come sorted by node and block."""
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    node, digest, done = None, None, []

    def frame() -> pd.DataFrame:
        return _frame({name: [node.get(name) for node in done] for name in COLUMNS})

    for batch in batches:
        for part in batch.to_dict("records"):
            if node is None or part["key"] != node["key"]:
                if node:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                digest, filled = hashlib.sha256(), False
                node = {name: part[name] for name in ("key", "parent_key", "depth", "conv_id")} | dict.fromkeys(sums, 0)
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node |= {name: node[name] + part[name] for name in sums}
            if part["ends"]:
                digest.update((b"," if filled else b"") + part["ends"].encode())
                filled = True
        if done:
            yield frame()
            done = []
    if node:
        done = [node | {"ends_sha256": digest.hexdigest()}]
        yield frame()


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: conv_id, turns and sizes as in ``Row``."""
    role, text = text_or_empty("role"), text_or_empty()
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turn"))
    return ordered.select("conv_id", F.unhex(F.array_join("turn.digest", "")).alias("turns"), F.col("turn.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node of the tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may add some without turns, which end at the root.
    A node is named by its smallest member ``conv_id`` and its depth.  It tells its
    parent's conv_id, its members, children and childless nodes below (itself
    included), the text bytes that its subtree saves if each node is stored once,
    and a digest of the conversations that end there.
    """
    with passing_tables(turns.sparkSession):
        return keep(_tree(keep(_sequences(turns, conversations), "sequences")), "prefix-trie", lasting=True)


def _tree(sequences: DataFrame) -> DataFrame:
    order = ["turns", "conv_id"]
    parts = keep(sequences.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("shard", F.spark_partition_id()).mapInPandas(_shard, PART), "trie-parts")
    # Two rows a shard, so they may be put in order together.
    edges = parts.where("turns IS NOT NULL").selectExpr(
        "turns AS before", "sizes", "lead(turns) OVER (ORDER BY shard, block) AS after", "block")
    seams = edges.where("block = 1 AND after IS NOT NULL").select("before", "sizes", "after").mapInPandas(_seams, PART)
    joined = keep(parts.where("key IS NOT NULL").unionByName(seams).repartition("key")
                  .sortWithinPartitions("key", "shard", "block").mapInPandas(_join_parts, PART), "edge-nodes")
    names = [column.split()[0] for column in NODE.split(", ")]
    inside = parts.where("key IS NULL AND turns IS NULL")
    named = joined.select(F.col("key").alias("of"), F.col("conv_id").alias("parent"))
    below = (inside.where("parent_key IS NOT NULL").unionByName(joined.where("parent_key IS NOT NULL"))
             .join(named, F.col("parent_key") == F.col("of")).withColumn("parent_conv_id", F.col("parent")))
    return inside.where("parent_key IS NULL").select(*names).unionByName(below.select(*names)).unionByName(
        joined.where("depth = 0").select(*names))
