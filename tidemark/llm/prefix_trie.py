"""Conversations as a tree of common beginnings, and what a shared prefix cache would save on them.

Every distinct beginning of a conversation is a node: its first d turns, from none (the root) to all.
Turns are known by a code of their role and text. Conversations are sorted by their codes and dealt
into ranges, so that nearly every node lies within one shard. A shard numbers its turns by a
dictionary and builds a ternary search tree of them, inserting the middle conversation first, then
the middles of both halves and so on, which keeps the tree balanced. One pass from the newest node to
the oldest adds up members, leaves and savings. Only the beginnings of a shard's first and last
conversation can go on in another shard; these few are merged at the end.

Defined results: a null role or text is empty; turns follow their number, nulls first and ties by
role and text; a conversation without turns belongs to the root alone; repeated conversations are
members of their own; a null conv_id is a member that is never named. No conversations give no nodes.
A single conversation has to fit into a task's memory, and nothing else does.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import broadcast_if_small

# A turn's code is twelve bytes of a digest of its role and text, and the text's size in four bytes.
CODE_BYTES, SIZE_BYTES = 16, 4
SHARD_TURNS = 1 << 18
NOBODY = (1 << 63) - 1
# ``opened`` and ``above`` name a node that may go on in another shard, and a node's parent if it is one.
NODES = pa.schema(
    [("opened", pa.string()), ("above", pa.string()), ("sequence", pa.string())]
    + [(name, pa.int64()) for name in ("depth", "text_bytes", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
)
SCHEMA = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in NODES)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence"]


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from ``rows`` (conv_id, turn, role, text)."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(turns.alias("turns"))


def _code(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * (CODE_BYTES - SIZE_BYTES)), F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0"))


def encode_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sequence) for ``conversations`` (conv_id, turns): the codes of all turns in a
    row, and a name for them. The result is written to the checkpoint folder."""
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    path = F.unhex(F.array_join(F.transform(turns, _code), ""))
    return conversations.select("conv_id", path.alias("path")).withColumn("sequence", F.sha2("path", 256)).checkpoint()


class _Shard:
    """A ternary search tree over the numbered turns of some conversations.

    A node's ``below`` is the top of the search tree of its children; ``left`` and ``right`` lead to
    siblings with smaller and greater numbers. Node 0 is the root, and parents come before children.
    """

    def __init__(self) -> None:
        self.turn, self.below, self.left, self.right, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]

    def _add(self, links: list[int], at: int, parent: int, turn: int) -> int:
        links[at] = node = len(self.turn)
        for values, value in ((self.turn, turn), (self.below, 0), (self.left, 0), (self.right, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            values.append(value)
        return node

    def insert(self, turns: list[int]) -> int:
        """The node of the conversation ``turns``, which is added with all its beginnings."""
        parent = 0
        for turn in turns:
            links, at = self.below, parent
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.left if turn < self.turn[at] else self.right
            parent = links[at] or self._add(links, at, parent, turn)
        return parent

    def beginnings(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]


def _middles_first(size: int) -> Iterator[int]:
    ranges = [(0, size)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _names(path: bytes) -> list[str]:
    """The names of all beginnings of a conversation, from the root on."""
    digest, names = sha256(), [sha256().hexdigest()]
    for start in range(0, len(path), CODE_BYTES):
        digest.update(path[start : start + CODE_BYTES])
        names.append(digest.hexdigest())
    return names


def _add_up(parent: list[int], text_bytes: list[int], table: dict[str, list], opened: list | None = None) -> None:
    """Add the figures of every node to its parent, the newest first. Nodes that are ``opened`` may
    go on elsewhere, so they only take in what their other children give."""
    conv_id, n_convs, n_children, n_leaves, saved = (table[c] for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    for node in range(len(parent) - 1, -1, -1):
        if opened and opened[node]:
            continue
        n_leaves[node] = n_leaves[node] if n_children[node] else 1
        saved[node] += (n_convs[node] - 1) * text_bytes[node]
        up = parent[node]
        if up >= 0:
            conv_id[up] = min(conv_id[up], conv_id[node])
            n_convs[up] += n_convs[node]
            n_children[up] += 1
            n_leaves[up] += n_leaves[node]
            saved[up] += saved[node]


def shard_nodes(paths: list[bytes], sequences: list[str], members: list[int], first: list[int]) -> pa.RecordBatch:
    """The nodes of distinct conversations in ascending order, with how many ``members`` equal each one."""
    codes, numbers = np.unique(np.frombuffer(b"".join(paths), f"S{CODE_BYTES}"), return_inverse=True)
    sizes = np.frombuffer(codes.tobytes(), ">u4")[CODE_BYTES // SIZE_BYTES - 1 :: CODE_BYTES // SIZE_BYTES].tolist()
    ends = np.cumsum([len(p) // CODE_BYTES for p in paths])
    tree, last = _Shard(), [0] * len(paths)
    for k in _middles_first(len(paths)):
        last[k] = tree.insert(numbers[ends[k] - len(paths[k]) // CODE_BYTES : ends[k]].tolist())

    nodes = len(tree.turn)
    table = {name: [0] * nodes for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    table |= {"conv_id": [NOBODY] * nodes, "sequence": [None] * nodes, "opened": [None] * nodes}
    for node, sequence, n, conv_id in zip(last, sequences, members, first):
        table["sequence"][node], table["n_convs"][node], table["conv_id"][node] = sequence, n, conv_id
    for path, node in ((paths[0], last[0]), (paths[-1], last[-1])):
        for own, name in zip(tree.beginnings(node), _names(path)):
            table["opened"][own] = name
    text_bytes = [0, *(sizes[t] for t in tree.turn[1:])]
    _add_up(tree.parent, text_bytes, table, table["opened"])
    above = [None if up < 0 else table["opened"][up] for up in tree.parent]
    known = [None if up < 0 or name else table["conv_id"][up] for up, name in zip(tree.parent, above)]
    table |= {"above": above, "depth": tree.depth, "text_bytes": text_bytes, "parent_conv_id": known}
    return pa.RecordBatch.from_pydict({f.name: pa.array(table[f.name], f.type) for f in NODES}, NODES)


def _build_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    rows: list[list] = [[], [], [], []]
    turns = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("path", "sequence", "members", "first"))):
            for column, value in zip(rows, row):
                column.append(value)
            turns += len(row[0]) // CODE_BYTES + 1
            if turns >= shard_turns:
                yield shard_nodes(*rows)
                rows, turns = [[], [], [], []], 0
    if turns:
        yield shard_nodes(*rows)


def _merge_opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the nodes that go on in several shards, each of which is one row by now."""
    table = pa.Table.from_batches(batches, NODES).sort_by("depth").to_pydict()
    if table["depth"]:
        place = {name: k for k, name in enumerate(table["opened"])}
        parent = [place.get(name, -1) for name in table["above"]]
        _add_up(parent, table["text_bytes"], table)
        table["parent_conv_id"] = [None if up < 0 else table["conv_id"][up] for up in parent]
        yield pa.RecordBatch.from_pydict({f.name: pa.array(table[f.name], f.type) for f in NODES}, NODES)


def prefix_nodes(encoded: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the conversations of :func:`encode_turns`. A node is known by ``depth`` and its
    smallest member, ``conv_id``.

    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes right below and the childless
    ones in the subtree. ``saved_tokens`` adds up, over the subtree, the bytes of each node's last
    text for every member but the first. ``sequence`` is set where conversations end. A shard is
    closed when it has ``shard_turns`` turns, which bounds a task's memory and changes no result.
    """
    distinct = encoded.groupBy("path", "sequence").agg(F.count(F.lit(1)).alias("members"), F.coalesce(F.min("conv_id"), F.lit(NOBODY)).alias("first"))
    ranged = distinct.repartitionByRange("path").sortWithinPartitions("path")
    shards = ranged.mapInArrow(lambda batches: _build_shards(batches, shard_turns), SCHEMA).checkpoint()

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("above", "sequence", "depth", "text_bytes", "parent_conv_id")]
    merged = shards.where("opened is not null").groupBy("opened").agg(*same, *sums, F.min("conv_id").alias("conv_id"))
    # At most two conversations of each shard, so one task can hold them.
    opened = merged.select(*NODES.names).repartition(1).mapInArrow(_merge_opened, SCHEMA).checkpoint()

    closed = shards.where("opened is null")
    parents = broadcast_if_small(opened.select(F.col("opened").alias("above"), F.col("conv_id").alias("named")))
    below_opened = closed.where("above is not null").join(parents, "above").withColumn("parent_conv_id", F.col("named"))
    nodes = closed.where("above is null").select(*RESULT).union(below_opened.select(*RESULT)).union(opened.select(*RESULT))
    named = {c: F.nullif(F.col(c), F.lit(NOBODY)) for c in ("conv_id", "parent_conv_id")}
    return nodes.withColumns(named)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each sequence, whose lists of ids follow one another."""
    current, digest = None, sha256()
    for batch in batches:
        done = []
        for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist()):
            if sequence == current:
                digest.update(b",")
            else:
                done.append((current, digest.hexdigest()))
                current, digest = sequence, sha256()
            digest.update(ids.encode())
        done = [row for row in done if row[0]]
        yield pa.RecordBatch.from_pydict({"sequence": pa.array([s for s, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if current:
        yield pa.RecordBatch.from_pydict({"sequence": [current], "ends_sha256": [digest.hexdigest()]})


def digest_members(encoded: DataFrame) -> DataFrame:
    """(sequence, ends_sha256): a digest of the ids, in order and joined by commas, of equal conversations.

    Ids are first put in order within blocks of 65,536 numbers, so that however many conversations are
    equal, the task that digests their ids reads few rows and holds one block at a time.
    """
    blocks = encoded.where("conv_id is not null").groupBy("sequence", F.shiftright("conv_id", 16).alias("block"))
    lists = blocks.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return lists.repartition("sequence").sortWithinPartitions("sequence", "block").mapInArrow(_digest_lists, "sequence string, ends_sha256 string")


def describe_nodes(encoded: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of :func:`prefix_nodes`, with a digest of the conversations that end at each."""
    nodes, ends = prefix_nodes(encoded, shard_turns), digest_members(encoded)
    ending = nodes.where("sequence is not null").join(ends, "sequence", "left").select(*RESULT, "ends_sha256")
    passing = nodes.where("sequence is null").withColumn("ends_sha256", F.lit(None).cast("string"))
    return passing.union(ending).drop("sequence").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
