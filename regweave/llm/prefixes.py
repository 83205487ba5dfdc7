"""The prefix trie of conversations: which beginnings they share, and how many tokens sharing them saves.

A conversation is the path of its turns' digests. Paths are put in order and cut into ranges at splitter paths, so all
conversations below a node of the trie lie side by side. Only a node that a splitter path begins with can have
conversations in several ranges. These nodes are the skeleton, a small trie that every task gets:

* A task reads its range in order and finishes all other nodes on its own, with a stack as deep as a path.
* For skeleton nodes it returns partial sums, which are added up and then carried from the deepest nodes to the root.

Copies of a conversation are told apart by their ids, so even a large group of them is cut into several ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regweave.session import stored

_DIGEST = 32  # hexadecimal characters of a turn's digest
_SAMPLED = 16  # paths looked at for each splitter
_DEEPEST = 1024  # turns that a splitter path has at most; longer paths are cut, which keeps the order
_BLOCK = 256  # ids in a block of text that one row holds
_ROWS = 8192


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return for each conversation its ``path``, the joined digests of its turns, and their texts' ``sizes`` in bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, _DIGEST)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.array_join("said.digest", "").alias("path"), F.col("said.size").alias("sizes"))


def splitter_paths(paths: DataFrame, ranges: int) -> list[tuple[str, Any]]:
    """Choose at most ``ranges`` - 1 places (path, conv_id) that cut the paths into ranges of similar size."""
    sample = (paths.select(F.substring("path", 1, _DIGEST * _DEEPEST).alias("path"), "conv_id")
              .orderBy(F.xxhash64("conv_id"), "conv_id").limit(_SAMPLED * ranges))
    place = F.row_number().over(Window.orderBy("path", "conv_id"))  # over the sample only
    rows = sample.withColumn("place", place).filter(F.col("place") % _SAMPLED == 0).collect()
    return sorted((row["path"], row["conv_id"]) for row in rows)[:ranges - 1]


class Skeleton:
    """The trie of the splitter paths. Node 0 is the root; every node has a greater number than its parent."""

    def __init__(self, splitters: Iterable[tuple[str, Any]]):
        self.children: list[dict[str, int]] = [{}]
        self.parents, self.depths = [-1], [0]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), _DIGEST):
                turn = path[at:at + _DIGEST]
                if turn not in self.children[node]:
                    self.children[node][turn] = len(self.children)
                    self.children.append({})
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.children[node][turn]


class _Node:
    """An unfinished node: what its finished descendants and the conversations read so far add up to."""

    __slots__ = ("number", "depth", "size", "least", "members", "children", "leaves", "saved", "digest", "ends", "waiting")

    def __init__(self, number: int | None, depth: int, size: int):
        self.number, self.depth, self.size = number, depth, size
        self.least: Any = None
        self.members = self.children = self.leaves = self.saved = 0
        self.digest = None
        self.ends: list[str] = []
        self.waiting: list[tuple] = []

    def join(self, least: Any, members: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.members += members


def _finish_range(rows: Iterable[tuple[str, Any, list[int], int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Walk over the rows (path, conv_id, sizes, range) of one range in order. Yields rows of ``_PARTS``.

    Finished nodes have no ``number``. Those below a skeleton node name it as ``parent``; the others have their
    ``parent_conv_id``. Partial sums and blocks of ids belong to the skeleton node ``number``.
    """
    above: list[_Node] = []
    before, place = "", 0

    def block(node: _Node) -> tuple:
        nonlocal place
        place += 1
        ids, node.ends = ",".join(node.ends), []
        return node.number, None, node.depth, None, None, None, None, None, None, None, None, place, ids

    def close(node: _Node) -> Iterator[tuple]:
        if above:
            above[-1].join(node.least, node.members)
        if node.number is not None:
            if node.ends:
                yield block(node)
            yield (node.number, None, node.depth, node.least, None, node.members, node.children, node.leaves, node.saved,
                   node.size, None, None, None)
            return
        for row in node.waiting:
            yield *row[:4], node.least, *row[5:]
        parent, leaves = above[-1], node.leaves or 1
        saved = node.saved + (node.members - 1) * node.size
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        ends = (node.digest or sha256()).hexdigest()
        row = (None, parent.number, node.depth, node.least, None, node.members, node.children, leaves, saved, None, ends, None, None)
        if parent.number is None:
            parent.waiting.append(row)
        else:
            yield row

    for path, conv_id, sizes, number_of_range in rows:
        shared = 0
        if path.startswith(before):
            shared = len(before)
        else:
            while path[shared:shared + _DIGEST] == before[shared:shared + _DIGEST]:
                shared += _DIGEST
        while len(above) > shared // _DIGEST + 1:
            yield from close(above.pop())
        if not above:
            above.append(_Node(0, 0, 0))
            place = number_of_range << 40
        for depth in range(len(above), len(path) // _DIGEST + 1):
            number = above[-1].number
            if number is not None:
                number = skeleton.children[number].get(path[(depth - 1) * _DIGEST:depth * _DIGEST])
            above.append(_Node(number, depth, sizes[depth - 1]))
        node = above[-1]
        node.join(conv_id, 1)
        if node.number is None:
            if node.digest is None:
                node.digest = sha256(str(conv_id).encode())
            else:
                node.digest.update(f",{conv_id}".encode())
        else:
            node.ends.append(str(conv_id))
            if len(node.ends) == _BLOCK:
                yield block(node)
        before = path
    while above:
        yield from close(above.pop())


_PARTS = ("number int, parent int, depth long, conv_id {kind}, parent_conv_id {kind}, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, size int, ends_sha256 string, place long, ends string")
_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each node, whose blocks come one after another in order."""
    current, digest = None, sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([digest.hexdigest()])], ["number", "ends_sha256"])

    for batch in batches:
        for number, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if number == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield row()
                current, digest = number, sha256()
            digest.update(ids.as_buffer())
    if current is not None:
        yield row()


def _skeleton_rows(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Add up the partial sums of the skeleton's nodes and carry them to the root."""
    sums = parts.filter("number is not null and place is null").groupBy("number").agg(
        F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    blocks = (parts.filter("place is not null").select("number", "ends", "place").repartition("number")
              .sortWithinPartitions("number", "place").mapInArrow(_digest_blocks, "number int, ends_sha256 string"))
    ends = {row["number"]: row["ends_sha256"] for row in blocks.collect()}
    nodes = {row["number"]: row.asDict() for row in sums.collect()}
    for number in sorted(nodes, reverse=True):
        node, parent = nodes[number], nodes.get(skeleton.parents[number])
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if parent:
            parent["n_children"] += 1
            for c in ("n_leaves", "saved_tokens"):
                parent[c] += node[c]
    return [(number, node["conv_id"], skeleton.depths[number], nodes[skeleton.parents[number]]["conv_id"] if number else None,
             *[node[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], ends.get(number, sha256().hexdigest()))
            for number, node in nodes.items()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """Return the nodes of the trie of all conversations, one for each distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``conversations`` may name
    further ``conv_id``s, also of conversations without turns. Turns are put in order of ``turn``, null first; turns with
    the same number have a fixed order. Null roles and texts are empty, repeated rows are turns of their own, and rows
    with a null ``conv_id`` are left out. Without conversations there are no nodes.

    Each node has: ``conv_id``, the smallest of its members, which are the conversations that begin with its turns;
    ``depth``, the number of its turns; its parent's ``parent_conv_id``; ``n_convs`` members; ``n_children``;
    ``n_leaves``, nodes without children in its subtree; ``saved_tokens``, the bytes of text that its subtree would repeat
    without sharing; and ``ends_sha256``, the digest of the ids of members without further turns, in order and joined
    by commas. ``ranges`` is by default the session's number of shuffle partitions. A conversation's digests, 32 bytes
    a turn, must fit into a row; its texts needn't.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "paths")
    splitters = splitter_paths(paths, ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))
    shipped = spark.sparkContext.broadcast(splitters)
    kind = paths.schema["conv_id"].dataType.simpleString()
    parts_schema = _PARTS.format(kind=kind)
    names = [column.split()[0] for column in parts_schema.split(", ")]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [bisect_right(shipped.value, key) for key in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int32())], [*batch.schema.names, "range"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = pa.null()

        def rows() -> Iterator[tuple[str, Any, list[int], int]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield from zip(*[batch.column(i).to_pylist() for i in (1, 0, 2, 3)], strict=True)

        for found in batched(_finish_range(rows(), Skeleton(shipped.value)), _ROWS):
            types = {name: pa.int64() for name in names} | dict.fromkeys(("number", "parent", "size"), pa.int32())
            types |= dict.fromkeys(("conv_id", "parent_conv_id"), id_type) | dict.fromkeys(("ends_sha256", "ends"), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, types[n]) for n, c in zip(names, zip(*found, strict=True), strict=True)], names)

    parts = stored(paths.mapInArrow(locate, f"conv_id {kind}, path string, sizes array<int>, range int")
                   .repartitionById(len(splitters) + 1, "range").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(finish, parts_schema), "trie-parts")
    # As many rows as the splitter paths have beginnings, whatever the number of conversations.
    skeleton = spark.createDataFrame(_skeleton_rows(parts, Skeleton(splitters)), f"number int, conv_id {kind}, depth long, parent_conv_id {kind}, "
                                     "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    heads = skeleton.select(F.col("number").alias("parent"), F.col("conv_id").alias("head"))
    finished = (parts.filter("number is null").join(F.broadcast(heads), "parent", "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "head")))
    return finished.select(*_COLUMNS).unionByName(skeleton.select(*_COLUMNS))
