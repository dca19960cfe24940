"""The trie of conversation prefixes: which openings are shared, by how many, and what sharing saves.

Each conversation becomes a path, a string of 16 bytes a turn, and the paths are sorted.  Two
neighbours share a number of first turns; taken as edges in descending order of that number,
union-find joins ever larger intervals of conversations, and every joining is a branching node.
A block of sorted conversations gives a forest of its own.  Nodes that hold the first or the
last conversation of a block may go on in the next one: these are contracted to partial counts,
which are added up over all blocks together with the edges between the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkit.session import checkpoint_root

TURN = 16
"""Bytes of a turn in a path: 12 of a digest of role and text, 4 of the text's length."""
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 100_000

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = "conv_id bigint, depth bigint, parent_conv_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", ends_sha256 string"
_OPEN = "node binary, parent binary"
_PARTS = f"{_NODES}, {_OPEN}, ends string, task int, block int, first binary, last binary"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // TURN
    if a[: high * TURN] == b[: high * TURN]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low * TURN : middle * TURN] == b[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle
    return low


def _lengths(path: bytes) -> list[int]:
    """Code points in the first d texts of a path, for each d from 0."""
    return [0, *accumulate(int.from_bytes(path[i - 4 : i]) for i in range(TURN, len(path) + 1, TURN))]


def _prefixes(path: bytes) -> list[bytes]:
    """A name for each prefix of a path, from the empty one on."""
    digest, out = hashlib.md5(), []
    for i in range(0, len(path) + 1, TURN):
        digest.update(path[max(i - TURN, 0) : i])
        out.append(digest.digest())
    return out


def _digest(ids: str) -> str:
    return hashlib.sha256(ids.encode()).hexdigest()


@dataclass
class Node:
    """A branching node, or one where conversations end, with the interval of its conversations."""

    depth: int
    first: int
    n_convs: int
    conv_id: int
    leaves: int
    shared: int = 0
    """Code points that each conversation but the first shares with the one before it, summed."""
    children: int = 0
    ends: int = 0
    above: Node | None = None


def block_nodes(paths: list[bytes], ids: list[int]) -> Iterator[tuple]:
    """Nodes of a block of sorted conversations, in the columns of ``_NODES``, ``_OPEN`` and ``ends``.

    Counts of open nodes leave out what depends on the conversations before and after the block.
    """
    size, last = len(paths), len(paths) - 1
    depth, lengths = [len(p) // TURN for p in paths], [_lengths(p) for p in paths]
    shared = [0, *(shared_turns(a, b) for a, b in zip(paths, paths[1:]))]
    # a conversation that the next one does not go on from is a leaf
    nodes = [Node(depth[i], i, 1, ids[i], int(i < last and shared[i + 1] < depth[i]), ends=1) for i in range(size)]
    top, owner = list(nodes), list(range(size))

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = owner[owner[i]]
            i = owner[i]
        return i

    for i in sorted(range(1, size), key=lambda i: -shared[i]):
        a, b = find(i - 1), find(i)
        left, right = top[a], top[b]
        if left.depth > shared[i]:
            left.above = top[a] = Node(shared[i], left.first, left.n_convs, left.conv_id, left.leaves, left.shared, children=1)
            left = top[a]
            nodes.append(left)
        left.n_convs += right.n_convs
        left.conv_id = min(left.conv_id, right.conv_id)
        left.leaves += right.leaves
        left.shared += right.shared + lengths[i][shared[i]]
        if right.depth > shared[i]:
            right.above = left
            left.children += 1
        else:  # a copy of the conversations that end here
            left.ends += 1
            right.n_convs = 0
        owner[b] = a

    names = {0: _prefixes(paths[0]), last: _prefixes(paths[last])}

    def open_side(node: Node) -> int | None:
        return 0 if node.first == 0 else last if node.first + node.n_convs == size else None

    for node in nodes:
        if not node.n_convs:
            continue
        side, above = open_side(node), node.above
        highest = above.depth + 1 if above else 0
        for d in range(highest, node.depth + 1):  # nodes with one child have no branching of their own
            children, ends = (node.children, ids[node.first : node.first + node.ends]) if d == node.depth else (1, [])
            ends = ",".join(map(str, ends))
            saved = node.shared - (node.n_convs - 1) * lengths[node.first][max(d - 1, 0)]
            counts = node.n_convs, children - (node.first == 0 and depth[0] > d), node.leaves, saved
            if side is not None:
                yield node.conv_id, d, None, *counts, None, names[side][d], names[side][d - 1] if d else None, ends or None
            elif d == highest and open_side(above) is not None:
                yield node.conv_id, d, None, *counts, _digest(ends), None, names[open_side(above)][d - 1], None
            else:
                yield node.conv_id, d, node.conv_id if d > highest else above.conv_id, *counts, _digest(ends), None, None, None


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[list[bytes], list[int]]]:
    paths, ids, size = [], [], 0
    for batch in batches:
        for path, conv in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            paths.append(path)
            ids.append(conv)
            size += len(path)
            if size >= BLOCK_BYTES or len(ids) >= rows:
                yield paths, ids
                paths, ids, size = [], [], 0
    if ids:
        yield paths, ids


def _rows(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _schema(text: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in text.split(", "))])


def _forest(block_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()

        def rows():
            for block, (paths, ids) in enumerate(_blocks(batches, block_rows)):
                for node in block_nodes(paths, ids):
                    yield *node, task, block, None, None
                yield *[None] * 11, task, block, paths[0], paths[-1]

        return _rows(rows(), _schema(_PARTS))

    return run


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the edge before each block, and the end after the last one, add to open nodes."""

    def rows():
        for batch in batches:
            for before, first, last, ends in zip(*(batch.column(c).to_pylist() for c in ("before", "first", "last", "ends"))):
                shared = 0 if before is None else shared_turns(before, first)
                lengths = _lengths(first)
                for d, name in enumerate(_prefixes(first)):
                    if d >= shared and d < len(first) // TURN:
                        yield name, 1, 0, 0
                    if before is not None and d <= shared:
                        yield name, 0, 0, lengths[shared] - lengths[max(d - 1, 0)]
                closed = [before] if before is not None and len(before) // TURN > shared else []
                for path in closed + [last] * ends:
                    yield from ((name, 0, 1, 0) for name in _prefixes(path))

    return _rows(rows(), _schema("node binary, n_children bigint, n_leaves bigint, saved_tokens bigint"))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for each node of its blocks' ids in order."""

    def rows():
        node = digest = None
        for batch in batches:
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    yield node, digest.hexdigest()
                node, digest = name, hashlib.sha256(ids.encode())
        if digest:
            yield node, digest.hexdigest()

    return _rows(rows(), _schema("node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A
    conversation's turns are ordered by ``turn``, null first; turns with the same number follow
    in a fixed order of their content, and repeated rows are repeated turns.  Null roles and
    texts count as empty; rows without a ``conv_id`` are left out.  ``conversations`` may name
    further ``conv_id`` values, which have no turns.  Without any conversation there is no node.

    Returns ``conv_id`` (smallest of the node's conversations), ``depth``, ``parent_conv_id`` (null for
    the empty sequence), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or at
    it), ``saved_tokens`` (code points that need no second reading if each text of the subtree is
    read once) and ``ends_sha256`` (of the comma-joined ids of conversations that end here).
    A task works on blocks of at most ``block_rows`` conversations.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    key = F.unhex(F.concat(F.substring(digest, 1, 2 * TURN - 8), F.lpad(F.hex(F.length(text)), 8, "0")))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", key.alias("key"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    path = F.expr("coalesce(listagg(key) within group (order by turn asc nulls first, key), x'')")
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = ordered.mapInArrow(_forest(block_rows), _PARTS).checkpoint()

    # one row for each block, not for each conversation
    order = Window.orderBy("task", "block")
    blocks = parts.where("first is not null").select("first", "last", F.lag("last").over(order).alias("before"), F.lead("block").over(order).isNull().cast("int").alias("ends"))
    added = blocks.mapInArrow(_between, "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint")
    partial = parts.where("node is not null")
    chunks = partial.where("ends is not null").select("node", "ends", "task", "block")
    digests = chunks.repartition("node").sortWithinPartitions("node", "task", "block").mapInArrow(_end_digests, "node binary, ends_sha256 string")
    merged = partial.select("node", "parent", "conv_id", "depth", *_COUNTS).unionByName(added, allowMissingColumns=True)
    merged = merged.groupBy("node").agg(F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *(F.sum(c).alias(c) for c in _COUNTS))
    merged = merged.join(digests, "node", "left").fillna({"ends_sha256": _digest("")}).checkpoint()

    columns = _names(_NODES)
    closed = parts.where("node is null and first is null")
    waiting = closed.where("parent is not null").select("conv_id", "depth", "parent", *_COUNTS, "ends_sha256").unionByName(merged.drop("node"))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return closed.where("parent is null").select(columns).unionByName(waiting.join(above, "parent", "left").select(columns))
