"""Which openings conversations share: a tree of all distinct beginnings, with what storing each only once saves.

A conversation is a path of turns; its beginnings are named by chained 128-bit hashes, so no text is
shuffled.  Conversations are put in the order of these paths by range, and every run of at most
``run_turns`` turns in that order gets a z-fast trie:

* nodes are compacted, so a node stands for a stretch of depths without branches, and a hash table
  holds it under its beginning at the depth of its stretch that is divisible by the highest power of two;
* a conversation finds the node where it leaves the trie by binary search over such depths;
* there it adds a leaf or splits a stretch; at last the stretches are expanded into one row per beginning.

Because of the order, only beginnings on the first and last path of a run can occur in other runs
too.  Their rows are added up, less what neighbouring runs both counted; all others are final.  So a
beginning that a third of all conversations share costs one row per run, and memory is bounded by
``run_turns`` and the longest conversation, which is held whole as 24 bytes a turn.

Defined results: turns are ordered by ``turn``, null first, and equal ones by a hash of their role and text.  A
null role or text counts as empty.  Conversations with a null id are left out.  Rows repeated exactly are turns of
their own.  Other columns are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.storage import dropped, stored

TURNS = 200_000
KEY = 16  # bytes of a beginning's name

PATH_SCHEMA = "conv_id long, path binary, sizes binary"
# Of a run: its beginnings.  Of a task, in a row without a node: its first and last path.
NODE_FIELDS = [("node", pa.binary()), ("depth", pa.int64()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
               ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("member_bytes", pa.int64()),
               ("own_bytes", pa.int64()), ("is_open", pa.bool_()), ("ends", pa.string()), ("run", pa.int64()),
               ("first", pa.binary()), ("sizes", pa.binary()), ("last", pa.binary())]
NODE_SCHEMA = ", ".join(f"{n} {'string' if t == pa.string() else 'boolean' if t == pa.bool_() else 'binary' if t == pa.binary() else 'long'}"
                        for n, t in NODE_FIELDS)
ADDED = ["n_convs", "n_children", "n_leaves", "member_bytes", "own_bytes"]


def beginning(path: bytes, depth: int) -> bytes:
    return path[KEY * (depth - 1):KEY * depth] if depth else b""


def shared_depth(a: bytes, b: bytes, low: int = 0) -> int:
    """Number of turns that two paths have in common, at least ``low``."""
    high = min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if beginning(a, middle) == beginning(b, middle) else (low, middle - 1)
    return low


def fattest(low: int, high: int) -> int:
    """The number in (low, high] divisible by the highest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """A stretch of beginnings, deeper than ``low`` and up to ``depth``, with the same conversations."""

    __slots__ = ("above", "low", "depth", "path", "sizes", "children", "ends")

    def __init__(self, above: Node | None, depth: int, path: bytes, sizes: np.ndarray):
        self.above, self.low, self.depth, self.path, self.sizes = above, above.depth if above else -1, depth, path, sizes
        self.children: dict[bytes, Node] = {}
        self.ends: list[int] = []


class ZFastTrie:
    def __init__(self) -> None:
        self.root = Node(None, 0, b"", np.zeros(0, np.int64))
        self.handles = {b"": self.root}

    def _add(self, above: Node, depth: int, path: bytes, sizes: np.ndarray) -> Node:
        node = above.children[beginning(path, above.depth + 1)] = Node(above, depth, path, sizes)
        self.handles[beginning(path, fattest(node.low, depth))] = node
        return node

    def deepest(self, path: bytes) -> Node:
        """The deepest node whose whole stretch lies on the path; the path ends there or leaves the trie below it."""
        found, low, high = self.root, 0, len(path) // KEY
        while low < high:
            middle = fattest(low, high)
            node = self.handles.get(beginning(path, middle))
            if node is None:
                high = middle - 1
            elif beginning(path, node.depth) == beginning(node.path, node.depth):
                found, low = node, node.depth
            else:
                return node.above
        return found

    def insert(self, path: bytes, sizes: np.ndarray, ends: list[int]) -> None:
        length, node = len(path) // KEY, self.deepest(path)
        child = node.children.get(beginning(path, node.depth + 1)) if length > node.depth else None
        if child:
            # The path leaves within the child's stretch, which is split there.
            split = shared_depth(path, child.path, node.depth + 1)
            del self.handles[beginning(child.path, fattest(child.low, child.depth))]
            node = self._add(node, split, child.path, child.sizes)
            child.above, child.low = node, split
            node.children[beginning(child.path, split + 1)] = child
            self.handles[beginning(child.path, fattest(split, child.depth))] = child
        if length > node.depth:
            node = self._add(node, length, path, sizes)
        node.ends += ends

    def beginnings(self) -> Iterator[tuple]:
        """(depth, path, smallest member, members, children, leaves, member_bytes, own_bytes, ends) for each beginning, deeper ones first."""
        order, results = [self.root], {}
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            below = [results.pop(id(c)) for c in node.children.values()]
            least = min([b[0] for b in below] + node.ends[:1])
            members = len(node.ends) + sum(b[1] for b in below)
            leaves = sum(b[2] for b in below) or 1
            all_bytes, own = sum(b[3] for b in below), sum(b[4] for b in below)
            children, ends = len(below), node.ends
            for depth in range(node.depth, node.low, -1):
                size = int(node.sizes[depth - 1]) if depth else 0
                all_bytes, own = all_bytes + members * size, own + size
                yield depth, node.path, least, members, children, leaves, all_bytes, own, ends
                children, ends = 1, []
            results[id(node)] = (least, members, leaves, all_bytes, own)


def twice_counted(last: bytes, first: bytes, sizes: bytes) -> Iterator[dict]:
    """What to take off the beginnings that two neighbouring runs share, given the paths that meet there."""
    common, sizes = shared_depth(last, first), np.frombuffer(sizes, np.int64)
    longer = common == len(last) // KEY  # the last conversation of the earlier run isn't a leaf, or is one again
    own = 0
    for depth in range(common, -1, -1):
        own += int(sizes[depth - 1]) if depth else 0
        yield {"node": beginning(first, depth), "depth": depth, "parent": beginning(first, depth - 1) if depth else None, "n_convs": 0,
               "n_children": -(depth < common), "n_leaves": -int(longer), "member_bytes": 0, "own_bytes": -own, "is_open": True}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(NODE_FIELDS))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the hashes of each conversation's turns, so that equal beginnings get equal names."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            key, chain = b"", []
            for turn in turns:
                key = hashlib.blake2b(key + turn["hash"], digest_size=KEY).digest()
                chain.append(key)
            paths.append(b"".join(chain))
            sizes.append(np.array([t["size"] for t in turns], np.int64).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.binary())],
                                         ["conv_id", "path", "sizes"])


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, list[tuple]]]:
    """(task, conversations) with at most ``most`` turns together, or a single conversation."""
    for batch in batches:
        run, turns = [], 0
        for task, *conversation in zip(*(batch.column(c).to_pylist() for c in ("task", "conv_id", "path", "sizes"))):
            turns += len(conversation[1]) // KEY + 1
            if run and turns > most:
                yield task, run
                run, turns = [], len(conversation[1]) // KEY + 1
            run.append(conversation)
        if run:
            yield task, run


def _tries(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The beginnings of every run of ordered conversations, and one row with the first and last path of the task."""
    first = last = None
    for number, (task, run) in enumerate(_runs(batches, most)):
        trie, copies = ZFastTrie(), []
        for place, (conv_id, path, sizes) in enumerate(run):
            copies.append(conv_id)
            if place + 1 == len(run) or run[place + 1][1] != path:
                trie.insert(path, np.frombuffer(sizes, np.int64), copies)
                copies = []
        rows = list(twice_counted(last, *run[0][1:])) if first else []
        edges = [run[0][1], run[-1][1]]
        first, last = first or (task, run[0]), run[-1][1]
        on_edge = {beginning(p, d) for p in edges for d in range(len(p) // KEY + 1)}
        waiting = {}  # beginnings whose parent hasn't come yet
        for depth, path, least, members, children, leaves, all_bytes, own, ends in trie.beginnings():
            node, is_open = beginning(path, depth), beginning(path, depth) in on_edge
            for child in waiting.pop(node, ()):
                child["parent_conv_id"] = least
                rows.append(child)
            text = ",".join(map(str, ends))
            row = {"node": node, "depth": depth, "parent": beginning(path, depth - 1) if depth else None, "conv_id": least,
                   "n_convs": members, "n_children": children, "n_leaves": leaves, "member_bytes": all_bytes, "own_bytes": own,
                   "is_open": is_open, "ends": text if is_open else hashlib.sha256(text.encode()).hexdigest(), "run": (task << 32) + number}
            if depth:
                waiting.setdefault(row["parent"], []).append(row)
            else:
                rows.append(row)
            if len(rows) > 20_000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)
    if first:
        task, (_, path, sizes) = first
        yield _batch([{"run": task, "first": path, "sizes": sizes, "last": last}])


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _batch(list(twice_counted(row["before"], row["first"], row["sizes"])))


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, whose pieces follow each other in order."""
    node = digest = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = row["node"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ends"].encode())
        yield pa.RecordBatch.from_pylist([{"of": n, "ends_sha256": d} for n, d in done], pa.schema([("of", pa.binary()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pylist([{"of": node, "ends_sha256": digest.hexdigest()}])


def conversation_paths(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the chained hashes of each conversation's turns and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    light = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("hash"),
        F.octet_length(text).cast("long").alias("size")).alias("t"))
    if others is not None:
        light = light.unionByName(others.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return (light.where("conv_id is not null").groupBy("conv_id")
            .agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["hash"].alias("hash"), t["size"].alias("size"))).alias("turns"))
            .mapInArrow(_paths, PATH_SCHEMA))


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, run_turns: int = TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, and ``parent_conv_id`` that of the
    beginning one turn shorter.  ``n_leaves`` counts the beginnings in its subtree that nothing continues, and
    ``saved_tokens`` the bytes of text there that need not be stored or processed again.  ``ends_sha256`` is the hash
    of the ids, in order and separated by commas, of the conversations that end there.  ``others`` may name
    conversations (conv_id) that have no turns.
    """
    paths = stored(conversation_paths(turns, others), "conversation-paths")
    parts = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .withColumn("task", F.spark_partition_id()).mapInArrow(partial(_tries, most=run_turns), NODE_SCHEMA), "prefix-nodes")
    dropped(paths)
    # One row for each task of the step before, so this window is small.
    meeting = (parts.where("node is null").withColumn("before", F.lag("last").over(Window.orderBy("run")))
               .where("before is not null").select("before", "first", "sizes"))
    pieces = parts.where("node is not null and is_open").select("node", "depth", "parent", "conv_id", *ADDED)
    twice = meeting.mapInArrow(_corrections, NODE_SCHEMA).select(*pieces.columns)
    hashes = (parts.where("node is not null and is_open and ends != ''").select("node", "run", "ends")
              .repartition("node").sortWithinPartitions("node", "run").mapInArrow(_end_hashes, "of binary, ends_sha256 string"))
    merged = stored(pieces.unionByName(twice).groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ADDED))
                    .join(hashes, F.col("node") == F.col("of"), "left").drop("of").na.fill({"ends_sha256": hashlib.sha256().hexdigest()}), "shared-nodes")

    final = parts.where("node is not null and not is_open").select("depth", "parent", "conv_id", "parent_conv_id", *ADDED, F.col("ends").alias("ends_sha256"))
    above = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    return (final.unionByName(merged.drop("node"), allowMissingColumns=True).join(above, F.col("parent") == F.col("above"), "left")
            .select("conv_id", "depth", F.coalesce("above_conv_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    (F.col("member_bytes") - F.col("own_bytes")).alias("saved_tokens"), "ends_sha256"))
