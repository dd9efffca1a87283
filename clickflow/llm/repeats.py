"""Removal of long byte strings that occur more than once in a corpus.

Every byte that lies in a string of ``length`` bytes which also starts somewhere else, in
the same text or another, is removed.  Strings are compared by bucket refinement, as in the
construction of a suffix array, but spread over the cluster:

* Bucket identifiers.  The first identifier of a position is its next 8 bytes; the one for
  twice the length joins it with the identifier that the position 8 bytes later has, and so
  on.  Equal strings have equal identifiers in every task.
* Initial buckets.  Of every ``length`` bytes at least one position, the one with the least
  identifier, becomes an anchor, and equal strings have the same anchor.  Anchors are put
  in buckets by the identifier of their next q bytes.  Only buckets with several anchors matter.
* Refinement.  Anchors with the same surroundings form a class.  In a class of several,
  every string around them repeats, and one of them goes on for all.  A bucket with more
  classes than one is split by the identifiers at other offsets, first for groups of
  neighbouring strings, then for single strings.

Buckets and classes are only ever counted, so a passage that a third of all texts share is
as cheap as any other, and a copy costs no more than its first anchors.

Defined results: null and empty texts have no bytes and lose none.  Texts shorter than
``length`` are kept whole.  Rows repeated exactly repeat each other's strings.  Ids must
not be shared by different texts, but ``without_repeats`` takes any number of null ids.  Other columns are ignored.  Identifiers have 64 bits,
so two different strings are taken for equal with a probability near 1e-19.  A task needs
about 60 bytes of memory for each byte of its longest text.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.columns import row_keys
from clickflow.llm.storage import dropped, stored
from clickflow.llm.words import as_bytes, mix, slices

_NODES = "id {id}, at int, node int, first int, last int, key long, around long"


def _doubled(ids: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of twice the length, from those of a position and of the one ``step`` later."""
    joined = ids[:-step] * np.uint64(0xBF58476D1CE4E5B9)
    joined ^= joined >> np.uint64(32)
    joined += ids[step:]
    joined *= np.uint64(0x94D049BB133111EB)
    joined ^= joined >> np.uint64(29)
    return joined


class Buckets:
    """Identifiers of all strings of a buffer, for any length from ``shortest`` to ``longest``."""

    def __init__(self, data: bytes, shortest: int, longest: int):
        data += bytes(longest + 8)
        size, ids = 8, np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        self.by_size = {}
        while size <= longest:
            if 2 * size > shortest:
                self.by_size[size] = ids
            if 2 * size > longest:
                break
            ids, size = _doubled(ids, size), 2 * size

    def of(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Identifiers of the strings at ``at``, from two strings of a power of two that cover each."""
        found = np.empty(len(at), np.uint64)
        for size, ids in self.by_size.items():
            own = (lengths >= size) & (lengths < 2 * size)
            found[own] = ids[at[own]] ^ mix(ids[at[own] + lengths[own] - size])
        return mix(found + lengths.astype(np.uint64))


@dataclass(frozen=True)
class Scheme:
    """How strings of one length are grouped around anchors.

    A string is named by its offset: how far before the anchor it starts.  A node is a run
    of offsets; its core is what all its strings share, its surroundings what they cover.
    """
    length: int

    @property
    def q(self) -> int:
        return 1 << ((self.length // 4).bit_length() - 1)

    @property
    def reach(self) -> int:
        """The largest offset."""
        return self.length - self.q

    @property
    def width(self) -> int:
        """Offsets in a node of the middle level."""
        return math.isqrt(self.reach) + 1

    def offsets(self, level: int, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest offset of nodes at level 0 (all offsets), 1 (groups) or 2 (single strings)."""
        if level == 0:
            return np.zeros_like(node), np.full_like(node, self.reach)
        if level == 1:
            return node * self.width, np.minimum(node * self.width + self.width - 1, self.reach)
        return node, node


def anchors(buckets: Buckets, starts: np.ndarray, sizes: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, ...]:
    """Positions with the least identifier, leftmost first, of some string that lies in one text.

    Returns each anchor and the first and last start of the strings that it stands for.
    """
    ids = buckets.by_size[scheme.q]
    span, place_bits = scheme.reach + 1, np.uint64(28)
    ranked = (mix(ids) >> place_bits << place_bits) | np.arange(len(ids), dtype=np.uint64)
    padded = np.full((-(-len(ids) // span) + 1) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(ids)] = ranked
    blocks = padded.reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[:len(padded) - span + 1], forward[span - 1:])
    whole = np.maximum(sizes - scheme.length + 1, 0)
    valid = np.repeat(starts - np.cumsum(whole) + whole, whole) + np.arange(whole.sum())
    least = least[valid]
    if not len(least):
        return (np.empty(0, np.int64),) * 3
    begins = np.flatnonzero((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(valid, prepend=valid[:1] - 1) != 1))
    ends = np.append(begins[1:], len(least)) - 1
    return (least[begins] & np.uint64((1 << 28) - 1)).astype(np.int64), valid[begins], valid[ends]


def node_keys(buckets: Buckets, at: np.ndarray, left: np.ndarray, right: np.ndarray, node: np.ndarray, level: int,
              scheme: Scheme) -> tuple[np.ndarray, ...]:
    """Which nodes hold a string at all; for those, where their strings start first and last, seen from the anchor,
    and the identifiers of their cores and surroundings.

    ``left`` and ``right`` are the bytes before and from each anchor that its own strings cover.
    """
    low, high = scheme.offsets(level, node)
    exists = (left >= low) & (scheme.length - high <= right)
    at, left, right, node, low, high = (x[exists] for x in (at, left, right, node, low, high))
    core = buckets.of(at - low, scheme.length - high + low)
    before, after = np.minimum(left, high), np.minimum(right, scheme.length - low)
    around = mix(buckets.of(at - before, before + after) + before.astype(np.uint64))
    return exists, -before, after - scheme.length, mix(core + node.astype(np.uint64)), around


def _batch(id_values, *columns) -> pa.RecordBatch:
    names = ["id", "at", "node", "first", "last", "key", "around"]
    return pa.RecordBatch.from_arrays([id_values, *(pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32)) for c in columns)], names)


def _first_nodes(scheme: Scheme):
    def run(batches):
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for first, end in slices(texts):
                sizes = np.fromiter(map(len, texts[first:end]), np.int64, end - first)
                starts = np.cumsum(sizes) - sizes
                buckets = Buckets(b"".join(texts[first:end]), scheme.q, scheme.length + scheme.reach)
                at, low, high = anchors(buckets, starts, sizes, scheme)
                # An empty text begins where the next one does, and has no anchors.
                text = np.searchsorted(starts, at, "right") - 1
                left, right = at - low, high + scheme.length - at
                node = np.zeros(len(at), np.int64)
                _, low, high, key, around = node_keys(buckets, at, left, right, node, 0, scheme)
                at -= starts[text]
                yield _batch(batch.column(0).take(pa.array(first + text)), at, node, at + low, at + high, key, around)
    return run


def _surroundings(scheme: Scheme):
    """The bytes around each anchor of a text that is still in an unsettled bucket."""
    def run(batches):
        for batch in batches:
            ids, at_of, parts, lefts = [], [], [], []
            for i, (text, places) in enumerate(zip(as_bytes(batch.column(1)), batch.column(2).to_pylist())):
                for place in places:
                    ids.append(i), at_of.append(place["at"]), lefts.append(place["at"] - place["first"])
                    parts.append(text[place["first"]:place["last"] + scheme.length])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(at_of, pa.int32()),
                                              pa.array(lefts, pa.int32()), pa.array(parts, pa.binary())], ["id", "at", "before", "bytes"])
    return run


def _finer_nodes(scheme: Scheme, level: int):
    """Nodes of one level for rows (id, at, before, bytes, parent)."""
    count = scheme.reach // scheme.width + 1 if level == 1 else scheme.width

    def run(batches):
        for batch in batches:
            parts = batch.column(3).to_pylist()
            for first, end in slices(parts):
                sizes = np.fromiter(map(len, parts[first:end]), np.int64, end - first)
                starts = np.cumsum(sizes) - sizes
                before, parent = (batch.column(c).to_numpy()[first:end].astype(np.int64) for c in (2, 4))
                row, child = np.repeat(np.arange(end - first), count), np.tile(np.arange(count), end - first)
                node = child if level == 1 else parent[row] * count + child
                row, node = row[node <= scheme.reach], node[node <= scheme.reach]
                buckets = Buckets(b"".join(parts[first:end]), scheme.length - scheme.width, scheme.length + scheme.width)
                exists, low, high, key, around = node_keys(buckets, starts[row] + before[row], before[row], (sizes - before)[row], node, level, scheme)
                row = row[exists]
                at = batch.column(1).to_numpy()[first:end][row]
                yield _batch(batch.column(0).take(pa.array(first + row)), at, node[exists], at + low, at + high, key, around)
    return run


def _refined(nodes: DataFrame, name: str, tables: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The strings (id, first, last) of nodes whose surroundings occur again, and one node of each class in a bucket that has several.

    Tables written on the way are added to ``tables``.
    """
    nodes = stored(nodes, name)
    buckets = nodes.groupBy("key").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")).where("n > 1")
    # Most buckets have one node and end here.
    shared = stored(nodes.join(buckets.select("key", (F.col("low") < F.col("high")).alias("mixed")), "key"), f"{name}-shared")
    dropped(nodes)
    tables.append(shared)
    mixed = shared.where("mixed")
    classes = stored(mixed.groupBy("key", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "at", "node", "first", "last")).alias("one")), f"{name}-classes")
    tables.append(classes)
    again = mixed.join(classes.where("n > 1").select("key", "around"), ["key", "around"]).select("id", "first", "last")
    return shared.where("not mixed").select("id", "first", "last").union(again), classes.select("one.*")


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): for each text with repeated strings the first and last byte where such strings start.

    ``length`` is from 32 to 2000.
    """
    scheme = Scheme(length)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = _NODES.format(id=kind)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    tables: list[DataFrame] = []
    first, open_anchors = _refined(texts.mapInArrow(_first_nodes(scheme), schema), "anchors", tables)
    places = open_anchors.groupBy("id").agg(F.collect_set(F.struct("at", "first", "last")).alias("places"))
    around = stored(texts.join(places, "id").mapInArrow(_surroundings(scheme), f"id {kind}, at int, before int, bytes binary").distinct(), "surroundings")
    second, open_groups = _refined(around.withColumn("parent", F.lit(0)).mapInArrow(_finer_nodes(scheme, 1), schema), "string-groups", tables)
    tables.append(around)
    unsettled = around.join(open_groups.select("id", "at", F.col("node").alias("parent")), ["id", "at"])
    third, _ = _refined(unsettled.select("id", "at", "before", "bytes", "parent").mapInArrow(_finer_nodes(scheme, 2), schema), "strings", tables)

    found = first.union(second).union(third).select("id", F.struct("first", "last").alias("span"))
    spans = stored(found.groupBy("id").agg(F.collect_set("span").alias("spans")).withColumnRenamed("id", id_col), "repeated-spans")
    dropped(*tables)
    return spans


def cut(text: bytes, spans: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """The bytes left, the number removed, and the number of runs they were removed in."""
    kept, at, runs = [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if first > at or not runs:
            kept.append(text[at:first])
            runs += 1
        at = max(at, last + length)
    left = b"".join(kept) + text[at:]
    return left, len(text) - len(left), runs


def _cut_all(length: int):
    def run(batches):
        for batch in batches:
            rows = [(t, *cut(t, s, length)) for t, s in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[1] for r in rows], pa.binary()), pa.array([len(r[0]) for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.int64()),
                 pa.array([hashlib.sha256(r[1]).hexdigest() for r in rows], pa.string())],
                ["id", "kept_bytes", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, kept_bytes, n_bytes, n_removed, n_spans and kept_sha256.

    What is left is returned as bytes, because a repeated string can end within a character.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), row_keys(docs, id_col, text_col).alias("key"))
    texts = texts.join(repeated_spans(texts.select("key", "text"), length, "key", "text"), "key", "left").select("id", "text", "spans")
    return texts.mapInArrow(_cut_all(length), f"id {kind}, kept_bytes binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string") \
        .withColumnRenamed("id", id_col)
