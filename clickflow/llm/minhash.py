"""Near-duplicate documents by similarity sketches, banding and exact verification.

Each text becomes the set of its word shingles.  A sketch of ``SKETCH`` coordinates is
filled in turns: in the first half of the turns every shingle falls into one hashed
coordinate, and each of the later turns fills one given coordinate, so no coordinate
can stay empty.  A coordinate keeps the value of the earliest turn that reached it,
smallest first; equal coordinates are as likely as the sets are similar.

Bands of coordinates bring similar sets together.  Sets that share a band are verified
on their full shingles:

1. Texts with equal sets collapse into one class.
2. In every band bucket each class is compared with the smallest class of the bucket.
3. Buckets whose classes aren't all joined by then are settled exactly.  Two sets that are
   similar enough must share one of their few rarest shingles, so only classes that do, and
   aren't joined yet, are compared.  A large group of near copies thus costs a comparison
   per copy, not per pair.

With 128 coordinates in 32 bands of 4, a pair at similarity 0.8 shares no band with a
probability below 1e-7.

Defined results: a null text, an empty text or one without words has the empty set and
is linked with nothing.  A text with fewer words than a shingle has one shingle, the
whole sequence.  Equal texts share a component, whose name is its smallest id.  Repeated
rows of one id count as one document for linking.  Columns other than the id and the
text are ignored by ``near_duplicates``.  Ids may be whole numbers or strings; a text with a null id goes by a hash
of itself, also in ``component_id``.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.columns import row_keys
from clickflow.llm.graph import components
from clickflow.llm.storage import stored
from clickflow.llm.words import as_bytes, counter_keys, mix, pair, slices, word_ids

SKETCH, BAND_ROWS = 128, 4
_TURNS = counter_keys(2 * SKETCH, 3)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct identifiers of its shingles."""
    sets = []
    for start, end in slices(texts):
        ids, bounds = word_ids(texts[start:end])
        runs = ids
        for k in range(1, words):
            runs = pair(runs[:-1], ids[k:]) if len(runs) > 1 else runs[:0]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                sets.append(np.unique(runs[a:b - words + 1]))
            else:
                whole = ids[a:b]
                for _ in range(1, b - a):
                    whole = pair(whole[:1], whole[1:2]) if len(whole) == 2 else np.concatenate((pair(whole[:1], whole[1:2]), whole[2:]))
                sets.append(whole)
    return sets


def sketch(items: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """The similarity sketch of a non-empty set of identifiers."""
    filled = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    empty = np.ones(size, bool)
    for turn in range(2 * size):
        values = mix(items ^ _TURNS[turn])
        if turn < size:
            # The low bits choose the coordinate, the high bits are the value.
            order = np.sort((values & np.uint64(size - 1)) << np.uint64(56) | values >> np.uint64(8))
            bins = (order >> np.uint64(56)).astype(np.int64)
            first = np.flatnonzero(np.diff(bins, prepend=-1))
            bins, low = bins[first], order[first]
            new = empty[bins]
            filled[bins[new]] = mix(low[new] + np.uint64(turn))
            empty[bins] = False
        elif empty[turn - size]:
            filled[turn - size] = mix(values.min(keepdims=True) + np.uint64(turn))[0]
            empty[turn - size] = False
        if not empty.any():
            break
    return filled


def band_keys(items: np.ndarray) -> np.ndarray:
    """One identifier for each band of the set's sketch."""
    rows = sketch(items).reshape(-1, BAND_ROWS)
    keys = rows[:, 0] ^ counter_keys(len(rows), 4)
    for k in range(1, BAND_ROWS):
        keys = pair(keys, rows[:, k])
    return keys


def _signatures(words: int):
    def run(batches):
        for batch in batches:
            sizes, prints, bands = [], [], []
            for items in shingle_sets(as_bytes(batch.column("text")), words):
                sizes.append(len(items))
                prints.append(int(mix(items + np.uint64(len(items))).sum().view(np.int64)) if len(items) else None)
                bands.append(band_keys(items).view(np.int64) if len(items) else None)
            yield pa.RecordBatch.from_arrays([batch.column("given"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["given", "id", "n_shingles", "print", "bands"])
    return run


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [x.view(np.int64) for x in shingle_sets(as_bytes(batch.column(1)), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("right"))
    common = F.size(F.array_intersect("left", "right")).cast("long")
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("left") + F.size("right") - F.col("common")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_shingles, component_id and kept (true for the row that names its component).

    ``words`` is the shingle length; documents are linked when their intersection is at
    least ``percent`` hundredths of their union.
    """
    texts = docs.select(row_keys(docs, id_col, text_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind, given = texts.schema["id"].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    signed = stored(docs.select(F.col(id_col).alias("given"), row_keys(docs, id_col, text_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                    .mapInArrow(_signatures(words), f"given {given}, id {kind}, n_shingles long, print long, bands array<long>"), "sketches")

    # A class holds the documents with equal sets; its smallest id stands for it.
    classes = stored(signed.where("print is not null").groupBy("print", "n_shingles")
                     .agg(F.min("id").alias("class"), F.first("bands").alias("bands")), "classes")
    keys = classes.select("class", "n_shingles", F.explode("bands").alias("band"))
    shared = (keys.groupBy("band").agg(F.min(F.struct("class", "n_shingles")).alias("first"), F.max("class").alias("last"))
              .where("first.class < last")
              .select("band", F.col("first.class").alias("first"), F.col("first.n_shingles").alias("first_size")))
    members = stored(keys.join(shared, "band"), "buckets")

    close = F.least("n_shingles", "first_size") * 100 >= F.greatest("n_shingles", "first_size") * percent
    stars = (members.where("class > first").where(close)
             .select(F.col("first").alias("a"), F.col("class").alias("b")).distinct())
    wanted = members.select(F.col("class").alias("id")).distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"])
                  .mapInArrow(_full_sets(words), f"id {kind}, items array<long>"), "sets")
    links = stored(_confirmed(stars, sets, percent), "links")
    joined = components(links)

    # What shares a bucket with the rest of it but isn't joined to it yet is compared with every member.
    named = (members.join(joined.withColumnRenamed("id", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")).drop("first", "first_size"))
    main = (named.groupBy("band", "component").count()
            .groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("band", "main"))
    involved = named.join(main, "band").select(F.col("class").alias("id"), "component").distinct()
    shingles = sets.join(involved, "id").select("id", "component", F.size("items").alias("n"), F.explode("items").alias("item"))
    rarity = shingles.groupBy("item").agg(F.count("*").alias("sets"))
    by_rarity = Window.partitionBy("id").orderBy("sets", "item")
    rare = stored(shingles.join(rarity, "item").withColumn("place", F.row_number().over(by_rarity))
                  .where((F.col("sets") > 1) & (F.col("place") <= F.col("n") - F.ceil(percent * F.col("n") / 100) + 1)).drop("sets"), "rare-shingles")
    others = rare.select("item", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "place")))
    # Sets of n and m shingles that are similar enough have at least this many in common.
    common = F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))
    rest = (rare.join(others, "item").where(F.col("id") < F.col("other_id")).where(F.col("component") != F.col("other_component"))
            .where((F.col("place") <= F.col("n") - common + 1) & (F.col("other_place") <= F.col("other_n") - common + 1))
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
            .join(stars, ["a", "b"], "left_anti"))
    more = stored(_confirmed(rest, sets, percent), "links")
    if not more.isEmpty():
        joined = components(links.unionByName(more))

    by_class = classes.join(joined.withColumnRenamed("id", "class"), "class", "left").select(
        "print", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    return (signed.drop("bands").join(by_class, ["print", "n_shingles"], "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("given").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def first_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each group only the document with the smallest id stays."""
    key = row_keys(docs, id_col, text_col)
    named = docs.select(key.alias("row_key"), F.col(text_col).alias("text"))
    gone = near_duplicates(named, words, percent, "row_key", "text").where(~F.col("kept")).select(F.col("row_key").alias("key_of_copy")).distinct()
    return docs.join(gone, key == F.col("key_of_copy"), "left_anti")
