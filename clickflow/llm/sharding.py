"""Documents in shards of nearly equal size, by sampled splitters.

Documents are ordered by a hash of their text, so copies of a text lie side by side.  A
sample of these keys, drawn in proportion to size, gives the boundaries of ``ranges`` ranges
that hold about equally many bytes.  A key that holds several ranges by itself (a text with
very many copies) has as many boundaries, and its documents are dealt to those ranges by a
hash of their id.  So no range is much larger than the others, whatever the data.

The exact sizes of the ranges, a table of at most ``ranges + 1`` rows, tell where in the whole
order each range begins.  A running sum within a range then gives every document its exact place,
and the shard follows from the place: a shard differs from its share by no more than the
largest document.  Copies of a text stay in one shard unless together they exceed that size.

Defined results: a null text counts as empty and has only the size ``overhead``.  Rows repeated
exactly each get a place; which of them gets which is open.  Columns of the input are kept, but
replaced where they have the name of a result column.  An empty table gives an empty result.
All work is done by built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.columns import let
from clickflow.llm.storage import dropped, stored

SAMPLED = 16  # keys drawn for each range
RESULT = ["size", "text_crc32", "shard", "slot"]


def splitters(measured: DataFrame, ranges: int) -> tuple[list[int], list[int]]:
    """Boundary keys in order, and how many boundaries lie before each of them (and after the last).

    At most ``ranges`` keys come to the driver; about ``SAMPLED * ranges`` are put in order.
    """
    total = measured.agg(F.sum("size")).first()[0] or 1
    luck = F.shiftrightunsigned(F.xxhash64("key", "spread"), 11) / F.lit(float(2**53))
    drawn = (measured.select("key", F.floor(F.col("size") * (SAMPLED * ranges / total) + luck).alias("times")).where("times > 0")
             .groupBy("key").agg(F.sum("times").alias("times")))
    upto = F.sum("times").over(Window.orderBy("key"))
    edges = (drawn.select("key", F.floor((upto - F.col("times")) / SAMPLED).alias("before"), F.floor(upto / SAMPLED).alias("upto"))
             .where("upto > before").orderBy("key").collect())
    return [r.key for r in edges], [r.before for r in edges] + [edges[-1].upto if edges else 0]


def range_of(key: Column, spread: Column, keys: list[int], before: list[int]) -> Column:
    """Number of the range that a key falls into, by binary search among the boundaries."""
    if not keys:
        return F.lit(0)
    listed = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(2**i) for i in reversed(range(math.ceil(math.log2(len(keys) + 1))))))
    lower = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed(keys), at + step - 1) < key, at + step).otherwise(at))
    inside = lambda at: F.when(F.get(listed(keys), at) == key, F.pmod(spread, F.get(listed(before), at + 1) - F.get(listed(before), at)))
    return let(lower, lambda at: F.get(listed(before), at) + F.coalesce(inside(at), F.lit(0)))


def sharded(docs: DataFrame, shards: int = 40, overhead: int = 16, ranges: int = 4096, id_col: str = "doc_id",
            text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with size, text_crc32, shard (from 0) and slot (place in the shard, from 0)."""
    keep = [c for c in (docs.columns if keep is None else keep) if c not in RESULT]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    measured = stored(docs.select(
        (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), id_col).alias("spread"),
        *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep))), "shard-sizes")
    ranged = measured.withColumn("range", range_of(F.col("key"), F.col("spread"), *splitters(measured, ranges)))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.max("size").alias("largest"))
    starts = sums.select(F.col("range").alias("of"), F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total"), F.max("largest").over(Window.partitionBy()).alias("largest"))
    order = Window.partitionBy("range").orderBy("key", "spread")
    copies = Window.partitionBy("range", "key")
    placed = (ranged.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumns({"last": F.max("end").over(copies), "together": F.sum("size").over(copies)})
              .join(F.broadcast(starts), F.col("range") == F.col("of")))
    # A document belongs where its middle lies; a small group of copies, where the middle of the group does.
    whole = F.col("together") <= F.col("largest")
    middle = F.col("start") + F.when(whole, F.col("last") - F.col("together") / 2).otherwise(F.col("end") - F.col("size") / 2)
    shard = F.least(F.floor(middle / F.col("total") * shards), F.lit(shards - 1)).cast("int")
    placed = placed.withColumn("shard", shard).withColumn("at", F.row_number().over(
        Window.partitionBy("range", "shard").orderBy("end")))
    placed = stored(placed.select("range", "shard", "at", "size", "crc", *(f"kept_{i}" for i in range(len(keep)))), "shard-places")
    dropped(measured)

    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.groupBy("range", "shard").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.col("range").alias("of"), F.col("shard").alias("into"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    return (placed.join(F.broadcast(firsts), (F.col("range") == F.col("of")) & (F.col("shard") == F.col("into")))
            .select(*(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("first") + F.col("at") - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 40, **options) -> None:
    """Write ``docs`` as Parquet, a folder for each shard, in the order of their slots."""
    (sharded(docs, shards, **options).repartitionByRange(shards, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
