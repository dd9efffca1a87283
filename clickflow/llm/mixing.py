"""Mixing sources of documents to target weights.

Each source gets a share of all words by its weight, but at most ``cap`` times its own
words; what a full source can't take goes to the others by weight.  A source first gives
all its documents as often as they fit its target.  The rest is filled by a weighted
draw without replacement: every document gets the key ``-ln(u) / quality`` from a hash
``u`` of its id, and documents are taken by rising key until their words reach the rest.

No source is ever sorted whole.  Keys fall into ``BUCKETS`` ranges whose sums are small
tables; only the documents of the one range in which a source's budget ends are put in
order, and all others are compared with the last key taken.  All work is done by
built-in column functions.

Defined results: null and blank texts have size 0 and nothing is taken from them.  A null
source is a source of its own, the last in the order of sources.  Ties of the key are
broken by id; rows repeated exactly are taken together or not at all, so a source may miss
its target by half of such a group.  Other columns are kept, but
replaced where they have the name of a result column.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.columns import words
from clickflow.llm.storage import stored

BUCKETS = 4096
RESULT = ["size", "source_size", "target", "copies", "taken"]


def text_quality(text: Column) -> Column:
    """A weight in (0, 1] that falls with the share of markup symbols in a text."""
    return 1 / (1 + F.coalesce(10 * F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / F.greatest(F.length(text), F.lit(1)), F.lit(0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: int) -> DataFrame:
    """``sizes`` (source, source_size) with the target of each source."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place)).withColumn("most", F.lit(cap) * F.col("source_size"))
    # Sources fill up in the order of their limit by weight.
    fullness = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = fullness.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    leveled = weighted.withColumn("level", level).withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return leveled.select("source", "source_size", F.when(F.col("open"), shared * F.col("weight")).otherwise(F.col("most")).cast("double").alias("target"))


def mixture(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3, seed: int = 17, id_col: str = "doc_id",
            text_col: str = "text", source_col: str = "source", quality: Column | None = None) -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken (copies times size)."""
    quality = text_quality(F.col(text_col)) if quality is None else quality
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(float(2**53))
    inputs = {c: f"input_{i}" for i, c in enumerate(docs.columns)}  # so that no column clashes with those made here
    id_of, source_of = F.col(inputs[id_col]), F.col(inputs[source_col])
    measured = docs.select(*(F.col(c).alias(name) for c, name in inputs.items()), F.size(words(F.col(text_col))).cast("long").alias("size"),
                           (-F.log(u) / quality).alias("draw_key")).withColumn("draw_range", F.floor((1 - F.exp(-F.col("draw_key"))) * BUCKETS))
    sizes = stored(measured.select(id_of.alias("id"), source_of.alias("source"), "size",
                                   F.col("draw_key").alias("key"), F.col("draw_range").alias("bucket")), "mix-sizes")

    ranges = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    totals = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (stored(source_targets(totals, weights, cap), "mix-targets")
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    summed = ranges.withColumn("before", upto - F.col("size"))
    edge = (summed.join(targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
            .select("of", F.col("bucket").alias("edge"), "before", "rest"))
    inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("edge")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key", "id"))
    last = (inside.withColumn("upto", F.col("before") + running).where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("key", "id")).alias("last")))
    edges = edge.join(last, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "of", "edge", F.col("last.key").alias("last_key"), F.col("last.id").alias("last_id"))
    plan = stored(targets.join(edges, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select(F.col("source").alias("of"), "source_size", "target", "epochs", "edge", "last_key", "last_id"), "mix-plan")

    # The plan has a row for each source; every document finds out by itself whether it was drawn.
    drawn = (F.col("draw_range") < F.col("edge")) | ((F.col("draw_range") == F.col("edge")) & (
        (F.col("draw_key") < F.col("last_key")) | ((F.col("draw_key") == F.col("last_key")) & (id_of <= F.col("last_id")))))
    return (measured.join(plan, source_of.eqNullSafe(F.col("of")))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("int")).otherwise(F.lit(0)))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*(F.col(name).alias(c) for c, name in inputs.items() if c not in RESULT), *RESULT))
