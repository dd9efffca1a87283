"""Benchmark passages in training documents.

Every run of ``length`` words of a benchmark item is looked up in every document; an item
with fewer words is looked up whole.  Runs are found by identifier in a hash table that
each executor holds, and a hit counts only if the words themselves agree.  All work is
done by built-in column functions.

The table of benchmark runs is broadcast if it takes at most ``BROADCAST_BYTES``.  For a larger
benchmark the identifiers of all runs in the documents are shuffled, without any text, and only
documents with a hit are read again to compare the words.

Defined results: null and blank texts have no words and no hits, and items without words
match nothing.  An item without an id marks words but isn't listed.  Rows repeated exactly
give equal results; ids shared by different texts are pooled, but texts with a null id are
judged one by one.  Other columns are ignored
by ``benchmark_hits`` and kept by ``without_benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.columns import bare_words, let, row_keys, window_ids
from clickflow.llm.storage import stored

BROADCAST_BYTES = 200_000_000


def benchmark_runs(benchmark: DataFrame, length: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(n, run, run_words, items): each distinct run of words with the items that hold it."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), bare_words(F.col(text_col)).alias("words"))
    size = F.least(F.size("words"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (items.where(F.size("words") > 0)
            .select("item", size.alias("n"), F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("run_words"))
            .groupBy("n", "run_words").agg(F.collect_set("item").alias("items")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_words, ``spans`` (first word and length of each passage found) and ``items``."""
    runs = stored(benchmark_runs(benchmark, length), "benchmark-runs")
    # At most ``length`` rows: the lengths of runs, and what a table of them takes.
    taken = runs.groupBy("n").agg(F.sum(F.octet_length(F.array_join("run_words", " ")) + F.size("run_words") * 8 + F.size("items") * 24 + 64).alias("bytes")).collect()
    small = sum(r.bytes for r in taken) <= BROADCAST_BYTES
    tokens = docs.select(F.col(id_col).alias("given"), row_keys(docs, id_col, text_col).alias("id"), bare_words(F.col(text_col)).alias("words"))
    found = None
    for n in sorted(r.n for r in taken):
        known = runs.where(F.col("n") == n).select(F.get(window_ids(F.col("run_words"), n), F.lit(0)).alias("known"), "run_words", "items")
        ids = F.posexplode(window_ids(F.col("words"), n)).alias("at", "run")
        if small:
            hits = tokens.select("id", "words", ids).join(F.broadcast(known), (F.col("run") == F.col("known")) & (
                F.slice("words", F.col("at") + 1, F.lit(n)) == F.col("run_words")))
        else:
            alike = tokens.select("id", ids).join(known, F.col("run") == F.col("known")).groupBy("id").agg(F.collect_set(F.struct("at", "run_words", "items")).alias("hits"))
            same = F.filter("hits", lambda h: F.slice("words", h["at"] + 1, F.lit(n)) == h["run_words"])
            hits = tokens.join(alike, "id").select("id", F.inline(same))
        hits = hits.select("id", "at", F.lit(n).alias("n"), "items")
        found = hits if found is None else found.unionByName(hits)
    sizes = tokens.select("given", "id", F.size("words").cast("long").alias("n_words"))
    if found is None:
        spans = sizes.withColumns({"spans": F.expr("cast(array() as array<struct<at:int,n:int>>)"), "items": F.expr("cast(array() as array<string>)")})
    else:
        by_doc = found.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("at", "n"))).alias("spans"),
                                         F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        spans = sizes.join(by_doc, "id", "left").withColumns(
            {"spans": F.coalesce("spans", F.array()), "items": F.coalesce("items", F.array())})
    return spans.drop("id").withColumnRenamed("given", id_col)


def words_covered(spans):
    """Number of words that lie in at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["end"], s["at"] + s["n"]).alias("end"),
        (a["total"] + F.greatest(s["at"] + s["n"] - F.greatest(a["end"], s["at"]), F.lit(0))).alias("total")), lambda a: a["total"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    key = row_keys(docs, id_col, text_col)
    hit = (benchmark_hits(docs.select(key.alias("row_key"), F.col(text_col).alias("text")), benchmark, length, "row_key", "text")
           .where(F.size("spans") > 0).select(F.col("row_key").alias("key_of_hit")).distinct())
    return docs.join(hit, key == F.col("key_of_hit"), "left_anti")
