"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Alternates two steps until nothing changes: every node's larger neighbours are linked
    to its smallest neighbour, then its smaller neighbours are.  The tables never outgrow
    the links, and the number of turns follows the logarithm of the longest path.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("low"), F.col("high")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        large = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = stored(small.select("high", F.col("least").alias("low"))
                       .union(small.where("low > least").select(F.col("low"), F.col("least"))).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = now
