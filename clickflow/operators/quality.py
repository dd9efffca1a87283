"""Checks on the raw click log before it is featurized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.ranking import copies_counted, many_partitions


def contradicting_attribution(is_attributed: str = "is_attributed", attributed_time: str = "attributed_time",
                              click_time: str = "click_time"):
    """A positive without an install time, a negative with one, or an install before its click."""
    label, at, ct = F.col(is_attributed), F.col(attributed_time), F.col(click_time)
    bad = ((label == 1) & at.isNull()) | ((label == 0) & at.isNotNull()) | (at < ct)
    return F.coalesce(bad, F.lit(False))


def log_quality_report(clicks: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, repeated rows and contradicting attributions.

    Rows are first grouped by all columns (nulls equal), which gives
    the repeat count, and every other figure is summed over those groups with
    the group size as weight.  A large log is dealt to more partitions, so that a
    task's share of it stays the same.
    """
    cols = clicks.columns
    partitions = many_partitions(clicks.sparkSession, clicks.count())
    groups = copies_counted(clicks, partitions, "_copies")
    if partitions:
        groups = groups.repartition(partitions, *cols).groupBy(*cols).agg(F.sum("_copies").alias("_copies"))
    copies = F.col("_copies")
    totals = groups.agg(
        F.sum(copies).cast("bigint").alias("rows"),
        F.sum(copies - 1).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(contradicting_attribution(), copies).otherwise(0)).cast("bigint").alias("bad_attribution"),
        *[F.sum(F.when(F.col(c).isNull(), copies).otherwise(0)).cast("bigint").alias(c) for c in cols])
    long = totals.unpivot(["rows", "repeated_rows", "bad_attribution"], cols, "column", "nulls")
    return long.select("column", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                       F.coalesce("nulls", F.lit(0).cast("bigint")).alias("nulls"),
                       F.coalesce("repeated_rows", F.lit(0).cast("bigint")).alias("repeated_rows"),
                       F.coalesce("bad_attribution", F.lit(0).cast("bigint")).alias("bad_attribution"))
