"""Classifier quality: exact and binned ROC-AUC and a reproducible bootstrap.

Exact AUC, for each group: with ``p`` and ``n`` the positive and negative
weight at one distinct score and ``below`` the negative weight at lower
scores, ``AUC = sum(p * (2 * below + n)) / (2 * P * N)`` (tied scores get half
credit).  Rows are first aggregated to distinct scores.  Running sums are taken
within narrow ranges of scores, which spread over tasks, and then over one row
per range, so a large evaluation set never meets in one task.

Bootstrap weights are a deterministic function of (seed, replicate, row id):
the first 32 bits of an MD5 digest, turned into a Poisson(1) count.  No
resampled copy is materialized and the draws do not depend on partitioning.
The replicates' AUCs need only one sort of the rows: a task draws the weights of a
stretch of scores for all replicates at once, and a few sums per stretch are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.parquet import saved

# Poisson(1) cumulative probabilities for k = 0..8, times 2**32 and rounded:
# a draw u gets weight k when exactly k of these are <= u.
POISSON_THRESHOLDS = [1580030168, 3160060337, 3950075421, 4213413783, 4279248373,
                      4292415291, 4294609777, 4294923276, 4294962463]

REPLICATES = 100
SEED = 29
ROWS_PER_STRETCH = 20_000


def _levels(rows: DataFrame, score: str, label: str, weight: Column, by) -> DataFrame:
    pos = F.when(F.col(label) == F.lit(1), weight).otherwise(F.lit(0))
    neg = F.when(F.col(label) == F.lit(0), weight).otherwise(F.lit(0))
    return rows.groupBy(*by, score).agg(F.sum(pos).cast("double").alias("_p"),
                                        F.sum(neg).cast("double").alias("_n"))


def score_range(score: Column) -> Column:
    """A whole number that never decreases as the score grows; 512 ranges for each doubling of its size."""
    size = F.floor(F.lit(512) * F.least(F.log2(F.abs(score)), F.lit(1100.0))) + F.lit(1_000_000)
    return F.when(score == 0, F.lit(0)).when(score > 0, size).otherwise(-size).cast("bigint")


def _auc_from_levels(levels: DataFrame, score: str, by, output: str) -> DataFrame:
    # Running sums stay within a range of scores; what lies in lower ranges is added per range.
    ranged = levels.withColumn("_range", score_range(F.col(score)))
    lower = Window.partitionBy(*by, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.withColumn("_below", F.coalesce(F.sum("_n").over(lower), F.lit(0.0)))
                    .groupBy(*by, "_range")
                    .agg(F.sum(F.col("_p") * (F.lit(2.0) * F.col("_below") + F.col("_n"))).alias("_num"),
                         F.sum("_p").alias("_P"), F.sum("_n").alias("_N")))
    return _auc_from_ranges(ranges, ("_range",), by, output)


def _auc_from_ranges(ranges: DataFrame, order: tuple[str, ...], by, output: str) -> DataFrame:
    lower_ranges = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    agg = (ranges.withColumn("_under", F.coalesce(F.sum("_N").over(lower_ranges), F.lit(0.0)))
                 .groupBy(*by)
                 .agg(F.sum(F.col("_num") + F.lit(2.0) * F.col("_P") * F.col("_under")).alias("_num"),
                      F.sum("_P").alias("_P"), F.sum("_N").alias("_N")))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                 F.col("_num") / (F.lit(2.0) * F.col("_P") * F.col("_N")))
    return agg.select(*by, auc.alias(output))


def _usable(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.where(F.col(score).isNotNull() & F.col(label).isNotNull() & ~F.isnan(F.col(score)))


def roc_auc(scored: DataFrame, score: str = "probability", label: str = "is_attributed",
            weight: str | None = None, by: tuple[str, ...] | list[str] = (), output: str = "auc") -> DataFrame:
    """Exact weighted ROC-AUC per ``by`` group (one row overall when ``by`` is empty).

    Rows with a null score or label are left out; the AUC is null when a
    class has no weight.
    """
    by = tuple(by)
    w = F.col(weight) if weight else F.lit(1)
    levels = _levels(_usable(scored, score, label), score, label, w, by)
    return _auc_from_levels(levels, score, by, output)


def binned_roc_auc(scored: DataFrame, score: str = "probability", label: str = "is_attributed",
                   bins: int = 1000, relative_error: float = 1e-4, output: str = "auc_approx") -> DataFrame:
    """ROC-AUC after grouping scores into at most ``bins`` equal-count bins.

    Bin edges are approximate quantiles (one distributed pass); scores in one
    bin count as tied.  With equal-count bins the result is within about
    ``1 / (2 * bins)`` of the exact AUC; exact ties are unaffected.
    """
    rows = _usable(scored, score, label).withColumn("_s", F.col(score).cast("double"))
    probs = [i / bins for i in range(1, bins)]
    edges = sorted(set(rows.approxQuantile("_s", probs, relative_error)))
    splits = [float("-inf")] + edges + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")] if not edges else splits
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin", handleInvalid="keep").transform(rows)
    levels = _levels(binned, "_bin", label, F.lit(1), ())
    return _auc_from_levels(levels, "_bin", (), output)


def bootstrap_draw(row_id, replicate, seed: int = SEED) -> Column:
    """Unsigned 32-bit draw: the first 8 hex digits of md5('seed:replicate:row_id')."""
    text = F.concat_ws(":", F.lit(seed).cast("string"), F.col(replicate).cast("string"), F.col(row_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def poisson_weight(draw: Column) -> Column:
    """Poisson(1) count of a 32-bit draw."""
    total = F.lit(0)
    for t in POISSON_THRESHOLDS:
        total = total + (draw >= F.lit(t)).cast("int")
    return total


def bootstrap_weights(df: DataFrame, row_id: str = "rank", replicates: int = REPLICATES, seed: int = SEED,
                      keep: list[str] | None = None, replicate: str = "replicate") -> DataFrame:
    """One row per (row, replicate) with a positive Poisson(1) weight."""
    keep = [row_id] if keep is None else keep
    exploded = df.select(*keep, F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias(replicate))
    # Generated as a row, a draw is made once, not again for each of the comparisons that turn it into a weight.
    drawn = exploded.select("*", F.explode(F.array(bootstrap_draw(row_id, replicate, seed))).alias("_draw"))
    return drawn.withColumn("weight", poisson_weight(F.col("_draw"))).where(F.col("weight") > 0).drop("_draw")


def _drawn_weights(row_ids: list[str], replicates: int, seed: int) -> np.ndarray:
    """The weights of ``bootstrap_weights``, a row for each row id and a column for each replicate."""
    ends = [b"" if i is None else f":{i}".encode() for i in row_ids]
    starts = [f"{seed}:{b}".encode() for b in range(replicates)]
    draws = np.frombuffer(b"".join([md5(start + end).digest() for end in ends for start in starts]), ">u4")[::4]
    return np.searchsorted(POISSON_THRESHOLDS, draws.astype(np.int64), side="right").reshape(len(ends), replicates)


def _stretch_sums(batches: Iterator[pa.RecordBatch], replicates: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Sums of a task's rows, which come in order of their scores.

    The first and the last score may go on in other tasks, so their weights are given apart from those in between.
    """
    levels, positive, negative = [], [], []  # one entry per distinct score
    for batch in batches:
        score, label, row_id = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        for part in range(0, len(score), 1000):
            here = slice(part, part + 1000)
            weights = _drawn_weights(row_id[here], replicates, seed)
            found, first = np.unique(score[here], return_index=True)
            levels.append(found)
            positive.append(np.add.reduceat(weights * (label[here] == 1)[:, None], first))
            negative.append(np.add.reduceat(weights * (label[here] == 0)[:, None], first))
    if not levels:
        return
    scores, first = np.unique(np.concatenate(levels), return_index=True)
    p, n = (np.add.reduceat(np.concatenate(w), first).astype(float) for w in (positive, negative))
    below = np.cumsum(n[1:-1], axis=0) - n[1:-1]
    inner = (scores[0], 1, (p[1:-1] * (2 * below + n[1:-1])).sum(axis=0), p[1:-1].sum(axis=0), n[1:-1].sum(axis=0))
    ends = [(scores[i], 0, np.zeros(replicates), p[i], n[i]) for i in sorted({0, len(scores) - 1})]
    for at, inside, *sums in [*ends, inner]:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicates, dtype=np.int32)), pa.array(np.full(replicates, at)),
                                          pa.array(np.full(replicates, inside, dtype=np.int32)), *map(pa.array, sums)],
                                         ["replicate", "_at", "_inside", "_num", "_P", "_N"])


def _replicate_aucs(rows: DataFrame, row_id: str, score: str, label: str, replicates: int, seed: int) -> DataFrame:
    """The weighted AUC of each replicate, from one sort of the rows by score."""
    rows = saved(rows.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"),
                             F.col(row_id).cast("string").alias("row_id")), "scored")
    tasks = max(1, -(-rows.count() // ROWS_PER_STRETCH))
    sums = (rows.repartitionByRange(tasks, "score", "row_id").sortWithinPartitions("score")
                .mapInArrow(partial(_stretch_sums, replicates=replicates, seed=seed),
                            "replicate int, _at double, _inside int, _num double, _P double, _N double"))
    # Rows of one score pair up with each other wherever they were; those inside a stretch already did.
    ranges = sums.groupBy("replicate", "_at", "_inside").agg(F.sum("_num").alias("_num"), F.sum("_P").alias("_P"), F.sum("_N").alias("_N"))
    paired = ranges.withColumn("_num", F.when(F.col("_inside") == 0, F.col("_P") * F.col("_N")).otherwise(F.col("_num")))
    return _auc_from_ranges(paired, ("_at", "_inside"), ("replicate",), "auc")


def bootstrap_auc(scored: DataFrame, row_id: str = "rank", score: str = "probability",
                  label: str = "is_attributed", by: tuple[str, ...] | list[str] = (),
                  replicates: int = REPLICATES, seed: int = SEED, groups: DataFrame | None = None,
                  method: str = "poisson") -> DataFrame:
    """Weighted exact AUC of every bootstrap replicate (per ``by`` group).

    Every replicate 0..replicates-1 appears, with a null AUC when a class has
    no weight.  ``groups`` lists the ``by`` values that must appear.
    ``method="poisson"`` weighs each row by a Poisson(1) draw (no join);
    ``"exact"`` resamples exactly n rows per replicate, drawn over all scored
    rows (``row_id`` consecutive), as a plain resample with replacement does.
    """
    by = tuple(by)
    rows = _usable(scored, score, label)
    if method == "exact":
        draws = exact_bootstrap_weights(scored.select(row_id).distinct(), row_id, replicates, seed)
        weighted = rows.select(*by, row_id, score, label).join(draws, row_id)
    elif method == "poisson":
        weighted = bootstrap_weights(rows, row_id, replicates, seed, keep=[*by, row_id, score, label]) if by else None
    else:
        raise ValueError(f"unknown bootstrap method {method!r}")
    if weighted is None:
        aucs = _replicate_aucs(rows, row_id, score, label, replicates, seed)
    else:
        aucs = roc_auc(weighted, score, label, weight="weight", by=(*by, "replicate"))
    spark = scored.sparkSession
    frame = spark.range(replicates).select(F.col("id").cast("int").alias("replicate"))
    if by:
        if groups is None:
            groups = scored.select(*by).distinct()
        frame = _replicate_frame(groups.select(*by), replicates)
    return frame.join(aucs, [*by, "replicate"], "left").select(*by, "replicate", "auc")


def _replicate_frame(groups: DataFrame, replicates: int) -> DataFrame:
    return groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))


def auc_summary(aucs: DataFrame, by: tuple[str, ...] | list[str] = (), value: str = "auc") -> DataFrame:
    """Mean, sample standard deviation and count of the non-null replicate AUCs."""
    by = tuple(by)
    return aucs.groupBy(*by).agg(F.avg(value).alias("auc_mean"), F.stddev_samp(value).alias("auc_sd"),
                                 F.count(F.col(value)).alias("n_replicates"))


def exact_bootstrap_weights(df: DataFrame, row_id: str = "rank", replicates: int = REPLICATES,
                            seed: int = SEED, replicate: str = "replicate") -> DataFrame:
    """Resamples of exactly n rows drawn with replacement, as weights per (row, replicate).

    ``row_id`` must number the rows consecutively (as ranks of a split do).
    Draw j of replicate b picks position ``xxhash64(seed, b, j) mod n``; the
    n x replicates draws are generated and counted in parallel, so no
    resampled copy is materialized and each replicate's weights sum to n.
    """
    spark = df.sparkSession
    first, n = df.agg(F.min(row_id), F.count(F.lit(1))).first()
    if not n:
        return spark.createDataFrame([], f"{row_id} bigint, {replicate} int, weight int")
    draws = spark.range(n * replicates).select(
        (F.col("id") / F.lit(n)).cast("int").alias(replicate), (F.col("id") % F.lit(n)).alias("_j"))
    picks = draws.select(replicate, (F.pmod(F.xxhash64(F.lit(seed), F.col(replicate), F.col("_j")), F.lit(n))
                                     + F.lit(first)).alias(row_id))
    counted = picks.groupBy(row_id, replicate).agg(F.count(F.lit(1)).cast("int").alias("weight"))
    return counted.join(df.select(row_id), row_id, "left_semi").select(
        F.col(row_id).cast("bigint").alias(row_id), replicate, "weight")


def kth_highest(scored: DataFrame, k: int, score: str = "probability") -> float | None:
    """The score at place ``k`` in descending order; only the scores of one narrow range are put in order."""
    ranged = scored.where(F.col(score).isNotNull()).groupBy(score).agg(F.count(F.lit(1)).alias("n")).withColumn("range", score_range(F.col(score)))
    upto = F.sum("n").over(Window.orderBy(F.desc("range")))
    inside = ranged.groupBy("range").agg(F.sum("n").alias("n")).withColumn("upto", upto).where(F.col("upto") >= k).orderBy("upto").first()
    if k < 1 or inside is None:
        return None
    place = F.sum("n").over(Window.orderBy(F.desc(score))) + (inside.upto - inside.n)
    return ranged.where(F.col("range") == inside.range).withColumn("place", place).where(F.col("place") >= k).agg(F.max(score)).first()[0]


def scorecard(scored: DataFrame, score: str = "score", label: str = "is_attributed",
              by: tuple[str, ...] = ("run_id",), top_share: int = 10) -> DataFrame:
    """Per group of ``by``: size, installs, AUC, calibration and installs among the highest scores.

    ``score`` is a margin (log-odds).  The top are the rows that score at least as high as
    the row at place ``ceil(rows / top_share)``, so ties at the edge all belong.
    """
    by, s, y = tuple(by), F.col(score), F.col(label)
    whole = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(y == 1).alias("installs"),
        F.avg(1 / (1 + F.exp(-s))).alias("mean_probability"),
        F.avg(F.greatest(s, F.lit(0.0)) + F.log1p(F.exp(-F.abs(s))) - s * y).alias("log_loss"))
    levels = (scored.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(y == 1).alias("_installs"))
                    .withColumn("_range", score_range(s)))
    higher = Window.partitionBy(*by).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (levels.groupBy(*by, "_range").agg(F.sum("_rows").alias("_in_range"))
                    .withColumn("_over", F.coalesce(F.sum("_in_range").over(higher), F.lit(0))))
    above = Window.partitionBy(*by, "_range").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    top = (levels.withColumn("_above", F.coalesce(F.sum("_rows").over(above), F.lit(0)))
                 .join(ranges, [*by, "_range"]).join(whole.select(*by, "test_rows"), list(by))
                 .where(F.col("_over") + F.col("_above") < F.ceil(F.col("test_rows") / top_share))
                 .groupBy(*by).agg(F.sum("_rows").alias("top_rows"), F.sum("_installs").alias("top_installs")))
    return whole.join(roc_auc(scored, score, label, by=by), list(by)).join(top, list(by)).select(
        *by, "test_rows", "installs", "auc", "mean_probability", "log_loss", "top_rows", "top_installs")


def auc_interval(scored: DataFrame, row_id: str = "rank", score: str = "probability", label: str = "is_attributed",
                 bags: int = 20, bag_power: float = 0.7, replicates: int = REPLICATES, level: float = 0.95, seed: int = SEED) -> DataFrame:
    """ROC-AUC with its standard error and confidence interval, by a bag of little bootstraps.

    A full bootstrap weighs every row anew in every replicate.  Here, ``bags`` disjoint random samples of about
    ``n ** bag_power`` rows each stand for the whole: a replicate weighs a bag's rows so that they add up to n.  What
    the bags say about the spread of the AUC is averaged.  Above some thousand rows this costs far fewer draws; the
    AUC itself is exact and over all rows.  One row; the interval is null if no bag holds both classes.
    """
    rows = _usable(scored, score, label).select(row_id, score, label)
    n = rows.count()
    parts = max(n ** (1 - bag_power), bags)  # a bag is one of so many equal parts; the others are left out
    uniform = lambda *of: (F.shiftrightunsigned(F.xxhash64(*of), 11) + 0.5) / F.lit(float(2**53))
    bag = F.floor(uniform(F.lit(seed), F.col(row_id)) * parts).cast("int")
    drawn = (rows.withColumn("bag", bag).where(F.col("bag") < bags)
             .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))))
    # On average a row is drawn ``parts`` times; so large a number of draws is nearly normal.
    spread = F.sqrt(-2 * F.log(uniform(F.lit(seed + 1), "replicate", row_id))) * F.cos(2 * F.pi() * uniform(F.lit(seed + 2), "replicate", row_id))
    weighted = drawn.withColumn("weight", F.greatest(parts + parts**0.5 * spread, F.lit(0.0)))
    aucs = roc_auc(weighted, score, label, weight="weight", by=("bag", "replicate"))
    tails = [(1 - level) / 2, (1 + level) / 2]
    of_bag = aucs.groupBy("bag").agg(F.stddev_samp("auc").alias("error"), F.avg("auc").alias("middle"), F.percentile("auc", F.array(*map(F.lit, tails))).alias("q"))
    spreads = of_bag.agg(F.avg("error").alias("std_error"), *(F.avg(F.col("q")[i] - F.col("middle")).alias(name) for i, name in enumerate(("below", "above"))))
    auc = F.lit(roc_auc(rows, score, label).first()["auc"]).cast("double")
    return spreads.select(auc.alias("auc"), "std_error", (auc + F.col("below")).alias("lower"), (auc + F.col("above")).alias("upper"))
