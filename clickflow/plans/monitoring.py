"""Monitoring reports over the pipeline's inputs.

* ``stream_delivery_report``: per micro-batch of the input topic, how many
  records arrived, how many were valid, rejected, redelivered or late.
* ``feature_drift``: population stability of the model features between
  the end of the click log and the holdout file, so serving inputs that moved away
  from training are flagged before scores are trusted.
* ``ip_fraud_screen``: addresses that click much but hardly install.
* ``conversion_by_app_hour``: install rate of the click log per app and UTC
  hour, the base rate the counts and models are judged against.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.calendar import hour_of_day
from clickflow.functions.messages import decode_clicks
from clickflow.operators.counts import count_features
from clickflow.schemas import FEATURES, STAGED_COLUMNS
from clickflow.sources.tables import read_table
from clickflow.sources.topic import RECORD_SCHEMA, RECORDS_PER_BATCH, SEGMENT, batch_numbers

LATE_AFTER_SECONDS = 3600
DRIFT_BINS = 10
DRIFT_FLOOR = 1e-4   # share given to an empty bin, so the log ratio stays finite


def delivery_report(records: DataFrame, records_per_batch: int = RECORDS_PER_BATCH,
                    late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per batch: records, valid, rejected, redelivered (valid, click seen at a lower offset) and late."""
    numbered = batch_numbers(records, records_per_batch).withColumnRenamed(SEGMENT, "batch_seq")
    decoded = decode_clicks(numbered, keep=["batch_seq", *RECORD_SCHEMA.names])
    valid = decoded.where(F.col("reason").isNull())
    first = valid.groupBy("click_id").agg(F.min("record_offset").alias("_first"))
    marked = decoded.join(first, "click_id", "left")
    is_valid = F.col("reason").isNull()
    redelivered = is_valid & (F.col("record_offset") > F.col("_first"))
    lag = F.unix_micros("record_time") - F.unix_micros("click_time")
    late = is_valid & (lag > F.lit(late_after_seconds * 1_000_000))
    return marked.groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(is_valid.cast("int")).cast("bigint").alias("valid"),
        F.sum((~is_valid).cast("int")).cast("bigint").alias("rejected"),
        F.sum(redelivered.cast("int")).cast("bigint").alias("redelivered"),
        F.sum(late.cast("int")).cast("bigint").alias("late"))


def stream_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "click_stream").select(*RECORD_SCHEMA.names)
    return delivery_report(records)


def population_stability(reference: DataFrame, current: DataFrame, features: list[str] = FEATURES,
                         bins: int = DRIFT_BINS, floor: float = DRIFT_FLOOR) -> DataFrame:
    """PSI per feature: sum over bins of (current - reference share) * ln(current / reference share).

    Bin edges lie between approximate deciles of the reference (one distributed pass,
    at most ``bins`` edges per feature); nulls form a bin of their own.
    """
    probs = [i / bins for i in range(1, bins)]
    ref = reference.select(*[F.col(f).cast("double").alias(f) for f in features])
    cur = current.select(*[F.col(f).cast("double").alias(f) for f in features])
    edges = ref.approxQuantile(list(features), probs, 1e-3)
    # Midway between neighbouring deciles, so that a value of many rows, such as a busy address's count, lies on no edge.
    values = [sorted(set(e)) for e in edges]
    splits = [[float("-inf")] + ([(a + b) / 2 for a, b in zip(v, v[1:])] or v) + [float("inf")] for v in values]
    splits = [s if len(s) >= 3 else [float("-inf"), (s[1] if len(s) > 1 else 0.0), float("inf")] for s in splits]
    outs = [f"_bin_{f}" for f in features]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=outs, handleInvalid="keep")

    def shares(df, label):
        binned = bucketizer.transform(df.na.fill(float("nan")))
        long = binned.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(o).alias("bin"))
                                                 for f, o in zip(features, outs)])))
        counts = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
        return counts.join(totals, "feature").select("feature", "bin", (F.col("n") / F.col("total")).alias(label))

    both = shares(ref, "p_ref").join(shares(cur, "p_cur"), ["feature", "bin"], "full")
    p_ref = F.greatest(F.coalesce(F.col("p_ref"), F.lit(0.0)), F.lit(floor))
    p_cur = F.greatest(F.coalesce(F.col("p_cur"), F.lit(0.0)), F.lit(floor))
    psi = both.groupBy("feature").agg(F.sum((p_cur - p_ref) * F.log(p_cur / p_ref)).alias("psi"),
                                      F.count(F.lit(1)).alias("bins"))
    return psi.select("feature", "psi", F.col("bins").cast("bigint").alias("bins"),
                      (F.col("psi") > F.lit(0.25)).alias("drifted"))


def latest_clicks(log: DataFrame, like: DataFrame) -> DataFrame:
    """The end of ``log``, as long a time as ``like`` covers."""
    span = F.max(F.unix_micros("click_time")) - F.min(F.unix_micros("click_time"))
    length, end = like.agg(span).first()[0], log.agg(F.max(F.unix_micros("click_time"))).first()[0]
    if length is None or end is None:
        return log.where(F.lit(False))
    return log.where(F.col("click_time") >= F.timestamp_micros(F.lit(end - length)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of each feature between the end of the click log and the holdout file.

    Counts grow with the time they cover, so both sides cover equally long times and are
    counted within them.  The weekday is left out: the two sides lie on different days.
    """
    serving = read_table(spark, data_dir, "holdout_clicks")
    recent = latest_clicks(read_table(spark, data_dir, "click_log").select(*STAGED_COLUMNS), serving)
    return population_stability(count_features(recent), count_features(serving), [f for f in FEATURES if f != "day_of_week"])


def conversion_by_app_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, installs and install rate per app and UTC hour of the click log."""
    log = read_table(spark, data_dir, "click_log")
    rows = log.select("app", hour_of_day("click_time").alias("hour"), "is_attributed")
    return rows.groupBy("app", "hour").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum(F.when(F.col("is_attributed") == 1, 1).otherwise(0)).cast("bigint").alias("installs"),
        F.try_divide(F.sum(F.when(F.col("is_attributed") == 1, 1.0).otherwise(0.0)),
                     F.count(F.col("is_attributed")).cast("double")).alias("install_rate"))


def installs_against_expectation(clicks: DataFrame) -> DataFrame:
    """Per IP: clicks, installs, and the installs its mix of apps brings over all clicks.

    Clicks without an ip, an app or a label count nowhere.  Everything follows from one
    row per (ip, app), so neither a busy address nor a popular app meets in one task.
    """
    cells = (clicks.where("ip is not null and app is not null and is_attributed is not null")
                   .groupBy("ip", "app").agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_attributed") == 1).alias("installs")))
    rates = cells.groupBy("app").agg((F.sum("installs") / F.sum("clicks")).alias("rate"))
    per_ip = cells.join(rates, "app").groupBy("ip").agg(
        F.sum("clicks").alias("clicks"), F.sum("installs").alias("installs"),
        F.sum(F.col("clicks") * F.col("rate")).alias("expected_installs"))
    return per_ip.withColumn("install_ratio", F.try_divide("installs", "expected_installs"))


def ip_fraud_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return installs_against_expectation(read_table(spark, data_dir, "click_log"))
