"""Would it pay?  Past clicks replayed, to judge the retraining schedule and to choose the labelling threshold."""

from __future__ import annotations

from dataclasses import replace
from math import nextafter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.counts import count_features
from clickflow.operators.evaluation import kth_highest, roc_auc
from clickflow.operators.models import LinearClickModel, drop_null_rows, fit_logistic
from clickflow.operators.ranking import time_rank, time_split
from clickflow.plans.datasets import scaled_sizes
from clickflow.plans.growth import add_day, clicks_of, days_of
from clickflow.schemas import CLICK_LOG_COLUMNS, FEATURES, LABEL
from clickflow.session import scratch_path
from clickflow.sources.parquet import saved
from clickflow.sources.tables import read_table


def _fitted(rows: DataFrame, start: LinearClickModel | None = None) -> LinearClickModel | None:
    """A model of the rows, or None if they hold fewer than two classes."""
    return fit_logistic(rows, start=start) if rows.select(LABEL).distinct().count() > 1 else None


def compare_retraining(clicks: DataFrame, root: str) -> DataFrame:
    """For each later day of ``clicks``: the ROC-AUC of a model trained up to the day before, and of one trained once.

    The training set grows below ``root`` day by day, as it would have (see ``growth``), so no model sees a click, or
    a count, of its test day.  The first model is trained on the first half of the clicks; test days come after them.
    """
    spark = clicks.sparkSession
    ranked = saved(time_rank(clicks), "ranked")
    half = scaled_sizes(ranked.count())[0]
    days = days_of(ranked)
    for n, day in enumerate(days):
        add_day(clicks_of(ranked, day, first=n == 0), day, root, keep=("rank",))
    grown = spark.read.parquet(f"{root}/training") if days else None
    results = []
    if days:
        rows = drop_null_rows(grown, FEATURES, LABEL)
        first = rows.where(F.col("rank") <= half)
        initial = fresh = _fitted(first)
        trained_upto = grown.where(F.col("rank") <= half).agg(F.max("added_on")).first()[0]
        for day in (d for d in days if trained_upto and d > trained_upto):
            test, train = rows.where(F.col("added_on") == F.lit(day)), rows.where(F.col("added_on") < F.lit(day))
            size, installs = test.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first()
            if size:
                fresh = _fitted(train, start=fresh)
                aucs = [model and roc_auc(model.transform(test)).first()["auc"] for model in (fresh, initial)]
                results.append((day, train.count(), size, installs, *aucs))
    return spark.createDataFrame(results, "test_date date, train_rows bigint, test_rows bigint, installs bigint, fresh_auc double, initial_auc double")


def retraining_over_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily retraining against one model trained at the start, replayed over the click log."""
    return compare_retraining(read_table(spark, data_dir, "click_log").select(*CLICK_LOG_COLUMNS), scratch_path(spark, "backtest"))


def choose_threshold(model: LinearClickModel, scored: DataFrame) -> LinearClickModel:
    """``model`` with the threshold at which it labels as many of the scored clicks as there are installs among them.

    A click is labelled if its probability exceeds the threshold, so this is the number just below the last
    probability to be labelled.  Without installs the threshold stays as it is.
    """
    last = kth_highest(scored, scored.where(F.col(LABEL) == 1).count())
    return model if last is None else replace(model, threshold=nextafter(last, 0.0))


def threshold_over_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model fitted on the first half of the log, its threshold chosen on the clicks after, and both tried on later ones."""
    log = read_table(spark, data_dir, "click_log").select(*CLICK_LOG_COLUMNS)
    train, gap, test = scaled_sizes(log.count())
    ranked = saved(time_split(log, train, 0, gap + test), "ranked")
    rows = saved(drop_null_rows(count_features(ranked, over=log), FEATURES, LABEL).select("rank", *FEATURES, LABEL), "complete")
    model = _fitted(rows.where(F.col("rank") <= train))
    if model is None:
        raise ValueError("the first half of the log holds only one class")
    scored = saved(model.transform(rows.where(F.col("rank") > train)).select("rank", LABEL, "probability"), "scored")
    chosen_on, tried_on = scored.where(F.col("rank") <= train + gap), scored.where(F.col("rank") > train + gap)
    path = f"{scratch_path(spark, 'models')}/model"
    choose_threshold(model, chosen_on).save(spark, path)
    served = LinearClickModel.load(spark, path)

    installs = chosen_on.where(F.col(LABEL) == 1).count()
    known = lambda column: column if installs else F.lit(None)
    labelled = F.col("probability") > served.threshold
    return tried_on.agg(
        known(F.lit(nextafter(served.threshold, 1.0))).cast("double").alias("threshold"), F.lit(installs).cast("bigint").alias("gap_installs"),
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col(LABEL) == 1).alias("test_installs"),
        known(F.count_if(labelled)).cast("bigint").alias("labelled"), known(F.count_if(labelled & (F.col(LABEL) == 1))).cast("bigint").alias("hits"),
        F.count_if(F.col("probability") > 0.5).alias("labelled_at_half"))
