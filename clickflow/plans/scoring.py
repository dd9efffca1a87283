"""Scoring and evaluating models on the initial test split and the holdout file.

The test split is always the initial split's test range, ranked in the time
order of the raw log; its rank identifies a row in the bootstrap.  The
"latest published model" is the coefficient set of the FINISHED run with the
latest start among runs that published coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.counts import count_features
from clickflow.operators.evaluation import (auc_interval, auc_summary, binned_roc_auc, bootstrap_auc, bootstrap_weights,
                                            roc_auc, scorecard)
from clickflow.operators.models import (LinearClickModel, coefficient_sets, drop_null_rows, fit_logistic,
                                        fit_random_forest, latest_published_model, predicted_label)
from clickflow.operators.paired import paired_tests, placements
from clickflow.operators.ranking import time_split
from clickflow.plans import datasets
from clickflow.schemas import CLICK_LOG_COLUMNS, FEATURES, INTERCEPT, LABEL
from clickflow.session import scratch_path
from clickflow.sources.parquet import saved
from clickflow.sources.tables import read_table


def published_model(spark: SparkSession, data_dir: str) -> LinearClickModel:
    return latest_published_model(read_table(spark, data_dir, "model_runs"),
                                  read_table(spark, data_dir, "model_coefficients"))


def initial_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked, featurized train and test rows of the initial split."""
    log = read_table(spark, data_dir, "click_log").select(*CLICK_LOG_COLUMNS)
    return datasets.featurized_split(log)


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_split(spark, data_dir).where(F.col("split") == F.lit("test"))


def scored_test(spark: SparkSession, data_dir: str, model: LinearClickModel | None = None) -> DataFrame:
    model = model or published_model(spark, data_dir)
    return model.transform(test_rows(spark, data_dir)).select("rank", LABEL, "probability")


def test_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_test(spark, data_dir)


def test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_test(spark, data_dir)
    return scored.select("rank", "probability", predicted_label(F.col("probability")).alias("prediction"))


def test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(scored_test(spark, data_dir))


def test_binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return binned_roc_auc(scored_test(spark, data_dir))


def test_bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_weights(test_rows(spark, data_dir).select("rank")).select("rank", "replicate", "weight")


def test_bootstrap_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_auc(scored_test(spark, data_dir))


def test_bootstrap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return auc_summary(bootstrap_auc(scored_test(spark, data_dir)))


def evaluate_models(rows: DataFrame, models: dict[str, LinearClickModel]) -> DataFrame:
    """``run_id, auc, auc_mean`` of each model over the same ranked rows.

    All models are applied to a row at once, and a row's bootstrap weights are drawn
    before the models are split into rows, so each weight is drawn once.
    """
    ids = rows.sparkSession.createDataFrame([(r,) for r in sorted(models)], "run_id string")
    scores = F.array(*[F.struct(F.lit(run_id).alias("run_id"), m.probability().alias("probability"))
                       for run_id, m in sorted(models.items())])
    scored = saved(rows.select("rank", LABEL, scores.alias("scores")), "scores")
    aucs = roc_auc(scored.select(LABEL, F.inline("scores")), by=("run_id",))
    drawn = bootstrap_weights(scored, keep=[LABEL, "scores", "rank"]).select(LABEL, "replicate", "weight", F.inline("scores"))
    means = auc_summary(roc_auc(drawn, weight="weight", by=("run_id", "replicate")), by=("run_id",))
    return ids.join(aucs, "run_id", "left").join(means, "run_id", "left").select("run_id", "auc", "auc_mean")


def published_models_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC-AUC and bootstrap mean of every published linear model."""
    return evaluate_models(test_rows(spark, data_dir), coefficient_sets(read_table(spark, data_dir, "model_coefficients")))


def scaled_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test range at a share of the log, with features counted over the whole log."""
    log = read_table(spark, data_dir, "click_log").select(*CLICK_LOG_COLUMNS)
    test = saved(time_split(log, *datasets.scaled_sizes(log.count())).where(F.col("split") == F.lit("test")), "test-range")
    return count_features(test, over=log)


def published_margins(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The published models' ids, and their scores (log-odds) of every complete row of the scaled test range."""
    models = coefficient_sets(read_table(spark, data_dir, "model_coefficients"), missing_is_zero=True)
    margins = F.array(*[F.struct(F.lit(run_id).alias("run_id"), m.margin().alias("score")) for run_id, m in sorted(models.items())])
    rows = saved(drop_null_rows(scaled_test_rows(spark, data_dir), FEATURES, LABEL).select("rank", LABEL, margins.alias("scores")), "scores")
    return spark.createDataFrame([(r,) for r in sorted(models)], "run_id string"), rows.select("rank", LABEL, F.inline("scores"))


def current_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the latest published model's ROC-AUC on the scaled test range is."""
    model = published_model(spark, data_dir)
    rows = model.transform(drop_null_rows(scaled_test_rows(spark, data_dir), FEATURES, LABEL))
    return auc_interval(saved(rows.select("rank", LABEL, "probability"), "scores")).select(F.lit(model.run_id).alias("run_id"), "*")


def published_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each published model beats the best one before it on the same test clicks."""
    ids, scored = published_margins(spark, data_dir)
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "experiment", "started_at")
    return paired_tests(saved(placements(scored), "placements"), runs.join(ids, "run_id"))


def published_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality, calibration and top-tenth installs of every published model on the scaled test range."""
    ids, scored = published_margins(spark, data_dir)
    found = ids.join(scorecard(scored.drop("rank")), "run_id", "left")
    return found.na.fill(0, ["test_rows", "installs", "top_rows", "top_installs"])


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and label of every holdout click, counts over the whole holdout file."""
    model = published_model(spark, data_dir)
    feats = count_features(read_table(spark, data_dir, "holdout_clicks"), weekday=model.weekday)
    scored = model.transform(feats)
    return scored.select("click_id", "probability", predicted_label(F.col("probability")).alias("prediction"))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest model into its run folder, load it back and score the test rows."""
    model = published_model(spark, data_dir)
    path = f"{scratch_path(spark, 'models')}/{model.run_id}"
    model.save(spark, path)
    loaded = LinearClickModel.load(spark, path)
    return scored_test(spark, data_dir, loaded)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression on the initial train split; one row per weight."""
    train = initial_split(spark, data_dir).where(F.col("split") == F.lit("train"))
    model = fit_logistic(saved(train.select(*FEATURES, LABEL), "train"))
    rows = [(f, float(model.coefficients[f])) for f in model.features] + [(INTERCEPT, float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def forest_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest on the initial train split and report its test ROC-AUC."""
    split = initial_split(spark, data_dir).persist()
    try:
        forest = fit_random_forest(split.where(F.col("split") == F.lit("train")))
        test = drop_null_rows(split.where(F.col("split") == F.lit("test")), FEATURES, LABEL)
        auc = roc_auc(forest.transform(test)).first()["auc"]
    finally:
        split.unpersist()
    return spark.createDataFrame([("random_forest", auc)], "model_type string, test_auc double")


def model_comparison(spark: SparkSession, data_dir: str, replicates: int = 100, seed: int = 29) -> DataFrame:
    """Logistic regression against random forest on one time split.

    Both are fitted on the same training range and bootstrapped on the same
    test rows with the same draws; the t-test compares each model's
    replicate AUCs with the other's.  Sizes are fractions of the log so that
    any log size yields a test range.
    """
    from clickflow.functions.stats import pooled_t_test

    log = read_table(spark, data_dir, "click_log").select(*CLICK_LOG_COLUMNS)
    split = saved(datasets.featurized_split(log, *datasets.scaled_sizes(log.count())), "split")
    train = split.where(F.col("split") == F.lit("train"))
    test = drop_null_rows(split.where(F.col("split") == F.lit("test")), FEATURES, LABEL)
    models = {"logistic_regression": fit_logistic(train), "random_forest": fit_random_forest(train)}
    parts = []
    for name, model in models.items():
        scored = model.transform(test).select("rank", LABEL, "probability")
        aucs = bootstrap_auc(scored, replicates=replicates, seed=seed).withColumn("model_type", F.lit(name))
        full = roc_auc(scored).select(F.lit(name).alias("model_type"), F.col("auc").alias("test_auc"))
        parts.append((aucs, full))
    aucs = parts[0][0].unionByName(parts[1][0])
    summary = (aucs.groupBy("model_type").agg(F.count("auc").alias("n"), F.avg("auc").alias("m"),
                                               F.var_samp("auc").alias("v"))).collect()
    stats = {r["model_type"]: r for r in summary}
    tests = parts[0][1].unionByName(parts[1][1]).collect()
    rows = []
    for r in tests:
        own = stats[r["model_type"]]
        other = stats[[k for k in stats if k != r["model_type"]][0]]
        rows.append((r["model_type"], r["test_auc"], own["m"], own["v"] ** 0.5 if own["v"] is not None else None,
                     own["n"], other["n"], other["m"], other["v"], own["v"]))
    out = spark.createDataFrame(rows, "model_type string, test_auc double, auc_mean double, auc_sd double, "
                                      "n_replicates bigint, n2 bigint, m2 double, v2 double, v1 double")
    t, p = pooled_t_test(F.col("n_replicates"), F.col("auc_mean"), F.col("v1"), F.col("n2"), F.col("m2"), F.col("v2"))
    return out.select("model_type", "test_auc", "auc_mean", "auc_sd", "n_replicates",
                      t.alias("t_stat"), p.alias("p_value"))
