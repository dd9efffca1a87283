import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from clickflow.operators import evaluation
from clickflow.operators.evaluation import (auc_interval, auc_summary, binned_roc_auc, bootstrap_auc, bootstrap_weights,
                                            roc_auc)

AUC_CASES = [
    ([0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9], [1, 1, 1, 1], 1.0),
    ([0, 1, 0, 1], [0.2, 0.3, 0.6, 0.7], [1, 1, 1, 1], 0.75),
    ([0, 1, 0, 1], [0.2, 0.5, 0.5, 0.7], [1, 1, 1, 1], 0.875),
    ([0, 1, 0, 1], [0.2, 0.3, 0.6, 0.7], [1, 2, 1, 0], 0.5),
    ([1, 1], [0.4, 0.6], [1, 1], None),
]


@pytest.mark.parametrize("labels,scores,weights,expected", AUC_CASES)
def test_auc_cases(spark, labels, scores, weights, expected):
    df = spark.createDataFrame(list(zip(labels, scores, weights)), "is_attributed int, probability double, w int")
    got = roc_auc(df, weight="w").first()["auc"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected)


def test_auc_empty_input_gives_one_null_row(spark):
    df = spark.createDataFrame([], "is_attributed int, probability double")
    rows = roc_auc(df).collect()
    assert len(rows) == 1 and rows[0]["auc"] is None
    assert binned_roc_auc(df).first()["auc_approx"] is None


def test_auc_matches_mllib_exact_and_symmetry(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 3000)
    scores = np.round(rng.normal(labels * 0.7, 1.0), 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "is_attributed int, probability double")
    ours = roc_auc(df).first()["auc"]
    pos, neg = scores[labels == 1], scores[labels == 0]
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert ours == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    mllib = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(
        df.withColumn("label", F.col("is_attributed").cast("double")))
    assert ours == pytest.approx(mllib, abs=1e-5)
    flipped = roc_auc(df.withColumn("probability", -F.col("probability"))).first()["auc"]
    assert ours + flipped == pytest.approx(1.0)
    approx = binned_roc_auc(df).first()["auc_approx"]
    assert abs(approx - ours) < 0.01


def test_bootstrap_weights_known_draw(spark):
    # md5('29:0:1') starts with 20bc01cf... -> 549213455 < first threshold -> weight 0, so absent
    df = spark.range(1, 2).withColumnRenamed("id", "rank")
    w = {r["replicate"]: r["weight"] for r in bootstrap_weights(df).collect()}
    assert 0 not in w
    assert all(1 <= v <= 9 for v in w.values())
    assert 30 <= len(w) <= 90


def test_bootstrap_weights_make_each_draw_once(spark):
    plan = bootstrap_weights(spark.range(5).withColumnRenamed("id", "rank"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("md5(") == 1


def test_bootstrap_auc_all_replicates_present(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 2)), float(rng.random())) for i in range(1, 401)]
    df = spark.createDataFrame(rows, "rank long, is_attributed int, probability double")
    aucs = bootstrap_auc(df)
    got = aucs.collect()
    assert sorted(r["replicate"] for r in got) == list(range(100))
    assert all(r["auc"] is not None for r in got)
    summary = auc_summary(aucs).first()
    assert summary["n_replicates"] == 100
    # replicate weights average 1, so the mean stays near the full-sample AUC
    full = roc_auc(df).first()["auc"]
    assert abs(summary["auc_mean"] - full) < 0.02
    empty = bootstrap_auc(df.where("rank < 0")).collect()
    assert len(empty) == 100 and all(r["auc"] is None for r in empty)


def _series(mean):
    return [mean + d for d in (-0.02, -0.01, 0.0, 0.01, 0.02)]


def test_exact_bootstrap_draws_n_rows_per_replicate(spark):
    from clickflow.operators.evaluation import exact_bootstrap_weights
    rows = spark.range(101, 351).withColumnRenamed("id", "rank")
    w = exact_bootstrap_weights(rows, replicates=20)
    sums = {r["replicate"]: r["s"] for r in w.groupBy("replicate").agg(F.sum("weight").alias("s")).collect()}
    assert sums == {b: 250 for b in range(20)}
    assert w.agg(F.min("rank"), F.max("rank")).first() >= (101, 0)
    again = sorted(map(tuple, exact_bootstrap_weights(rows.repartition(5), replicates=20).collect()))
    assert again == sorted(map(tuple, w.collect()))
    # about 1 - 1/e of the rows appear in a replicate
    share = w.where("replicate = 0").count() / 250
    assert 0.55 < share < 0.72


def test_exact_bootstrap_auc_near_full_sample(spark):
    rng = np.random.default_rng(11)
    rows = [(i, int(rng.integers(0, 2)), float(rng.random())) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "rank long, is_attributed int, probability double")
    summary = auc_summary(bootstrap_auc(df, method="exact", replicates=30)).first()
    assert summary["n_replicates"] == 30
    assert abs(summary["auc_mean"] - roc_auc(df).first()["auc"]) < 0.03


def test_little_bootstraps_agree_with_the_full_bootstrap(spark):
    rows = spark.range(10_000).select(
        F.col("id").alias("rank"), (F.rand(1) < 0.2).cast("int").alias("is_attributed"), F.randn(2).alias("noise"))
    scored = rows.select("rank", "is_attributed", (F.col("noise") + F.col("is_attributed")).alias("probability")).persist()
    full = bootstrap_auc(scored, replicates=400).agg(F.stddev_samp("auc"), F.percentile("auc", 0.025), F.percentile("auc", 0.975)).first()
    found = auc_interval(scored, replicates=400).first()
    assert found.auc == roc_auc(scored).first()[0]
    assert found.std_error == pytest.approx(full[0], rel=0.25)
    assert (found.lower, found.upper) == pytest.approx(full[1:], abs=full[0] * 0.6)
    assert tuple(auc_interval(scored.limit(0)).first()) == (None,) * 4


def test_replicate_aucs_are_those_of_the_weighted_rows(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_STRETCH", 40)  # a tied score then lies in several stretches
    df = spark.range(1, 400).select(F.col("id").alias("rank"), (F.col("id") % 3 % 2).cast("int").alias("is_attributed"),
                                    F.when(F.col("id") % 4 == 0, 0.5).otherwise(F.col("id") * 37 % 101 / 101).alias("probability"))
    weighted = bootstrap_weights(df, keep=["rank", "is_attributed", "probability"])
    expected = {r.replicate: r.auc for r in roc_auc(weighted, weight="weight", by=("replicate",)).collect()}
    monkeypatch.setattr(evaluation, "bootstrap_weights", None)  # no row per row and replicate is made
    assert {r.replicate: r.auc for r in bootstrap_auc(df).collect()} == expected
