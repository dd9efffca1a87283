"""Published models on a scaled test range, and the models in production, against plain Python."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from clickflow.operators.evaluation import bootstrap_auc, roc_auc, score_range
from clickflow.operators.models import coefficient_sets
from clickflow.plans import scoring
from clickflow.schemas import FEATURES
from clickflow.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return scoring.scaled_test_rows(spark, small_dir).persist()


def test_scorecard_matches_plain_python(spark, small_dir, rows):
    got = {r["run_id"]: r for r in scoring.published_model_scorecard(spark, small_dir).collect()}
    models = coefficient_sets(read_table(spark, small_dir, "model_coefficients"))
    assert set(got) == set(models)
    complete = [r for r in rows.collect() if all(r[c] is not None for c in [*FEATURES, "is_attributed"])]
    for run_id in sorted(models)[:5]:
        m, card = models[run_id], got[run_id]
        scored = [(m.intercept + sum(m.coefficients[f] * r[f] for f in FEATURES), r["is_attributed"]) for r in complete]
        assert card["test_rows"] == len(scored) > 0
        assert card["installs"] == sum(y for _, y in scored)
        pos, neg = [s for s, y in scored if y], [s for s, y in scored if not y]
        auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))
        assert card["auc"] == pytest.approx(auc, abs=1e-6)
        assert card["mean_probability"] == pytest.approx(sum(1 / (1 + math.exp(-s)) for s, _ in scored) / len(scored))
        assert card["log_loss"] == pytest.approx(sum(max(s, 0) + math.log1p(math.exp(-abs(s))) - s * y for s, y in scored) / len(scored))
        edge = sorted((s for s, _ in scored), reverse=True)[math.ceil(len(scored) / 10) - 1]
        assert card["top_rows"] == sum(s >= edge - 1e-12 for s, _ in scored)
        assert card["top_installs"] == sum(y for s, y in scored if s >= edge - 1e-12)


def test_models_evaluated_together_equal_each_alone(spark, small_dir, rows):
    models = dict(sorted(coefficient_sets(read_table(spark, small_dir, "model_coefficients")).items())[:2])
    for r in scoring.evaluate_models(rows, models).collect():
        alone = models[r["run_id"]].transform(rows)
        assert r["auc"] == pytest.approx(roc_auc(alone).first()["auc"], abs=1e-12)
        assert r["auc_mean"] == pytest.approx(bootstrap_auc(alone).agg(F.avg("auc")).first()[0], abs=1e-12)


def test_score_ranges_follow_the_scores(spark):
    values = [float("-inf"), -1e300, -7.5, -1.0, -0.3, -1e-300, 0.0, 5e-324, 1e-9, 0.5, 0.5000001, 1.0, 42.0, float("inf")]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s double").coalesce(1).select(score_range(F.col("s"))).collect()]
    assert got == sorted(got)
