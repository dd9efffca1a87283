from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.operators import models
from clickflow.operators.models import (LinearClickModel, coefficient_sets,
                                        fit_logistic, latest_published_run,
                                        predicted_label)
from clickflow.schemas import FEATURES


def _newton(X, y):
    A = np.hstack([X, np.ones((len(X), 1))])
    theta = np.zeros(A.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(A @ theta)))
        g = A.T @ (p - y)
        g[:-1] += theta[:-1]
        H = (A * (p * (1 - p))[:, None]).T @ A
        H[np.arange(len(theta) - 1), np.arange(len(theta) - 1)] += 1
        step = np.linalg.solve(H, g)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta, lambda t: np.sum(np.logaddexp(0, A @ t) - y * (A @ t)) + 0.5 * np.sum(t[:-1] ** 2)


def test_linear_model_expression_and_round_trip(spark, scratch):
    coefs = {f: 0.0 for f in FEATURES}
    coefs["app"] = 0.5
    model = LinearClickModel(intercept=-1.0, coefficients=coefs, run_id="r1")
    rows = [tuple([1] * 12), tuple([2] * 12), tuple([None] + [2] * 11)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} bigint" for f in FEATURES))
    got = [r["probability"] for r in model.transform(df).collect()]
    assert got[0] == pytest.approx(1 / (1 + np.exp(0.5)))
    assert got[1] == pytest.approx(0.5)
    assert got[2] is None
    labels = [r[0] for r in model.transform(df).select(predicted_label(F.col("probability"))).collect()]
    assert labels == [0, 0, None]
    model.save(spark, f"{scratch}/r1")
    loaded = LinearClickModel.load(spark, f"{scratch}/r1")
    assert loaded == model


def test_published_model_selection(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([("a", "e", t, "FINISHED"), ("b", "e", t + dt.timedelta(days=1), "FINISHED"),
                                  ("c", "e", t + dt.timedelta(days=2), "FAILED"),
                                  ("d", "e", t + dt.timedelta(days=3), "FINISHED")],
                                 "run_id string, experiment string, started_at timestamp, status string")
    coef_rows = [(r, f, 1.0) for r in ("a", "b", "c") for f in FEATURES + ["(intercept)"]]
    coefs = spark.createDataFrame(coef_rows + coef_rows[:3], "run_id string, feature string, coefficient double")
    assert latest_published_run(runs, coefs).first()["run_id"] == "b"
    assert set(coefficient_sets(coefs)) == {"a", "b", "c"}


def test_fit_from_an_earlier_model_takes_fewer_passes(spark, monkeypatch):
    rows = spark.range(400).select((F.col("id") % 17).alias("x"), ((F.col("id") * 7 % 17 + F.col("id") % 5) > 12).cast("int").alias("y")).persist()
    passes = []
    monkeypatch.setattr(models, "partial", lambda *a, **k: passes.append(1) or partial(*a, **k))
    cold = fit_logistic(rows, ["x"], "y")
    from_zero = len(passes)
    warm = fit_logistic(rows, ["x"], "y", start=cold)
    assert len(passes) - from_zero < from_zero
    assert (warm.intercept, warm.coefficients["x"]) == pytest.approx((cold.intercept, cold.coefficients["x"]), rel=1e-9)
