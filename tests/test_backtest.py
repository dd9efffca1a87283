"""Replays over past clicks."""

import pytest
from pyspark.sql import functions as F

from clickflow.operators.counts import count_features
from clickflow.operators.evaluation import kth_highest
from clickflow.operators.models import drop_null_rows, fit_logistic
from clickflow.operators.ranking import time_rank
from clickflow.plans import backtest
from clickflow.schemas import CLICK_LOG_COLUMNS, FEATURES, LABEL


def test_kth_highest(spark):
    values = [0.5, 0.5, 0.9, 1e-9, 0.50001, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "probability double")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    assert [kth_highest(df, k) for k in range(1, 7)] == ordered
    assert kth_highest(df, 0) is None and kth_highest(df, 7) is None


def test_threshold_labels_as_many_as_installed(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = backtest.threshold_over_log(spark, data_dir).first()
    log = time_rank(count_features(spark.read.parquet(f"{data_dir}/click_log.parquet").select(*CLICK_LOG_COLUMNS)), order=["click_time", *CLICK_LOG_COLUMNS[:5], "attributed_time", LABEL])
    n = log.count()
    rows = drop_null_rows(log, FEATURES, LABEL).select("rank", *FEATURES, LABEL).persist()
    model = fit_logistic(rows.where(F.col("rank") <= n // 2))
    scored = model.transform(rows.where((F.col("rank") > n // 2) & (F.col("rank") <= n * 78 // 100))).toPandas()
    gap, test = scored[scored["rank"] <= n * 7 // 10], scored[scored["rank"] > n * 7 // 10]
    k = int(gap[LABEL].sum())
    threshold = sorted(gap["probability"], reverse=True)[k - 1]
    assert found.threshold == pytest.approx(threshold, rel=1e-6)
    assert (found.gap_installs, found.test_rows, found.test_installs) == (k, len(test), test[LABEL].sum())
    assert found.labelled == pytest.approx((test["probability"] >= threshold).sum(), abs=1)
    assert found.labelled_at_half == (test["probability"] > 0.5).sum()
