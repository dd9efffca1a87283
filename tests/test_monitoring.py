import pytest
from pyspark.sql import functions as F

from clickflow.operators.counts import count_features
from clickflow.plans.monitoring import population_stability


def test_psi_zero_for_same_distribution_and_large_for_shift(spark):
    base = spark.range(0, 5000).select((F.col("id") % 100).alias("a"), (F.col("id") % 7).alias("b"))
    same = population_stability(base, base, features=["a", "b"]).collect()
    assert all(r["psi"] == pytest.approx(0.0, abs=1e-12) and not r["drifted"] for r in same)
    shifted = base.select((F.col("a") + 60).alias("a"), "b")
    got = {r["feature"]: r for r in population_stability(base, shifted, features=["a", "b"]).collect()}
    assert got["a"]["drifted"] and got["a"]["psi"] > 1.0
    assert got["b"]["psi"] == pytest.approx(0.0, abs=1e-12)


def test_psi_counts_nulls_as_a_bin(spark):
    base = spark.range(0, 1000).select((F.col("id") % 10).alias("a"))
    with_nulls = base.select(F.when(F.col("a") < 5, F.col("a")).alias("a"))
    row = population_stability(base, with_nulls, features=["a"]).first()
    assert row["psi"] > 0.25
