import pytest
from pyspark.sql import functions as F
from clickflow.operators.counts import busy_ips, count_features


def test_busy_ips_exceed_half_a_share(spark):
    clicks = spark.range(800).select(F.when(F.col("id") < 51, 1).when(F.col("id") < 101, 2).when(F.col("id") > 150, F.col("id")).alias("ip"))
    assert busy_ips(clicks) == [1]  # 800 rows for 8 tasks
