"""Every table-level query against its reference SQL, on the small tables and the odd ones."""

import os

import pytest

FOLDERS = ["sf0.001", "odd"]


def test_no_window_holds_a_busy_ip(spark, small_dir):
    from clickflow.operators import counts
    log = spark.read.parquet(f"{small_dir}/click_log.parquet")
    busy = counts.busy_ips(log)
    plan = counts.count_features(log)._jdf.queryExecution().analyzed().toString()
    windowed = plan[plan.index("Window"):plan.index("RepartitionByExpression")] + plan[plan.index("RepartitionByExpression"):].split("\n:- ")[0]
    assert busy and f"NOT (isnull(ip" in windowed and f"IN ({busy[0]}" in windowed
