"""The physical plans have the shape the operators promise."""
from clickflow.operators.counts import busy_ips, count_features
from clickflow.operators.ranking import earliest_rows, time_rank
from clickflow.schemas import STAGED_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _log(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/click_log.parquet")


def test_window_plan_has_one_exchange(spark, small_dir):
    df = count_features(_log(spark, small_dir).select(*STAGED_COLUMNS), strategy="window")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_rank_never_moves_rows_to_one_partition(spark, small_dir):
    plan = _plan(time_rank(_log(spark, small_dir)))
    assert "SinglePartition" not in plan


def test_prefix_cut_reaches_the_scan(spark, small_dir):
    cut = earliest_rows(_log(spark, small_dir), 500)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and "click_time" in scan[0].split("PushedFilters")[1].split("]")[0]


def test_the_log_is_shuffled_once_and_busy_ips_not_at_all(spark, small_dir):
    log = _log(spark, small_dir).select(*STAGED_COLUMNS)
    assert busy_ips(log)
    plan = count_features(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 6 and "SortMergeJoin" not in plan
