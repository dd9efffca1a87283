"""Hot keys and large groups of copies: results stay exact and whole."""

import pytest
from pyspark.sql import functions as F

from clickflow.operators import ranking
from clickflow.operators.counts import count_features
from clickflow.operators.ranking import time_rank

ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """A third of the rows share one IP; a sixth are exact copies of one click."""
    ids = spark.range(ROWS)
    hot = F.col("id") % 3 == 0
    copy = F.col("id") % 6 == 1
    base = F.timestamp_seconds(F.lit(1772409600) + (F.col("id") * 7919) % 864000)
    return ids.select(
        F.when(copy, F.lit(5)).when(hot, F.lit(73516)).otherwise((F.col("id") % 997).cast("int")).alias("ip"),
        F.when(copy, F.lit(12)).otherwise((F.col("id") % 50).cast("int")).alias("app"),
        F.lit(1).alias("device"),
        F.when(copy, F.lit(19)).otherwise((F.col("id") % 30).cast("int")).alias("os"),
        F.when(copy, F.lit(101)).when(F.col("id") % 41 == 0, F.lit(None)).otherwise(
            (F.col("id") % 200).cast("int")).alias("channel"),
        F.when(copy, F.timestamp_seconds(F.lit(1772500000))).otherwise(base).alias("click_time"),
        F.lit(0).alias("is_attributed")).persist()


def test_rank_whole_and_ordered_with_large_copy_group(skewed, monkeypatch):
    monkeypatch.setattr(ranking, "CHUNK_ROWS", 2_000)
    ranked = time_rank(skewed, num_buckets=16)
    stats = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(stats) == (ROWS, ROWS, 1, ROWS)
    copies = ranked.where("ip = 5 and app = 12").agg(F.min("rank"), F.max("rank"), F.count("*")).first()
    assert copies[2] == ROWS // 6 and copies[1] - copies[0] + 1 == copies[2]
    earlier = ranked.where(F.col("click_time") < F.timestamp_seconds(F.lit(1772500000))).count()
    assert copies[0] > earlier


def test_a_large_log_is_counted_in_more_tasks(spark, monkeypatch):
    """Clicks made up for the test: 400 of one IP, one or two of each other."""
    from clickflow.operators import counts
    clicks = spark.range(2000).selectExpr(
        "cast(if(id < 400, 1, id % 1000 + 2) as int) ip", "cast(id % 3 as int) app", "1 device", "cast(id % 2 as int) os",
        "cast(id % 5 as int) channel", "timestamp_seconds(id * 60) click_time")
    expected = sorted(map(tuple, counts.count_features(clicks, strategy="join").collect()))
    monkeypatch.setattr(counts, "ROWS_PER_TASK", 100)
    assert counts.busy_ips(clicks) == [1]
    assert counts._dealt_by_ip(clicks, (), 2000).rdd.getNumPartitions() == 20
    assert sorted(map(tuple, counts.count_features(clicks).collect())) == expected
