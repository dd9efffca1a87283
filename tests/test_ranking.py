import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clickflow.operators.ranking import approx_time_split, time_prefix, time_rank, time_split
from tests.fixtures import null_clicks

ORDER = ["click_time", "click_id"]


def test_rank_order_nulls_first(spark):
    ranked = time_rank(null_clicks(spark), order=ORDER, num_buckets=3)
    got = [r["click_id"] for r in ranked.orderBy("rank").collect()]
    assert got == [7, 8, 1, 6, 2, 4, 3, 5]
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 9))
    assert dict(ranked.dtypes)["rank"] == "bigint"


def test_split_edges_fall_on_ties(spark):
    out = time_split(null_clicks(spark), 3, 2, 2, order=ORDER)
    got = {r["split"]: set() for r in out.collect()}
    for r in out.collect():
        got[r["split"]].add(r["click_id"])
    assert got == {"train": {7, 8, 1}, "test": {4, 3}}


def test_prefix(spark):
    out = time_prefix(null_clicks(spark), 5, order=ORDER)
    assert {r["click_id"] for r in out.collect()} == {7, 8, 1, 6, 2}
    assert time_prefix(null_clicks(spark), 50, order=ORDER).count() == 8


def test_rank_independent_of_partitioning(spark):
    base = spark.range(0, 500).select(
        (F.col("id") % 37).alias("k"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 7).alias("t"),
        F.col("id"))
    ranks = []
    for parts in (1, 4, 9):
        df = base.repartition(parts)
        r = time_rank(df, order=["t", "k", "id"], num_buckets=parts + 2)
        ranks.append({row["id"]: row["rank"] for row in r.collect()})
    assert ranks[0] == ranks[1] == ranks[2]
    assert sorted(ranks[0].values()) == list(range(1, 501))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), min_size=1, max_size=40),
       st.integers(0, 45))
def test_prefix_matches_sorted_python(spark, rows, n):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(i, None if t is None else base + dt.timedelta(seconds=t), k) for i, (t, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, click_time timestamp, k int")
    got = sorted(r["id"] for r in time_prefix(df, n, order=["click_time", "k", "id"]).collect())
    key = sorted(data, key=lambda r: (r[1] is not None, r[1] or base, r[2], r[0]))
    assert got == sorted(r[0] for r in key[:n])


def test_approx_split_fractions(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(i, None if i % 97 == 0 else base + dt.timedelta(seconds=i // 3)) for i in range(30000)]
    df = spark.createDataFrame(data, "id long, click_time timestamp")
    out = approx_time_split(df)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert abs(counts["train"] / 30000 - 0.5) <= 0.001
    assert abs(counts["test"] / 30000 - 0.08) <= 0.002
    latest_train = out.where("split = 'train'").agg(F.max("click_time")).first()[0]
    earliest_test = out.where("split = 'test'").agg(F.min("click_time")).first()[0]
    assert latest_train < earliest_test


def test_rank_exact_on_persisted_shuffled_input(spark):
    base = spark.range(0, 20000).select(
        (F.col("id") % 301).alias("k"),
        F.when(F.col("id") % 53 == 0, None).otherwise((F.col("id") * 7) % 997).alias("t"))
    # The input arrives through a shuffle and is cached, so no two passes see one row order.
    shuffled = base.repartition(7, "k").join(base.groupBy("k").count(), "k").persist()
    ranked = time_rank(shuffled, order=["t", "k", "count"], num_buckets=13)
    stats = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(stats) == (20000, 20000, 1, 20000)
    first = ranked.orderBy("rank").limit(400).collect()
    keys = [((r["t"] is not None), r["t"] or 0, r["k"]) for r in first]
    assert keys == sorted(keys)
    shuffled.unpersist()


def test_large_groups_of_copies_are_split(spark, monkeypatch):
    from clickflow.operators import ranking
    monkeypatch.setattr(ranking, "CHUNK_ROWS", 50)
    copies = spark.range(0, 1000).select(F.lit(5).alias("t"), F.lit(1).alias("k"))
    others = spark.range(0, 30).select((F.col("id") % 3 + 4).alias("t"), F.col("id").alias("k"))
    df = copies.unionByName(others)
    ranked = time_rank(df, order=["t", "k"], num_buckets=4)
    rows = ranked.collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 1031))
    by_rank = sorted(rows, key=lambda r: r["rank"])
    keys = [(r["t"], r["k"]) for r in by_rank]
    assert keys == sorted(keys)


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_ranks_follow_milliseconds(spark, kind):
    """Clicks a millisecond apart, from scattered addresses."""
    rows = spark.range(4000).select(F.timestamp_millis(F.col("id") + 1_772_000_000_000).cast(kind).alias("click_time"),
                                    (F.xxhash64("id") % 100_000).cast("int").alias("ip"), F.col("id"))
    ranked = time_rank(rows.repartition(5), order=["click_time", "ip"], num_buckets=32)
    assert ranked.where("rank <> id + 1").count() == 0


def test_tasks_stay_small_as_the_log_grows(spark, monkeypatch):
    from clickflow.operators import ranking
    from clickflow.operators.quality import log_quality_report
    rows = spark.range(0, 6000, 1, 5).select(
        F.timestamp_seconds(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 991)).alias("click_time"),
        F.when(F.col("id") % 3 > 0, F.col("id") % 13).cast("int").alias("ip"), F.lit(1).alias("is_attributed"),
        F.timestamp_seconds(F.lit(5000)).alias("attributed_time"))
    report = sorted(log_quality_report(rows).collect())
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)
    ranked = time_rank(rows, order=["click_time", "ip"])
    assert ranked.rdd.getNumPartitions() == 60  # the session's own number is 8
    found = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 6001))
    keys = [(r["click_time"], -1 if r["ip"] is None else r["ip"]) for r in found]
    assert keys == sorted(keys)
    assert sorted(log_quality_report(rows).collect()) == report
