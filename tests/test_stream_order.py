"""Delivery order of a file topic, and streams that are all valid or all malformed."""

from pyspark.sql import functions as F

from clickflow.plans import streams
from clickflow.sources.topic import batch_numbers, write_topic


def test_streams_without_malformed_or_without_valid_records(spark, small_dir, scratch):
    source = spark.read.parquet(f"{small_dir}/click_stream.parquet")
    bad = streams.quarantined_records(spark, small_dir).select("record_offset")
    for name, how in (("clean", "left_anti"), ("malformed", "left_semi")):
        folder = f"{scratch}/{name}"
        source.join(bad, "record_offset", how).select(source.columns).write.parquet(f"{folder}/click_stream.parquet")
        for table in ("model_runs", "model_coefficients"):
            spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    assert streams.quarantined_records(spark, f"{scratch}/clean").count() == 0
    assert streams.streamed_scores(spark, f"{scratch}/malformed").count() == 0
    assert streams.streamed_messages(spark, f"{scratch}/malformed").columns == ["batch_seq", "key", "value"]


def test_publishing_takes_as_many_jobs_for_many_segments_as_for_one(spark, scratch):
    """Records made up for the test."""
    records = spark.range(60).select(F.col("id").alias("record_offset"), F.lit(0).alias("record_partition"),
                                     F.timestamp_seconds("id").alias("record_time"), F.lit("x").cast("binary").alias("value"))
    jobs = {}
    for size in (60, 3):
        numbered = spark.createDataFrame(batch_numbers(records, size).collect(), "record_offset long, record_partition int, record_time timestamp, value binary, segment long")
        spark.sparkContext.setJobGroup(f"publish-{size}", "")
        write_topic(numbered, f"{scratch}/{size}")
        jobs[size] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"publish-{size}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[3] == jobs[60] and spark.read.parquet(f"{scratch}/3").count() == 60
