"""Streaming jobs over the click input topic, and their batch forms.

Each stream job publishes the recorded ``click_stream`` records to a fresh
file topic in segments of 30,000 consecutive offsets, runs the streaming
query over it until everything available is processed, and reads its sink
back.  The checkpoint makes a rerun resume after the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.messages import decode_clicks, pack_labels
from clickflow.operators.models import LinearClickModel
from clickflow.plans.scoring import published_model
from clickflow.schemas import MESSAGE_FIELDS
from clickflow.session import scratch_path
from clickflow.sources.parquet import path_exists, read_written, saved
from clickflow.sources.tables import read_table
from clickflow.sources.topic import (MANY_SEGMENTS, RECORD_SCHEMA, RECORDS_PER_BATCH, SEGMENT, batch_numbers,
                                     read_topic_stream, write_topic)
from clickflow.streaming.history import HISTORY_SCHEMA, ClickCleaner, follow_ips
from clickflow.streaming.scorer import (BATCH, StreamScorer, batch_form, decode_batch, featurize_batch,
                                        run_available)
from clickflow.streaming.traffic import TrafficCounter, hourly_traffic

COUNT_COLUMNS = ["ip_count", "ip_day_hour", "ip_hour_channel", "ip_hour_os", "ip_hour_app", "ip_hour_device"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_stream").select(*RECORD_SCHEMA.names)


def _publish(spark, data_dir, root):
    topic = f"{root}/topic"
    write_topic(batch_numbers(records(spark, data_dir), RECORDS_PER_BATCH), topic)
    return topic


def _serving_model(spark, data_dir, root) -> LinearClickModel:
    """Publish the latest model into the job's folder and load it, once per query."""
    model = published_model(spark, data_dir)
    path = f"{root}/models/{model.run_id}"
    model.save(spark, path)
    return LinearClickModel.load(spark, path)


def _score_stream(spark, data_dir, on_error="quarantine", keep_accepted=False, batches_at_once=1):
    root = scratch_path(spark, "stream")
    topic = _publish(spark, data_dir, root)
    scorer = StreamScorer(_serving_model(spark, data_dir, root), f"{root}/out", on_error=on_error,
                          keep_accepted=keep_accepted, batches_at_once=batches_at_once)
    run_available(read_topic_stream(spark, topic, batches_at_once), scorer, f"{root}/checkpoint")
    return root


def delivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as delivered by the bounded stream, with its batch number."""
    root = scratch_path(spark, "stream")
    topic = _publish(spark, data_dir, root)
    out = f"{root}/delivered"

    def keep(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col(SEGMENT).alias(BATCH), *RECORD_SCHEMA.names)
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(BATCH).parquet(out))

    run_available(read_topic_stream(spark, topic), keep, f"{root}/checkpoint")
    back = read_written(spark, out, T.StructType([T.StructField(BATCH, T.LongType()), *RECORD_SCHEMA.fields]))
    return back.select(BATCH, *RECORD_SCHEMA.names)


# Declared, because a stream without valid or without malformed records writes no file to infer them from.
PREDICTION_SCHEMA = ("batch_seq bigint, record_offset bigint, click_id bigint, probability double, prediction int, "
                     "key string, value string")
QUARANTINE_SCHEMA = "batch_seq bigint, record_offset bigint, record_time timestamp, reason string, value binary"


def _predictions(spark, root):
    return read_written(spark, f"{root}/out/predictions", PREDICTION_SCHEMA)


def streamed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _score_stream(spark, data_dir)
    return _predictions(spark, root).select("record_offset", "click_id", "probability", "prediction")


def streamed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _score_stream(spark, data_dir, batches_at_once=MANY_SEGMENTS)
    return _predictions(spark, root).select(BATCH, "key", "value")


def packed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One newline-joined label message per batch, in offset order."""
    root = _score_stream(spark, data_dir, batches_at_once=MANY_SEGMENTS)
    return pack_labels(_predictions(spark, root), by=BATCH, order="record_offset")


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _score_stream(spark, data_dir, batches_at_once=MANY_SEGMENTS)
    back = read_written(spark, f"{root}/out/quarantine", QUARANTINE_SCHEMA)
    return back.select("record_offset", "record_time", "reason", "value")


ACCEPTED_SCHEMA = ("batch_seq bigint, record_offset bigint, record_partition int, record_time timestamp, "
                   "click_id bigint, ip int, app int, device int, os int, channel int, click_time timestamp")


def clean_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records of the batches that held no malformed record."""
    root = _score_stream(spark, data_dir, on_error="drop_batch", keep_accepted=True, batches_at_once=MANY_SEGMENTS)
    back = read_written(spark, f"{root}/out/accepted", ACCEPTED_SCHEMA)
    return back.select("record_offset", BATCH, *MESSAGE_FIELDS)


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_clicks(records(spark, data_dir), keep=["record_offset"])
    return decoded.select("record_offset", *MESSAGE_FIELDS, "reason")


def batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every valid record counted within its own micro-batch."""
    numbered = batch_numbers(records(spark, data_dir)).withColumnRenamed(SEGMENT, BATCH)
    valid = decode_batch(numbered).where(F.col("reason").isNull())
    feats = featurize_batch(valid)
    return feats.select("record_offset", BATCH, "click_id", "hour", "day_of_week", *COUNT_COLUMNS)


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest valid delivery of each click and how many valid deliveries it had."""
    valid = decode_clicks(records(spark, data_dir), keep=["record_offset", "record_time"]).where("reason is null")
    first = valid.groupBy("click_id").agg(F.min(F.struct("record_offset", "record_time")).alias("_first"),
                                          F.count(F.lit(1)).alias("deliveries"))
    return first.select("click_id", "_first.record_offset", "_first.record_time", "deliveries")


def stream_matches_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream in two runs (stopped midway, restarted from its checkpoint) and compare.

    The first run sees the first half of the segments (none, if there is only one); the
    producer then adds the rest and the restarted query continues from its checkpoint.
    """
    root = scratch_path(spark, "stream")
    numbered = saved(batch_numbers(records(spark, data_dir), RECORDS_PER_BATCH), "numbered")
    n_batches = numbered.agg(F.max(SEGMENT)).first()[0]
    half = 0 if n_batches is None else (n_batches + 1) // 2
    model = _serving_model(spark, data_dir, root)
    scorer = StreamScorer(model, f"{root}/out")
    checkpoint = f"{root}/checkpoint"
    topic = f"{root}/topic"
    write_topic(numbered.where(F.col(SEGMENT) < F.lit(half)), topic)
    run_available(read_topic_stream(spark, topic), scorer, checkpoint)
    write_topic(numbered.where(F.col(SEGMENT) >= F.lit(half)), topic)
    run_available(read_topic_stream(spark, topic), scorer, checkpoint)
    streamed = _predictions(spark, root).select("record_offset", F.col("prediction").alias("_s"))
    batch = batch_form(records(spark, data_dir), model, RECORDS_PER_BATCH).select(
        "record_offset", F.col("prediction").alias("_b"))
    both = streamed.join(batch, "record_offset", "full")
    same = F.coalesce(F.col("_s").isNotNull() & F.col("_b").isNotNull() & (F.col("_s") == F.col("_b")), F.lit(False))
    return both.select("record_offset", same.alias("matches"))



def click_histories_over_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click of the topic with the number of clicks its IP made before and the time since the last one."""
    root = scratch_path(spark, "history")
    topic = _publish(spark, data_dir, root)
    return extend_click_histories(spark, topic, root)


def extend_click_histories(spark: SparkSession, topic: str, root: str) -> DataFrame:
    """Work off what has arrived in ``topic`` since the last call with this ``root``; return all histories so far."""
    run_available(read_topic_stream(spark, topic, MANY_SEGMENTS), ClickCleaner(f"{root}/clean"), f"{root}/clean-checkpoint")
    if path_exists(spark, f"{root}/clean/clicks"):
        follow_ips(spark, f"{root}/clean/clicks", f"{root}/histories", f"{root}/histories-checkpoint")
    return read_written(spark, f"{root}/histories", HISTORY_SCHEMA)


def live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per IP and hour of the topic, each click once, without records that came too late."""
    root = scratch_path(spark, "traffic")
    topic = _publish(spark, data_dir, root)
    run_available(read_topic_stream(spark, topic, MANY_SEGMENTS), TrafficCounter(f"{root}/out"), f"{root}/checkpoint")
    return hourly_traffic(spark, f"{root}/out")
