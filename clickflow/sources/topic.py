"""Message topics: the click input topic and the predictions topic.

In production the input topic is Kafka (``subscribe`` plus
``maxOffsetsPerTrigger`` bounds each micro-batch) and connection settings,
including SASL credentials, are passed in as ``kafka.*`` options.

A file topic keeps the same record columns (``record_offset``,
``record_partition``, ``record_time``, ``value``) in Parquet segments of at
most ``records_per_batch`` consecutive offsets, one folder per segment.  A
stream reading one segment file per trigger therefore sees exactly the
micro-batches a bounded Kafka poll would deliver, and is replayable from
its checkpoint.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.messages import click_message
from clickflow.operators.ranking import time_rank
from clickflow.schemas import MESSAGE_FIELDS

RECORDS_PER_BATCH = 30_000
MANY_SEGMENTS = 32  # about a million records
INPUT_TOPIC = "input"
PREDICTIONS_TOPIC = "predictions"

RECORD_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_partition", T.IntegerType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])
SEGMENT = "segment"
SEGMENT_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(SEGMENT, T.LongType())])


def publish_records(df: DataFrame, fields: list[str] = MESSAGE_FIELDS, key: str = "click_id") -> DataFrame:
    """One CSV message per row (``key``, ``value`` text); no header message is sent."""
    return df.select(F.col(key), click_message(fields).alias("value"))


def write_messages(messages: DataFrame, path: str, fmt: str = "text", options: dict | None = None,
                   topic: str = INPUT_TOPIC) -> None:
    """Write messages as UTF-8: to Kafka (``fmt="kafka"``) or as text files below ``path``."""
    if fmt == "kafka":
        (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
                 .write.format("kafka").options(**(options or {})).option("topic", topic).save())
        return
    messages.select(F.col("value").cast("string")).write.mode("overwrite").text(path)


def batch_numbers(records: DataFrame, records_per_batch: int = RECORDS_PER_BATCH,
                  offset_col: str = "record_offset", output: str = SEGMENT) -> DataFrame:
    """Number consecutive runs of ``records_per_batch`` records in offset order from 0."""
    ranked = time_rank(records, order=[offset_col], time_col=offset_col, rank_col="_pos")
    seq = F.floor((F.col("_pos") - F.lit(1)) / F.lit(records_per_batch)).cast("bigint")
    return ranked.withColumn(output, seq).drop("_pos")


def write_topic(records: DataFrame, path: str, mode: str = "append") -> int:
    """Add segmented records (see ``batch_numbers``) to a file topic, one file per segment.

    All segments are written at once, to a folder of their own, and then moved into the topic one after the other.
    The stream reads files in the order of their times, so each gets a later one than the segment before.
    The topic's folder exists afterwards even if there were no records.  Returns how many segments were added.
    """
    spark, staged = records.sparkSession, f"{path.rstrip('/')}-staged-{uuid.uuid4().hex}"
    spark.createDataFrame([], SEGMENT_SCHEMA).write.mode(mode).partitionBy(SEGMENT).parquet(path)
    (records.select(*RECORD_SCHEMA.names, SEGMENT).repartition(F.col(SEGMENT))
            .write.partitionBy(SEGMENT).parquet(staged))
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark._jsc.hadoopConfiguration())
    number = lambda found: int(found.getPath().getParent().getName().partition("=")[2])
    ready = sorted(files.globStatus(folder(f"{staged}/{SEGMENT}=*/*.parquet")), key=number)
    latest = max((f.getModificationTime() for f in files.globStatus(folder(f"{path}/{SEGMENT}=*/*.parquet"))), default=0)
    first = max(latest + 1, int(time.time() * 1000) - len(ready))
    for at, found in enumerate(ready, first):
        target = folder(f"{path}/{SEGMENT}={number(found)}")
        files.setTimes(found.getPath(), at, -1)
        files.mkdirs(target)
        if not files.rename(found.getPath(), folder(target, found.getPath().getName())):
            raise OSError(f"{found.getPath()} could not be moved into the topic")
    return len(ready)


def read_topic_stream(spark: SparkSession, path: str, segments: int = 1) -> DataFrame:
    """Stream a file topic, with each record's ``segment`` number.

    A micro-batch is one segment.  Where the edges of micro-batches don't matter, or the handler keeps segments apart
    by their number, more ``segments`` at once cost less.
    """
    return (spark.readStream.schema(SEGMENT_SCHEMA)
                 .option("maxFilesPerTrigger", segments)
                 .parquet(path))


def read_kafka_stream(spark: SparkSession, options: dict, topic: str = INPUT_TOPIC,
                      records_per_batch: int = RECORDS_PER_BATCH) -> DataFrame:
    """Stream the Kafka input topic as topic records, bounded per micro-batch.

    ``options`` carries ``kafka.bootstrap.servers`` and any security and
    fetch settings.  Requires the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").options(**options)
                .option("subscribe", topic)
                .option("maxOffsetsPerTrigger", records_per_batch)
                .load())
    return raw.select(F.col("offset").alias("record_offset"), F.col("partition").alias("record_partition"),
                      F.col("timestamp").alias("record_time"), F.col("value"))
