"""Clicks of every IP by the hour, counted while they stream in.

A click counts once, however often it is delivered, if it arrives within ``MAX_DELAY`` of its time; later records
go to a table of their own.  So a click need only be remembered that long.  What was seen is kept in one folder per hour of
click time, and a micro-batch reads only the hours that its own clicks fall in.  Each batch adds its counts as rows
of its own, so a batch replayed after a failure replaces them.

Below ``out_dir``: ``counts`` (see ``hourly_traffic``), ``too_late``, ``quarantine`` and ``seen``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.parquet import read_written
from clickflow.sources.topic import RECORD_SCHEMA
from clickflow.streaming.history import earliest_deliveries, first_segment
from clickflow.streaming.scorer import BATCH, decode_batch

MAX_DELAY = 12 * 3600  # seconds
HOUR = 3600
SEEN_SCHEMA = f"click_id bigint, click_time timestamp, hour bigint, {BATCH} bigint"
COUNTS_SCHEMA = f"ip int, hour bigint, clicks bigint, {BATCH} bigint"


@dataclass
class TrafficCounter:
    """``foreachBatch`` handler; records must arrive in offset order."""

    out_dir: str
    max_delay: int = MAX_DELAY
    _made: list[tuple[int, int]] = field(default_factory=list)  # hours and batches of clicks remembered in this run

    def _replace(self, rows: DataFrame, name: str, *by: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, BATCH).parquet(f"{self.out_dir}/{name}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = first_segment(batch, batch_id)
        decoded = decode_batch(batch.select(number.alias(BATCH), *RECORD_SCHEMA.names)).persist()
        late = F.unix_micros("record_time") - F.unix_micros("click_time") > self.max_delay * 1_000_000
        hour = F.floor(F.unix_micros("click_time") / (HOUR * 1_000_000))
        clicks = earliest_deliveries(decoded.where("reason is null").where(~late), ("click_id", "click_time")).withColumn("hour", hour)
        new = None
        try:
            self._replace(decoded.where("reason is not null").select(BATCH, "record_offset", "record_time", "reason", "value"), "quarantine")
            self._replace(decoded.where("reason is null").where(late).drop("reason", "value"), "too_late")
            here = [(r.hour, r[BATCH]) for r in clicks.select("hour", BATCH).distinct().collect()]  # few hours, one batch
            if here:
                seen = (read_written(spark, f"{self.out_dir}/seen", SEEN_SCHEMA)
                        .where(F.col("hour").isin([h for h, _ in here]) & (F.col(BATCH) < min(b for _, b in here))))
                new = clicks.join(seen, ["hour", "click_id", "click_time"], "left_anti").persist()
                self._replace(new.groupBy("ip", "hour", BATCH).agg(F.count(F.lit(1)).alias("clicks")), "counts")
                # Dealt by hour, so that an hour's clicks go to one file rather than one of each task.
                self._replace(new.select("click_id", "click_time", "hour", BATCH).repartition("hour"), "seen", "hour")
                self._made += here
                self._forget(spark, decoded.agg(F.unix_seconds(F.max("record_time"))).first()[0])
        finally:
            decoded.unpersist()
            if new is not None:
                new.unpersist()

    def _forget(self, spark: SparkSession, now: int) -> None:
        """Drop clicks remembered in this run that can no longer be repeated in time."""
        past = [(h, b) for h, b in self._made if (h + 1) * HOUR + self.max_delay < now]
        for h, b in past:
            where = spark._jvm.org.apache.hadoop.fs.Path(f"{self.out_dir}/seen/hour={h}/{BATCH}={b}")
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
        self._made = [x for x in self._made if x not in past]


def hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """``ip, hour_start, clicks`` as counted so far, the current hour included."""
    counts = read_written(spark, f"{out_dir}/counts", COUNTS_SCHEMA).groupBy("ip", "hour").agg(F.sum("clicks").alias("clicks"))
    return counts.select("ip", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "clicks")
