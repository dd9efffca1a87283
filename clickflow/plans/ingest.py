"""Reading raw CSV text and round-tripping Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.parsing import strict_timestamp
from clickflow.schemas import CLICK_LOG_COLUMNS, STAGED_COLUMNS
from clickflow.session import scratch_path
from clickflow.sources.csv import click_time_text, parse_lines
from clickflow.sources.parquet import DEFAULT_PARTITIONS, read_dataset, write_dataset
from clickflow.sources.tables import read_table
from clickflow.sources.topic import publish_records


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def parsed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click rows of the CSV line table, keyed by file and line number."""
    return parse_lines(lines(spark, data_dir))


def parsed_click_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click time of every CSV data line, null when it does not parse."""
    texts = click_time_text(lines(spark, data_dir))
    return texts.select("line_id", strict_timestamp(F.col("_text")).alias("click_time"))


def stage_log_lines(spark: SparkSession, data_dir: str, num_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Parse the CSV lines, drop ``attributed_time``, overwrite the staged Parquet dataset."""
    path = scratch_path(spark, "staged")
    parsed = parse_lines(lines(spark, data_dir))
    write_dataset(parsed.select("file_name", "line_no", *STAGED_COLUMNS), path, num_partitions)
    return read_dataset(spark, path)


def parquet_round_trip(spark: SparkSession, data_dir: str, num_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Overwrite a dataset folder with the click log in 12 files and read it back."""
    path = scratch_path(spark, "clicks")
    log = read_table(spark, data_dir, "click_log").select(*CLICK_LOG_COLUMNS)
    write_dataset(log, path, num_partitions)
    return read_dataset(spark, path)


def holdout_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout file read back with its stored schema."""
    return read_table(spark, data_dir, "holdout_clicks")


def staged_columns_of_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log").select(*STAGED_COLUMNS)


def published_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every holdout click as one CSV message and read the topic folder back."""
    path = scratch_path(spark, "input-topic")
    messages = publish_records(read_table(spark, data_dir, "holdout_clicks"))
    (messages.select(F.col("click_id").cast("string").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))
             .write.mode("overwrite").parquet(path))
    back = spark.read.parquet(path)
    return back.select(F.col("key").cast("bigint").alias("click_id"), F.decode(F.col("value"), "UTF-8").alias("value"))
