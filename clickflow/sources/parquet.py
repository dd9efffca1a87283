"""Parquet datasets: overwrite-only writes in a fixed number of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.session import scratch_path

DEFAULT_PARTITIONS = 12


def write_dataset(df: DataFrame, path: str, num_partitions: int | None = DEFAULT_PARTITIONS,
                  partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df``, rebalanced to ``num_partitions`` files.

    Overwrite, never append, so a rerun after a failure leaves exactly one
    copy.  ``num_partitions`` should grow with the data (about one file per
    gigabyte); ``None`` keeps the input partitioning.
    """
    out = df.repartition(num_partitions) if num_partitions else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset back with its stored schema."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a dataset that a job adds to; empty as long as nothing was written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so that later passes don't compute them again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
