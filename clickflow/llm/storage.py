"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickflow.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared work folder and read it back; its plan starts anew from the files."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    back.stored_at = path
    return back


def dropped(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has written, once nothing reads them any more."""
    for table in tables:
        jvm, path = table.sparkSession._jvm, table.stored_at
        where = jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(where, True)
