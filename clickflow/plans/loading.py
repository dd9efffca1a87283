"""Taking in click files as they arrive, each once.

A run takes all files that no earlier run has loaded.  Lines that parse join the staged clicks; a line that would
lose a field, or turn one into a silent null, is put aside with its text and the reason.  A run's rows count only once its
list of files is written, which is the last thing it does, so a run that fails midway leaves nothing behind: the next
one takes the same number and replaces its files.

Below ``root``, by ``run``: ``clicks``, ``quarantine`` and ``files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.schemas import CLICK_LOG_SCHEMA, STAGED_COLUMNS
from clickflow.session import scratch_path
from clickflow.sources.csv import csv_field, data_lines, typed_fields
from clickflow.sources.parquet import read_written
from clickflow.sources.tables import read_table

LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
                            T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])
STAGED_SCHEMA = T.StructType([*LINE_SCHEMA.fields[1:3], *(CLICK_LOG_SCHEMA[c] for c in STAGED_COLUMNS), T.StructField("run", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("run", T.IntegerType())])


def reject_reason(fields: str, texts: str, schema: T.StructType = CLICK_LOG_SCHEMA) -> Column:
    """Why a parsed line can't be loaded whole: ``field_count``, or the first column whose text didn't parse; else null.

    ``fields`` names the column with the line's number of fields, ``texts`` that with the text of each, null if empty.
    """
    lost = [F.when(F.get(texts, F.lit(i)).isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for i, f in enumerate(schema.fields)]
    return F.when(F.col(fields) != len(schema.fields), F.lit("field_count")).otherwise(F.coalesce(*lost))


def load_new_files(lines: DataFrame, root: str) -> int:
    """Load the files of ``lines`` (line_id, file_name, line_no, line) that aren't loaded yet; return how many."""
    spark = lines.sparkSession
    loaded = read_written(spark, f"{root}/files", "file_name string, run int")
    run = (loaded.agg(F.max("run")).first()[0] or 0) + 1
    new = lines.join(loaded.select("file_name"), "file_name", "left_anti")
    names = new.select("file_name").distinct().persist()
    texts = [csv_field(F.split("line", ",", -1), i) for i in range(len(CLICK_LOG_SCHEMA.fields))]
    parsed = data_lines(new.withColumn("raw", F.col("line"))).select(
        "line_id", "file_name", "line_no", "raw", F.size(F.split("line", ",", -1)).alias("n_fields"), F.array(*texts).alias("texts"), *typed_fields(texts)).persist()
    try:
        count = names.count()
        if count:
            read = parsed.withColumn("reason", reject_reason("n_fields", "texts"))
            (read.where("reason is null").select("file_name", "line_no", *STAGED_COLUMNS).write.mode("overwrite").parquet(f"{root}/clicks/run={run}"))
            (read.where("reason is not null").select("line_id", "file_name", "line_no", F.col("raw").alias("line"), "reason")
                 .write.mode("overwrite").parquet(f"{root}/quarantine/run={run}"))
            names.write.mode("overwrite").parquet(f"{root}/files/run={run}")
        return count
    finally:
        names.unpersist()
        parsed.unpersist()


def _of_finished_runs(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    last = read_written(spark, f"{root}/files", "file_name string, run int").agg(F.max("run")).first()[0] or 0
    return read_written(spark, f"{root}/{name}", schema).where(F.col("run") <= last).drop("run")


def staged_clicks(spark: SparkSession, root: str) -> DataFrame:
    """All clicks loaded so far, with the file and line each came from."""
    return _of_finished_runs(spark, root, "clicks", STAGED_SCHEMA)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines put aside so far, unchanged, with the reason."""
    return _of_finished_runs(spark, root, "quarantine", QUARANTINE_SCHEMA)


def loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all click files; every data line with the reason for which it was put aside, null if it was loaded."""
    lines, root = read_table(spark, data_dir, "log_lines"), scratch_path(spark, "loading")
    load_new_files(lines, root)
    staged = staged_clicks(spark, root).select("file_name", "line_no").join(lines.select("line_id", "file_name", "line_no"), ["file_name", "line_no"])
    columns = ["line_id", "file_name", "line_no", "reason"]
    return staged.withColumn("reason", F.lit(None).cast("string")).select(columns).unionByName(quarantined_lines(spark, root).select(columns))
