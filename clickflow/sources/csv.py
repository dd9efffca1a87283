"""Headered click CSV read with the declared schema, strictly.

Bad fields become null instead of failing the read: an integer must be an
optional minus and ASCII digits within 32 bits, a timestamp must be
``YYYY-MM-DD HH:MM:SS`` with at most six fraction digits and a real calendar
time (read as UTC).  A field wholly inside double quotes loses them, missing
trailing fields are null and extra fields are dropped.  The first line of
every file is the header and is skipped; blank lines are skipped.

Two inputs share one parser:

* real CSV files, read by Spark's splittable CSV reader with every column as
  text and quoting switched off, then typed by the strict parser;
* a table of lines (``file_name``, ``line_no``, ``line``), parsed line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.parsing import csv_field, strict_int, strict_timestamp, strip_trailing_cr, unquote
from clickflow.schemas import CLICK_LOG_SCHEMA


def typed_fields(fields: list, schema: T.StructType = CLICK_LOG_SCHEMA) -> list:
    """Typed columns from text columns, position by position, per ``schema``."""
    out = []
    for text, field in zip(fields, schema.fields):
        if isinstance(field.dataType, T.TimestampType):
            value = strict_timestamp(text)
        elif isinstance(field.dataType, T.LongType):
            value = strict_int(text, 64)
        elif isinstance(field.dataType, T.IntegerType):
            value = strict_int(text, 32)
        else:
            value = text.cast(field.dataType)
        out.append(value.alias(field.name))
    return out


def data_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Data lines of a line table: not line 1 of a file, not blank once one trailing CR is removed."""
    body = strip_trailing_cr(F.col(line_col))
    return (lines.where(F.col(line_no_col) != F.lit(1))
                 .withColumn(line_col, body)
                 .where(F.length(F.col(line_col)) > 0))


def parse_lines(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                schema: T.StructType = CLICK_LOG_SCHEMA) -> DataFrame:
    """Typed click rows from a line table, one row per data line, repeats kept."""
    keep = ["file_name", "line_no"] if keep is None else keep
    data = data_lines(lines, line_col)
    parts = F.split(F.col(line_col), ",", -1)
    texts = [csv_field(parts, i) for i in range(len(schema.fields))]
    return data.select(*keep, *typed_fields(texts, schema))


def read_click_csv(spark: SparkSession, path, schema: T.StructType = CLICK_LOG_SCHEMA,
                   with_source: bool = False) -> DataFrame:
    """Read CSV files with a header line into typed clicks.

    The schema is declared, never inferred.  With ``with_source`` the file
    path is carried as ``file_name``.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text_schema)
                .option("header", True)
                .option("quote", "\u0000")
                .option("escape", "\u0000")
                .option("mode", "PERMISSIVE")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    texts = [F.when(unquote(F.col(f.name)) != F.lit(""), unquote(F.col(f.name))) for f in schema.fields]
    cols = typed_fields(texts, schema)
    if with_source:
        cols = [F.col("_metadata.file_path").alias("file_name")] + cols
    return raw.select(*cols)


def click_time_text(lines: DataFrame, position: int = 5, line_col: str = "line") -> DataFrame:
    """The raw click-time field of each data line (null when the line is shorter)."""
    data = data_lines(lines, line_col)
    return data.withColumn("_text", unquote(F.get(F.split(F.col(line_col), ",", -1), position)))
