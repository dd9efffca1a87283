"""Time order of the click log: global ranks, prefixes and time-ordered splits.

A global ``row_number`` over an unpartitioned window would move the whole log
into one task.  ``time_rank`` spreads the work and stays exact and
deterministic:

1. Exact copies are collapsed to one row with a multiplicity (partial
   aggregation absorbs even a group of copies holding a large share of rows).
2. Every row gets a bucket from a monotone numeric key of its leading sort
   columns (epoch seconds, refined by the IP code), cut at approximate
   quantiles (a sample of at most ``num_buckets`` values taken to the driver),
   so bucket i holds only keys below those of bucket i + 1.
3. Bucket sizes are counted on the raw rows (one small table, at most
   ``num_buckets`` rows) and turned into offsets.
4. Inside each bucket a running sum of multiplicities in full key order gives
   each distinct row its first rank; copies then take consecutive ranks,
   expanded in chunks spread over tasks when a bucket is very large.

A large log is dealt to so many partitions, and cut into so many buckets, that a
task handles about ``ROWS_PER_TASK`` rows whatever the size of the log.

Because buckets are a pure function of row values, every pass agrees on them
whatever the input order or partitioning.

Fixed-size slices (the training prefix, the train/gap/test split) only need
the earliest rows.  ``time_prefix`` first counts clicks per time bucket (a
small table whose size grows with the time span, not with the data), finds
the bucket where the running count reaches the slice size, and ranks only
the rows up to that bucket; the cut is a literal filter that reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.schemas import TIME_ORDER
from clickflow.session import shuffle_partitions

CHUNK_ROWS = 1_000_000      # copies of one row expanded per task
ROWS_PER_TASK = 1_000_000
_REFINE_BITS = 20


def order_columns(df: DataFrame, order: list[str] | None = None, time_col: str = "click_time") -> list[str]:
    """The sort key: ``order`` if given, else time first and then every other column."""
    if order:
        return list(order)
    cols = [c for c in TIME_ORDER if c in df.columns and c != time_col]
    rest = [c for c in df.columns if c not in cols and c != time_col]
    return [time_col] + cols + rest


def _sort_exprs(cols) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _micros(column: Column, kind: T.DataType) -> Column:
    """Microseconds of a timestamp; without a time zone, those of its own calendar."""
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column)
    within = F.hour(column) * 3600 + F.minute(column) * 60
    seconds = F.unix_date(column.cast("date")).cast("bigint") * 86400 + within
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), column) * 1_000_000).cast("bigint")


def time_span(df: DataFrame, cols: list[str]) -> tuple[int, int] | None:
    """Least and greatest microsecond of a leading timestamp column; None for other keys or without values."""
    kind = df.schema[cols[0]].dataType
    if not isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return None
    value = _micros(F.col(cols[0]), kind)
    low, high = df.agg(F.min(value), F.max(value)).first()
    return None if low is None else (low, high)


def order_value(df: DataFrame, cols: list[str], span: tuple[int, int] | None = None) -> Column:
    """A double that never decreases along the sort key (exact below 2**53).

    A leading timestamp maps to its microseconds since the start of ``span``.  The
    bits that these leave free hold a coarse value of an integer second column, so
    equal times still spread over buckets; nulls come first.  A leading number maps
    to itself and a leading text to its first six bytes.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    first = F.col(cols[0])
    kind = types[cols[0]]
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        low, high = span or (0, 0)
        bits = max(0, min(_REFINE_BITS, 52 - (high - low + 1).bit_length()))
        refine = F.lit(0).cast("bigint")
        if len(cols) > 1 and isinstance(types[cols[1]], _INTEGRAL):
            second = F.col(cols[1]).cast("bigint")
            refine = F.when(second.isNull(), F.lit(0)).otherwise(
                F.shiftright(F.least(F.greatest(second + F.lit(1 << 31), F.lit(0)), F.lit((1 << 32) - 1)), 33 - _REFINE_BITS))
        value = F.when(first.isNull(), refine - F.lit(1 << _REFINE_BITS)).otherwise(
            (_micros(first, kind) - F.lit(low)) * F.lit(1 << bits) + F.shiftright(refine, _REFINE_BITS - bits))
        return value.cast("double")
    if isinstance(kind, _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(first.isNull(), F.lit(-1.7976931348623157e308)).otherwise(first.cast("double"))
    if isinstance(kind, T.StringType):
        return F.coalesce(F.conv(F.substring(F.rpad(F.hex(first), 12, "0"), 1, 12), 16, 10).cast("double"), F.lit(-1.0))
    return F.lit(0.0)


def _bucket(df: DataFrame, value: Column, splits: list[float]) -> DataFrame:
    staged = df.withColumn("_v", value)
    if len(splits) < 3:
        return staged.withColumn("_b", F.lit(0)).drop("_v")
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_bd", handleInvalid="keep").transform(staged)
    return bucketed.withColumn("_b", F.col("_bd").cast("int")).drop("_v", "_bd")


def copies_counted(df: DataFrame, partitions: int | None = None, output: str = "_m") -> DataFrame:
    """Rows with the number of their copies.

    Given ``partitions``, rows are dealt to so many, and copies read by different tasks may stay apart,
    in at most 32 parts, so that many copies of one row don't meet in one task.
    """
    if partitions is None:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(output))
    parts = df.withColumn("_part", F.spark_partition_id() % 32).repartition(partitions, *df.columns, "_part")
    return parts.groupBy(*df.columns, "_part").agg(F.count(F.lit(1)).alias(output)).drop("_part")


def many_partitions(spark: SparkSession, rows: int) -> int | None:
    """How many partitions keep a task at ``ROWS_PER_TASK`` rows; None where the session's own number does."""
    needed = -(-rows // ROWS_PER_TASK)
    return needed if needed > shuffle_partitions(spark) else None


def time_rank(df: DataFrame, order: list[str] | None = None, time_col: str = "click_time",
              rank_col: str = "rank", num_buckets: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending order of the sort key, nulls first.

    Rows equal in every column are interchangeable.  The result does not
    depend on the input partitioning or order.  ``rank_col`` is a BIGINT
    placed first.
    """
    spark = df.sparkSession
    cols = order_columns(df, order, time_col)
    key = cols + [c for c in df.columns if c not in cols]
    partitions = many_partitions(spark, df.count())
    buckets = num_buckets or 4 * (partitions or shuffle_partitions(spark))
    deal = lambda rows, *by: rows.repartition(partitions, *by) if partitions else rows.repartition(*by)
    span = time_span(df, cols)
    value = order_value(df, cols, span)

    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(value.alias("_v")).approxQuantile("_v", probs, 1.0 / (4 * buckets)) if probs else []
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]

    sizes = _bucket(df.select(*cols[:2]), value, splits).groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_b"]):
        offsets.append((row["_b"], total))
        total += row["_n"]
    offset_table = spark.createDataFrame(offsets, "_b int, _off bigint")

    distinct = copies_counted(df, partitions)
    bucketed = _bucket(distinct, order_value(distinct, cols, span), splits)
    if partitions:
        bucketed = deal(bucketed, "_b")
    before = Window.partitionBy("_b").orderBy(*_sort_exprs(key)).rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.withColumn("_before", F.coalesce(F.sum("_m").over(before), F.lit(0)))
                      .join(F.broadcast(offset_table), "_b")
                      .withColumn("_start", F.col("_off") + F.col("_before") + F.lit(1)))
    # Copies are expanded in chunks, so that many copies of one row don't stay in one task.
    chunk = F.lit(CHUNK_ROWS)
    chunks = deal(starts.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk)))), "_b", "_c")
    rows = chunks.withColumn("_i", F.explode(F.sequence(
        F.col("_c") * chunk, F.least(F.col("_m"), (F.col("_c") + 1) * chunk) - 1)))
    ranked = rows.withColumn(rank_col, (F.col("_start") + F.col("_i")).cast("bigint"))
    return ranked.select(rank_col, *df.columns)


def prefix_cutoff(df: DataFrame, n: int, time_col: str = "click_time", bucket_seconds: int = 1):
    """The end of the earliest time bucket by which at least ``n`` rows have occurred.

    Rows with a null time come first.  Returns a number of epoch microseconds
    (exclusive end), or ``None`` when the whole input has fewer than ``n`` rows.
    """
    width = bucket_seconds * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(width))
    hist = df.select(bucket.alias("_b")).groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy(F.col("_b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    reached = (hist.withColumn("_cum", F.sum("_cnt").over(running))
                   .where(F.col("_cum") >= F.lit(n))
                   .agg(F.min(F.struct(F.col("_b").isNotNull().alias("_has_time"), F.col("_b"))).alias("_first"))
                   .collect()[0]["_first"])
    if reached is None:
        return None
    if reached["_b"] is None:
        return "nulls"
    return (int(reached["_b"]) + 1) * width


def apply_cutoff(df: DataFrame, cut, time_col: str = "click_time") -> DataFrame:
    """Keep the rows up to a cut found by ``prefix_cutoff`` (nulls are always kept)."""
    if cut is None:
        return df
    if cut == "nulls":
        return df.where(F.col(time_col).isNull())
    # A comparison of the bare column with a folded literal is pushed into the Parquet scan.
    bound = F.timestamp_micros(F.lit(cut))
    return df.where(F.col(time_col).isNull() | (F.col(time_col) < bound))


def earliest_rows(df: DataFrame, n: int, time_col: str = "click_time", bucket_seconds: int = 1) -> DataFrame:
    """A superset of the earliest ``n`` rows: whole time buckets up to the cut.

    Every row left out sorts after every row kept, so ranks computed on the
    result equal global ranks for its first ``n`` positions.
    """
    return apply_cutoff(df, prefix_cutoff(df, n, time_col, bucket_seconds), time_col)


def time_prefix(df: DataFrame, n: int, order: list[str] | None = None, time_col: str = "click_time",
                rank_col: str = "rank", num_buckets: int | None = None, prefilter: bool = True) -> DataFrame:
    """Rows ranked 1..n in time order (all rows when there are fewer), with their rank.

    ``prefilter=False`` skips the cutoff pass, for input already cut with
    ``apply_cutoff`` on a cheaper relation.
    """
    candidates = earliest_rows(df, n, time_col) if prefilter else df
    ranked = time_rank(candidates, order, time_col, rank_col, num_buckets)
    return ranked.where(F.col(rank_col) <= F.lit(n))


def time_split(df: DataFrame, train: int, gap: int, test: int, order: list[str] | None = None,
               time_col: str = "click_time", rank_col: str = "rank", split_col: str = "split",
               num_buckets: int | None = None, prefilter: bool = True) -> DataFrame:
    """Train is ranks 1..train; the next ``gap`` are skipped; test is the next ``test``.

    Later ranks are not returned.  ``split_col`` is ``'train'`` or ``'test'``.
    """
    if min(train, gap, test) < 0:
        raise ValueError("split sizes must not be negative")
    kept = time_prefix(df, train + gap + test, order, time_col, rank_col, num_buckets, prefilter)
    r = F.col(rank_col)
    label = (F.when(r <= F.lit(train), F.lit("train"))
              .when(r > F.lit(train + gap), F.lit("test")))
    out = kept.withColumn(split_col, label).where(F.col(split_col).isNotNull())
    return out.select(rank_col, split_col, *[c for c in out.columns if c not in (rank_col, split_col)])


def approx_time_split(df: DataFrame, train_fraction: float = 0.5, test_start: float = 0.7,
                      test_end: float = 0.78, time_col: str = "click_time", split_col: str = "split",
                      accuracy: int = 100_000) -> DataFrame:
    """Train/gap/test cut at approximate time quantiles, with no global rank.

    Null times count as earliest and go to train.  The cut times come from
    one distributed ``percentile_approx`` pass (rank error about
    1/``accuracy`` of the rows), so rows sharing a time always share a split
    and nothing is sorted globally.  Train is time < c1 (or null), test is
    c2 <= time < c3; c1 <= c2 <= c3.
    """
    if not 0 <= train_fraction <= test_start <= test_end <= 1:
        raise ValueError("fractions must satisfy 0 <= train <= test_start <= test_end <= 1")
    t = F.unix_micros(F.col(time_col))
    total, timed = df.agg(F.count(F.lit(1)), F.count(F.col(time_col))).first()
    nulls = total - timed
    cuts = None
    if timed:
        # A fraction of all rows, as a fraction of the timed rows behind the nulls.
        probs = [min(1.0, max(0.0, (p * total - nulls) / timed)) for p in (train_fraction, test_start, test_end)]
        cuts = df.agg(F.percentile_approx(t, probs, accuracy)).first()[0]
    if cuts is None:
        return df.select(F.lit("train").alias(split_col), *df.columns)
    c1, c2, c3 = cuts
    if test_end >= 1.0:
        c3 = None
    in_train = F.col(time_col).isNull() | (t < F.lit(c1))
    in_test = (t >= F.lit(c2)) & ((t < F.lit(c3)) if c3 is not None else F.lit(True))
    label = F.when(in_train, F.lit("train")).when(in_test, F.lit("test"))
    out = df.withColumn(split_col, label).where(F.col(split_col).isNotNull())
    return out.select(split_col, *df.columns)
