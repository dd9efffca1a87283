"""Training and test datasets from the raw click log.

* ``build_initial_datasets``: the one-off build.  Stage the log as Parquet,
  count features over the whole staged log, then cut time-ordered train and
  test sets.  (Counting before cutting lets later clicks inform the training
  counts; ``build_split_scoped_datasets`` is the leak-free alternative.)
* ``refresh_training_set``: the daily rebuild.  Stage the log, take its
  earliest N clicks and count features within them only; the test set is
  left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.counts import count_features
from clickflow.operators.ranking import apply_cutoff, prefix_cutoff, time_prefix, time_split
from clickflow.schemas import DATASET_COLUMNS, STAGED_COLUMNS, TIME_ORDER
from clickflow.sources.parquet import DEFAULT_PARTITIONS, read_dataset, saved, write_dataset

TRAIN_ROWS = 500_000
GAP_ROWS = 200_000
TEST_ROWS = 80_000
REFRESH_ROWS = 700_000


def scaled_sizes(rows: int) -> tuple[int, int, int]:
    """Train, gap and test sizes at 50%, 20% and 8% of a log, so that a log of any size has test rows."""
    train, test_start, test_end = (rows * percent // 100 for percent in (50, 70, 78))
    return train, test_start - train, test_end - test_start


def staged_order(df: DataFrame) -> list[str]:
    return [c for c in TIME_ORDER if c in df.columns]


def stage_clicks(clicks: DataFrame, path: str, num_partitions: int | None = DEFAULT_PARTITIONS,
                 extra: list[str] | None = None) -> DataFrame:
    """Write the clicks without ``attributed_time`` as Parquet and read them back."""
    write_dataset(clicks.select(*(extra or []), *STAGED_COLUMNS), path, num_partitions)
    return read_dataset(clicks.sparkSession, path)


def featurized_split(clicks: DataFrame, train: int = TRAIN_ROWS, gap: int = GAP_ROWS, test: int = TEST_ROWS,
                     strategy: str = "apart") -> DataFrame:
    """Ranked train and test rows with features counted over all of ``clicks``.

    Only the front of the log is ranked: a cut time found on the time column
    alone filters the rows at the scan.  Counts still cover the whole log.
    The kept rows are ranked and saved first; with the window plan the windows run over
    the whole log and the cut follows.  Ranks follow the time order of the clicks' own columns.
    """
    order = staged_order(clicks)
    if strategy == "window":
        cut = prefix_cutoff(clicks, train + gap + test)
        featurized = count_features(clicks, strategy="window")
        return time_split(apply_cutoff(featurized, cut), train, gap, test, order=order, prefilter=False)
    ranked = saved(time_split(clicks, train, gap, test, order=order), "ranked")
    return count_features(ranked, strategy=strategy, over=clicks)


def dataset_columns(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    return df.select(*extra, *DATASET_COLUMNS)


def build_initial_datasets(clicks: DataFrame, out_dir: str, train: int = TRAIN_ROWS, gap: int = GAP_ROWS,
                           test: int = TEST_ROWS, num_partitions: int | None = DEFAULT_PARTITIONS,
                           strategy: str = "apart") -> DataFrame:
    """Stage, featurize over the whole log, split; overwrite ``train`` and ``test``.

    Layout below ``out_dir``: ``staged/``, ``train/``, ``test/``.  The split
    rows (at most train + gap + test of them) are persisted once so that both
    writes reuse one feature computation; every write overwrites, so a rerun
    after a failure never appends.  Returns both splits read back, with
    ``split``.
    """
    spark = clicks.sparkSession
    staged = stage_clicks(clicks, f"{out_dir}/staged", num_partitions)
    rows = featurized_split(staged, train, gap, test, strategy).persist()
    try:
        for name in ("train", "test"):
            part = rows.where(F.col("split") == F.lit(name))
            write_dataset(dataset_columns(part), f"{out_dir}/{name}", num_partitions)
    finally:
        rows.unpersist()
    return read_splits(spark, out_dir)


def read_splits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The train and test datasets below ``out_dir`` as one frame with ``split``."""
    train = read_dataset(spark, f"{out_dir}/train").select(*DATASET_COLUMNS).withColumn("split", F.lit("train"))
    test = read_dataset(spark, f"{out_dir}/test").select(*DATASET_COLUMNS).withColumn("split", F.lit("test"))
    return train.unionByName(test)


def refresh_training_set(clicks: DataFrame, out_dir: str, rows: int = REFRESH_ROWS,
                         train: int = TRAIN_ROWS, gap: int = GAP_ROWS,
                         num_partitions: int | None = DEFAULT_PARTITIONS, strategy: str = "apart") -> DataFrame:
    """Stage, take the earliest ``rows`` clicks, featurize within them, overwrite ``train``.

    Refuses (before writing anything) a prefix longer than ``train + gap``,
    which would reach into the test range of the initial split.  The test
    dataset is not touched.  Returns the new training set read back.
    """
    if rows > train + gap:
        raise ValueError(f"a training prefix of {rows} rows would reach the test range (limit {train + gap})")
    staged = stage_clicks(clicks, f"{out_dir}/staged", num_partitions)
    prefix = saved(time_prefix(staged, rows, order=staged_order(staged)).drop("rank"), "prefix")
    featurized = count_features(prefix, strategy=strategy)
    write_dataset(dataset_columns(featurized), f"{out_dir}/train", num_partitions)
    return read_dataset(clicks.sparkSession, f"{out_dir}/train").select(*DATASET_COLUMNS)


def build_split_scoped_datasets(clicks: DataFrame, train: int = TRAIN_ROWS, gap: int = GAP_ROWS,
                                test: int = TEST_ROWS, strategy: str = "apart") -> DataFrame:
    """Train and test rows whose counts are taken within their own split only.

    Nothing from the gap or from later clicks reaches a training count.
    Ranks follow the time order of all of the clicks' columns; only the rows
    of the three ranges are featurized.
    """
    order = staged_order(clicks)
    ranked = saved(time_split(clicks, train, gap, test, order=order), "ranked")
    return count_features(ranked, scope=("split",), strategy=strategy)

