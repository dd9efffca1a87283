"""Time-ordered views of the click log and the dataset build jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.ranking import approx_time_split, time_prefix, time_rank, time_split
from clickflow.plans import datasets
from clickflow.schemas import CLICK_LOG_COLUMNS, DATASET_COLUMNS, FEATURES, STAGED_COLUMNS
from clickflow.session import scratch_path
from clickflow.sources.tables import read_table


def _log(spark, data_dir):
    return read_table(spark, data_dir, "click_log").select(*CLICK_LOG_COLUMNS)


def ranked_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_rank(_log(spark, data_dir))


def split_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_split(_log(spark, data_dir), datasets.TRAIN_ROWS, datasets.GAP_ROWS, datasets.TEST_ROWS)


def scaled_split_of_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows of the log at sizes in proportion to it."""
    log = _log(spark, data_dir)
    return time_split(log, *datasets.scaled_sizes(log.count()))


def prefix_of_log(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = datasets.REFRESH_ROWS
    if rows > datasets.TRAIN_ROWS + datasets.GAP_ROWS:
        raise ValueError("the training prefix would reach the test range")
    return time_prefix(_log(spark, data_dir), rows)


def quantile_split_of_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_time_split(_log(spark, data_dir))


def initial_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the one-off build into a fresh folder; return train and test read back."""
    out = scratch_path(spark, "datasets")
    return datasets.build_initial_datasets(_log(spark, data_dir), out).select(*DATASET_COLUMNS, "split")


def refresh_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily rebuild into a fresh folder; return the new train set read back."""
    out = scratch_path(spark, "datasets")
    return datasets.refresh_training_set(_log(spark, data_dir), out)


def split_scoped_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = datasets.build_split_scoped_datasets(_log(spark, data_dir))
    return out.select("rank", "split", *STAGED_COLUMNS, "day_of_week", "hour", *FEATURES[6:])
