"""Scoring each record by the newest model at its arrival.

Retraining publishes a model into a folder named after the moment it takes effect.  The scorer looks into the folder
with every micro-batch, so a running stream takes up a new model without a restart.  Which model scores a record follows
from the record's own time, not from when it is scored: replaying a batch, or the whole topic, gives the same predictions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.calendar import SUNDAY_FIRST
from clickflow.operators.models import LinearClickModel
from clickflow.schemas import FEATURES
from clickflow.sources.parquet import path_exists

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def publish(spark: SparkSession, model: LinearClickModel, at: dt.datetime, root: str) -> None:
    """Make ``model`` the one that scores records from ``at`` (with a time zone) on; publish before such records are scored."""
    model.save(spark, f"{root}/published_at={(at - EPOCH) // dt.timedelta(microseconds=1)}")


@dataclass
class PublishedModels:
    """All models below ``root``, used like a single one; they must share features, weekday convention and threshold."""

    spark: SparkSession
    root: str
    features: tuple[str, ...] = tuple(FEATURES)
    weekday: str = SUNDAY_FIRST
    threshold: float = 0.5

    def between(self, first: int, last: int) -> list[tuple[int, LinearClickModel]]:
        """The models in effect at some moment from ``first`` to ``last``, in the order of their publication."""
        if not path_exists(self.spark, self.root):
            return []
        at = F.col("published_at").cast("bigint")
        rows = self.spark.read.text(self.root).where(at <= last).select(at.alias("at"), "value").orderBy(F.desc("at")).collect()
        until = next((n for n, r in enumerate(rows) if r.at <= first), len(rows))
        return [(r.at, LinearClickModel.parse(r.value)) for r in reversed(rows[:until + 1])]

    def transform(self, df: DataFrame, output: str = "probability") -> DataFrame:
        """Add the probability and the ``run_id`` of the model behind it; both are null before the first publication."""
        at = F.unix_micros("record_time")
        first, last = df.agg(F.min(at), F.max(at)).first()
        models = self.between(first, last) if last is not None else []
        if not models:
            return df.withColumns({output: F.lit(None).cast("double"), "run_id": F.lit(None).cast("string")})
        weights = F.array(*(F.struct(F.lit(m.run_id).alias("run_id"), F.array(*map(F.lit, (
            float(m.intercept), *(float(m.coefficients[f]) for f in self.features)))).alias("of")) for _, m in models))
        place = F.size(F.filter(F.array(*(F.lit(t) for t, _ in models)), lambda t: t <= F.col("_at")))
        chosen = df.withColumn("_at", at).withColumn("_model", F.get(weights, place - 1))
        margin = F.get("_model.of", F.lit(0))
        for n, feature in enumerate(self.features, start=1):
            margin = margin + F.get("_model.of", F.lit(n)) * F.col(feature).cast("double")
        return chosen.withColumns({output: 1 / (1 + F.exp(-margin)), "run_id": F.col("_model.run_id")}).drop("_at", "_model")
