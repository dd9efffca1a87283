"""Model inputs, fitting, and scoring.

A linear model is kept as its coefficients and scored as a plain column
expression, ``1 / (1 + exp(-(intercept + sum(w * x))))``, so scoring stays in
generated JVM code and a row with any null feature gets a null probability.
A saved model carries its feature list, its weekday convention and its
threshold, so serving can never feed features in another order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.calendar import SUNDAY_FIRST
from clickflow.schemas import FEATURES, INTERCEPT, LABEL
from clickflow.session import scratch_path


def model_inputs(df: DataFrame, features: list[str] = FEATURES, label: str | None = LABEL,
                 keep: list[str] = ()) -> DataFrame:
    """The named features in model order, then the label; identifiers and raw time dropped."""
    cols = list(keep) + list(features) + ([label] if label else [])
    return df.select(*cols)


def drop_null_rows(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Keep rows whose features and label are all set; kept rows are unchanged."""
    return df.na.drop("any", subset=list(features) + [label])


@dataclass
class LinearClickModel:
    """A binary logistic model over named raw features."""

    intercept: float
    coefficients: dict[str, float]
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    weekday: str = SUNDAY_FIRST
    threshold: float = 0.5
    run_id: str | None = None
    model_type: str = "logistic_regression"

    def margin(self) -> Column:
        out = F.lit(float(self.intercept))
        for name in self.features:
            out = out + F.lit(float(self.coefficients[name])) * F.col(name).cast("double")
        return out

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def transform(self, df: DataFrame, output: str = "probability") -> DataFrame:
        return df.withColumn(output, self.probability())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one small JSON document below ``path`` (overwrite)."""
        doc = {"model_type": self.model_type, "run_id": self.run_id, "intercept": self.intercept,
               "features": self.features, "coefficients": [self.coefficients[f] for f in self.features],
               "weekday": self.weekday, "threshold": self.threshold}
        spark.createDataFrame([(json.dumps(doc),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearClickModel":
        return cls.parse(spark.read.text(path).first()[0])

    @classmethod
    def parse(cls, text: str) -> "LinearClickModel":
        doc = json.loads(text)
        return cls(intercept=doc["intercept"], coefficients=dict(zip(doc["features"], doc["coefficients"])),
                   features=list(doc["features"]), weekday=doc["weekday"], threshold=doc["threshold"],
                   run_id=doc.get("run_id"), model_type=doc.get("model_type", "logistic_regression"))


def predicted_label(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, 0 otherwise, null for null."""
    return F.when(probability.isNull(), F.lit(None).cast("int")).when(probability > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def latest_published_run(runs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """The FINISHED run with the latest start among runs that published coefficients (one row)."""
    published = coefficients.select("run_id").distinct()
    finished = runs.where(F.col("status") == F.lit("FINISHED")).join(published, "run_id", "left_semi")
    latest = Window.orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    return (finished.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
                    .select("run_id", "experiment", "started_at"))


def coefficient_sets(coefficients: DataFrame, run_ids: DataFrame | None = None,
                     missing_is_zero: bool = False) -> dict[str, LinearClickModel]:
    """Published coefficient sets as models, one per run (copies of a row count once).

    A set that lacks a feature is an error, unless ``missing_is_zero``.
    """
    rows = coefficients.select("run_id", "feature", "coefficient").distinct()
    if run_ids is not None:
        rows = rows.join(run_ids.select("run_id"), "run_id", "left_semi")
    by_run: dict[str, dict[str, float]] = {}
    for r in rows.collect():
        by_run.setdefault(r["run_id"], {})[r["feature"]] = r["coefficient"]
    models = {}
    for run_id, coefs in by_run.items():
        intercept = coefs.pop(INTERCEPT, 0.0)
        missing = [f for f in FEATURES if f not in coefs]
        if missing_is_zero:
            coefs.update(dict.fromkeys(missing, 0.0))
        elif missing:
            raise ValueError(f"run {run_id} lacks coefficients for {missing}")
        models[run_id] = LinearClickModel(intercept=intercept, coefficients=coefs, run_id=run_id)
    return models


def latest_published_model(runs: DataFrame, coefficients: DataFrame) -> LinearClickModel:
    latest = latest_published_run(runs, coefficients)
    models = coefficient_sets(coefficients, latest)
    if not models:
        raise ValueError("no finished run has published coefficients")
    return next(iter(models.values()))


def _require_two_classes(rows: DataFrame, label: str) -> int:
    n, classes = rows.agg(F.count(F.lit(1)), F.countDistinct(F.col(label))).first()
    if classes < 2:
        raise ValueError(f"training rows hold {classes} class(es) of {label}; a classifier needs both")
    return n


def _newton_sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Log loss of a task's rows at ``weights`` (intercept last), its gradient and its matrix of second derivatives."""
    d = len(weights)
    loss, slope, curve = 0.0, np.zeros(d), np.zeros((d, d))
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        x, y = np.column_stack([*columns[:-1], np.ones(batch.num_rows)]), columns[-1]
        margin = x @ weights
        p = np.exp(-np.logaddexp(0, -margin))
        loss += np.sum(np.logaddexp(0, margin) - y * margin)
        slope += (p - y) @ x
        curve += x.T @ (x * (p * np.exp(-np.logaddexp(0, margin)))[:, None])
    totals = np.concatenate([[loss], slope, curve.ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["place", "total"])


def fit_logistic(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL, c: float = 1.0,
                 max_iter: int = 500, tol: float = 1e-12, start: LinearClickModel | None = None) -> LinearClickModel:
    """L2-penalized logistic regression on raw features, intercept unpenalized.

    Minimizes ``sum(log loss) + ||w||^2 / (2c)`` by Newton's method: every pass over the rows gives the loss, its
    gradient and its curvature, a matrix of the features' number, and the driver solves for the next weights.  A step
    that raises the loss is halved.  It takes about ten passes, whatever the features' scales, and ends when
    a step promises less than ``tol`` of the loss.  Rows with a null feature or label are dropped first; a single
    class fails the fit.  Save ``train`` first if it is costly to compute.  From the model of nearly the same rows as
    ``start``, say of the day before, fewer passes lead to the same result.
    """
    rows = drop_null_rows(train, features, label).select(*(F.col(f).cast("double").alias(f) for f in [*features, label]))
    _require_two_classes(rows, label)
    d = len(features) + 1
    penalty = np.append(np.full(d - 1, 1 / c), 0.0)

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = rows.mapInArrow(partial(_newton_sums, weights=weights), "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
        totals = np.array([r.total for r in sums.orderBy("place").collect()])
        return (totals[0] + penalty @ weights**2 / 2, totals[1:d + 1] + penalty * weights, totals[d + 1:].reshape(d, d) + np.diag(penalty))

    weights = np.array([*(start.coefficients[f] for f in features), start.intercept]) if start else np.zeros(d)
    loss, slope, curve = measure(weights)
    step = None
    for _ in range(max_iter):
        if step is None:
            scale = 1 / np.sqrt(np.maximum(np.diag(curve), 1e-300))
            step = -scale * np.linalg.lstsq(curve * np.outer(scale, scale), scale * slope, rcond=1e-15)[0]
        if -(slope @ step) <= tol * loss:
            weights = weights + step
            break
        trial = measure(weights + step)
        if trial[0] > loss:
            step = step / 2
            continue
        weights, (loss, slope, curve), step = weights + step, trial, None
    return LinearClickModel(intercept=float(weights[-1]), coefficients=dict(zip(features, map(float, weights))), features=list(features))


@dataclass
class ForestClickModel:
    """A fitted MLlib random forest with its feature list."""

    pipeline: PipelineModel
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    weekday: str = SUNDAY_FIRST
    threshold: float = 0.5
    run_id: str | None = None
    model_type: str = "random_forest"

    def transform(self, df: DataFrame, output: str = "probability") -> DataFrame:
        """Probability of class 1; rows with a null feature get null."""
        complete = F.lit(True)
        for f in self.features:
            complete = complete & F.col(f).isNotNull()
        cols = df.columns
        tagged = df.withColumn("_complete", complete)
        scored = self.pipeline.transform(tagged.where("_complete")).withColumn(
            output, vector_to_array(F.col("_rf_probability"))[1]).select(*cols, output)
        rest = tagged.where(~F.col("_complete")).select(*cols, F.lit(None).cast("double").alias(output))
        return scored.unionByName(rest)

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        doc = {"model_type": self.model_type, "run_id": self.run_id, "features": self.features,
               "weekday": self.weekday, "threshold": self.threshold}
        spark.createDataFrame([(json.dumps(doc),)], "model string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestClickModel":
        doc = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(pipeline=PipelineModel.load(f"{path}/pipeline"), features=list(doc["features"]),
                   weekday=doc["weekday"], threshold=doc["threshold"], run_id=doc.get("run_id"))


def fit_random_forest(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL,
                      num_trees: int = 100, max_depth: int = 12, max_bins: int = 64,
                      seed: int = 29, max_memory_mb: int = 256) -> ForestClickModel:
    """Random forest: Gini impurity, sqrt(features) per split, deep trees, fixed seed.

    MLlib bins continuous features (``max_bins``) and caps depth at 30, so
    trees are deep but not unlimited.  Node statistics are aggregated in
    rounds bounded by ``max_memory_mb``, so deeper trees cost time, not heap.

    The model is saved and loaded again: a freshly fitted one carries its training
    summary, and with it the session, into every task that scores.
    """
    rows = drop_null_rows(train, features, label)
    _require_two_classes(rows, label)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_rf_features")
    forest = RandomForestClassifier(featuresCol="_rf_features", labelCol="_rf_label", numTrees=num_trees,
                                    impurity="gini", featureSubsetStrategy="sqrt", maxDepth=max_depth,
                                    maxBins=max_bins, seed=seed, maxMemoryInMB=max_memory_mb,
                                    probabilityCol="_rf_probability", rawPredictionCol="_rf_raw",
                                    predictionCol="_rf_prediction")
    data = rows.select(*features, F.col(label).cast("double").alias("_rf_label"))
    path = scratch_path(train.sparkSession, "forest")
    Pipeline(stages=[assembler, forest]).fit(data).write().save(path)
    return ForestClickModel(pipeline=PipelineModel.load(path), features=list(features))


def load_model(spark: SparkSession, path: str, model_type: str = "logistic_regression"):
    """Load a saved model of the given type; fails when there is none at ``path``."""
    kinds = {kind.model_type: kind for kind in (LinearClickModel, ForestClickModel)}
    return kinds[model_type].load(spark, path)
