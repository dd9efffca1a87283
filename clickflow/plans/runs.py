"""Queries over the recorded run history tables ``model_runs`` and ``run_metrics``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import history
from clickflow.operators.evaluation import auc_summary, bootstrap_auc
from clickflow.plans import datasets, scoring
from clickflow.plans.retrain import gate_new_run, retrain_and_promote
from clickflow.session import scratch_path
from clickflow.sources.tables import read_table


def _history(spark, data_dir):
    return read_table(spark, data_dir, "model_runs"), read_table(spark, data_dir, "run_metrics")


def first_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, _ = _history(spark, data_dir)
    return history.is_first_run(runs)


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.best_run(*_history(spark, data_dir))


def best_run_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.metric_history(*_history(spark, data_dir))


def gate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.promotion_gate(*_history(spark, data_dir))


def replayed_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.promotion_replay(*_history(spark, data_dir))


def replayed_decisions_promoted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.promotion_replay_promoted_only(*_history(spark, data_dir))


def models_in_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.production_models(*_history(spark, data_dir))


def predecessor_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.two_sample_ttest(*_history(spark, data_dir))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.run_history_audit(*_history(spark, data_dir))


def logged_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest published model as a new run and append it to a history folder.

    The new run joins the published run's experiment and is gated against it.
    Returns the metric rows appended, read back from the history.
    """
    runs, metrics = _history(spark, data_dir)
    model = scoring.published_model(spark, data_dir)
    experiment = runs.where(F.col("run_id") == F.lit(model.run_id)).first()["experiment"]
    aucs = bootstrap_auc(scoring.scored_test(spark, data_dir, model)).collect()
    replicate_rows = spark.createDataFrame([(r["replicate"], r["auc"]) for r in aucs], "replicate int, auc double")
    summary = auc_summary(replicate_rows).first()
    run, run_metrics = history.new_run_rows(spark, experiment, model.model_type, replicate_rows,
                                            summary["auc_mean"], None)
    decision = gate_new_run(runs, metrics, run, run_metrics)
    if decision is not None and decision["p_value"] is not None:
        run_id, started = run.first()["run_id"], run.first()["started_at"]
        run, run_metrics = history.new_run_rows(spark, experiment, model.model_type, replicate_rows,
                                                summary["auc_mean"], decision["p_value"], run_id=run_id,
                                                started_at=started)
    out = scratch_path(spark, "history")
    history.append_run(run, run_metrics, out)
    _, logged = history.read_history(spark, out)
    return logged.select("run_id", "key", "step", "value")


def retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial datasets, then retrain, gate against ``ctr_daily`` and publish."""
    work = scratch_path(spark, "retrain")
    log = read_table(spark, data_dir, "click_log")
    datasets.build_initial_datasets(log, f"{work}/datasets")
    runs, metrics = _history(spark, data_dir)
    return retrain_and_promote(spark, f"{work}/datasets", runs, metrics, f"{work}/history", f"{work}/models")

