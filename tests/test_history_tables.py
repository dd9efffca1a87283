"""History queries on the recorded run tables against a plain-Python replay."""

import math
import os

import pandas as pd
import pytest
from clickflow.plans import runs as run_queries

FOLDERS = ["sf0.001", "odd"]


def _load(data_dir):
    runs = pd.read_parquet(f"{data_dir}/model_runs.parquet")
    metrics = pd.read_parquet(f"{data_dir}/run_metrics.parquet").drop_duplicates()
    return runs, metrics


def _stats(metrics):
    out = {}
    for run_id, g in metrics[metrics.key == "roc_auc"].groupby("run_id"):
        v = g.value.to_numpy()
        out[run_id] = (len(v), float(v.mean()), float(v.var(ddof=1)) if len(v) > 1 else None)
    return out


def _means(metrics):
    return metrics[metrics.key == "roc_auc_mean"].groupby("run_id").value.max().to_dict()


def _best(candidates, means):
    def key(r):
        m = means.get(r.run_id)
        return (m is not None, m if m is not None else -math.inf, r.started_at, r.run_id)
    return max(candidates, key=key) if candidates else None


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def test_audit_counts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = pd.read_parquet(f"{data_dir}/run_metrics.parquet")
    repeats = raw.duplicated().groupby(raw.run_id).sum().to_dict()
    got = {r["run_id"]: r["repeated_rows"] for r in run_queries.history_audit(spark, data_dir).collect()}
    for run_id, n in repeats.items():
        assert got[run_id] == n
