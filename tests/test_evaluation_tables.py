"""The evaluation chain on real click rows against plain Python (hashlib draws, pairwise AUC)."""

import hashlib
import math

import numpy as np
import pytest


from clickflow.operators.evaluation import POISSON_THRESHOLDS, bootstrap_auc, roc_auc
from clickflow.plans import datasets, scoring
from clickflow.schemas import CLICK_LOG_COLUMNS, FEATURES
from clickflow.sources.tables import read_table


def _pairwise_auc(labels, scores, weights):
    pos = [(s, w) for l, s, w in zip(labels, scores, weights) if l == 1 and w > 0]
    neg = [(s, w) for l, s, w in zip(labels, scores, weights) if l == 0 and w > 0]
    if not pos or not neg:
        return None
    num = sum(wp * wn * (1.0 if sp > sn else 0.5 if sp == sn else 0.0) for sp, wp in pos for sn, wn in neg)
    return num / (sum(w for _, w in pos) * sum(w for _, w in neg))


def _weight(b, rank):
    u = int(hashlib.md5(f"29:{b}:{rank}".encode()).hexdigest()[:8], 16)
    return sum(u >= t for t in POISSON_THRESHOLDS)


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    log = read_table(spark, small_dir, "click_log").select(*CLICK_LOG_COLUMNS)
    split = datasets.featurized_split(log, 3000, 1000, 1500)
    model = scoring.published_model(spark, small_dir)
    test = split.where("split = 'test'")
    out = model.transform(test).select("rank", "is_attributed", "probability", *FEATURES).persist()
    yield out, model
    out.unpersist()


def test_probabilities_follow_the_coefficients(scored):
    df, model = scored
    rows = df.collect()
    assert len(rows) == 1500
    assert sorted(r["rank"] for r in rows) == list(range(4001, 5501))
    for r in rows[:200]:
        if any(r[f] is None for f in FEATURES):
            assert r["probability"] is None
            continue
        margin = model.intercept + sum(model.coefficients[f] * r[f] for f in FEATURES)
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-12)


def test_exact_and_bootstrap_auc_match_plain_python(scored):
    df, _ = scored
    rows = [r for r in df.collect() if r["probability"] is not None and r["is_attributed"] is not None]
    labels = [r["is_attributed"] for r in rows]
    scores = [r["probability"] for r in rows]
    ranks = [r["rank"] for r in rows]
    assert roc_auc(df).first()["auc"] == pytest.approx(_pairwise_auc(labels, scores, [1] * len(rows)), abs=1e-12)
    got = {r["replicate"]: r["auc"] for r in bootstrap_auc(df).collect()}
    assert sorted(got) == list(range(100))
    for b in (0, 1, 37, 99):
        weights = [_weight(b, k) for k in ranks]
        want = _pairwise_auc(labels, scores, weights)
        assert got[b] == pytest.approx(want, abs=1e-12)
    assert np.isfinite(np.mean([v for v in got.values() if v is not None]))


def test_bootstrap_weights_match_hashlib(spark, scored):
    from clickflow.operators.evaluation import bootstrap_weights
    df, _ = scored
    got = {(r["rank"], r["replicate"]): r["weight"] for r in bootstrap_weights(df.select("rank").limit(30)).collect()}
    for (rank, b), w in got.items():
        assert w == _weight(b, rank)
    ranks = {r for r, _ in got}
    for rank in ranks:
        for b in range(100):
            assert ((rank, b) in got) == (_weight(b, rank) > 0)
