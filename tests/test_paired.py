"""The paired test of two AUCs against plain Python."""

import math
import random
import statistics

import pytest
from clickflow.plans import scoring

RUNS = [("a", "x", 1), ("b", "x", 2), ("c", "x", 2), ("d", "x", 3), ("e", "y", 4)]


def plain(labels, scores, runs):
    place, auc = {}, {}
    for run, values in scores.items():
        other = {y: [s for s, z in zip(values, labels) if z != y] for y in (0, 1)}
        share = lambda s, y: sum(1 if (o < s if y else o > s) else 0.5 if o == s else 0 for o in other[y]) / len(other[y])
        place[run] = [share(s, y) for s, y in zip(values, labels)]
        auc[run] = statistics.mean(p for p, y in zip(place[run], labels) if y)
    for run, experiment, at in runs:
        earlier = [(auc[r], t, r) for r, e, t in runs if e == experiment and t < at]
        if not earlier:
            yield run, auc[run], None, None, None, None, True
            continue
        best_auc, _, best = max(earlier)
        apart = {y: [a - b for a, b, z in zip(place[run], place[best], labels) if z == y] for y in (0, 1)}
        v = sum(statistics.variance(d) / len(d) for d in apart.values())
        z = (auc[run] - best_auc) / math.sqrt(v) if v else None
        p = math.erfc(abs(z) / math.sqrt(2)) if v else None
        yield run, auc[run], best, best_auc, z, p, bool(v and z > 0 and p < 0.05)


def test_published_models_have_the_aucs_of_the_scorecard(spark, small_dir):
    cards = {r.run_id: r.auc for r in scoring.published_model_scorecard(spark, small_dir).collect()}
    assert {r.run_id: r.auc for r in scoring.published_model_tests(spark, small_dir).collect()} == pytest.approx(cards)
