"""Similar films against SQL, and cut-offs against plain counts."""

from __future__ import annotations

import pytest

from tabulon.plans import modeling
from tests.conftest import data_root


def test_cut_offs_count_every_score(spark):
    scores = [(i, i % 2, p) for i, p in enumerate([0.0, 0.05, 0.051, 0.5, 0.55, 0.99, 1.0, 0.3])]
    found = {r.percent: r for r in modeling.threshold_report(spark.createDataFrame(scores, "PassengerId long, Survived long, prob_1 double")).collect()}
    assert sorted(found) == list(range(0, 101, 5))
    for percent, r in found.items():
        tp, fp = (sum(p > percent / 100 and s == label for _, s, p in scores) for label in (1, 0))
        assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, 4 - tp, 4 - fp)
        assert r.precision == (tp / (tp + fp) if tp + fp else None) and r.recall == tp / 4


def test_threshold_report_beats_the_commoner_label(spark, tmp_path):
    rows = {r.percent: r for r in modeling.survival_threshold_report(spark, data_root("sf0.01"), str(tmp_path), n_trees=20).collect()}
    half, n = rows[50], spark.read.parquet(f"{tmp_path}/scores").count()
    assert half.tp + half.fp + half.fn + half.tn == n
    assert (half.tp + half.tn) / n >= max(half.tp + half.fn, half.fp + half.tn) / n + 0.05
