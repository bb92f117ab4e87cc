"""Mined negatives against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, low string"


def expected(rows: list[tuple]) -> list[tuple]:
    found = []
    for a, x, own in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, label) for i, y, label in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == own][:5]:
            near = [(-t, n) for t, n, label in scored if label != own and 50 * -s <= 100 * -t <= 95 * -s][:3]
            found += [(a, p, k + 1, n, -s, t) for k, (t, n) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("cell", [8192, 40])
def test_negatives_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell // 4)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(20)], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(60)]  # copies of one vector: equal scores
    rows += [(400 + i, [0.5, -0.25], 2) for i in range(11)] + [(420, [0.0] * 20, 0), (430, [1.0] * 20, 7)]
    odd = [(10, None, 1), (20, [1.0, None], 1), (30, [float("nan")] * 20, 1), (40, [float("inf")] * 20, 1), (50, [1.0] * 20, None),
           (None, [1.0] * 20, 1), (60, [], 1)]
    rows = [r for r in rows if r[0] not in {o[0] for o in odd}]
    table = spark.createDataFrame([(*r, "s", "l") for r in [*rows, *odd, rows[3]]], SCHEMA).repartition(3)
    found = hard_negatives.mine(hard_negatives.vectors(table), F.col("vec_id") % 10 == 0)
    whole = [(i, np.floor(256 * np.array(x, np.float32).astype(float)).astype(int).tolist(), label) for i, x, label in rows]
    assert sorted(tuple(r) for r in found.collect()) == expected(whole)


def test_index_leaves_out_what_norms_cover():
    rows = np.random.default_rng(1).normal(0, 1, (200, 64)) * np.geomspace(1, 0.01, 64)
    index, queries = hard_negatives.NormIndex(rows, 0.5), rows[:20] + 0.1
    exact, scores = queries @ rows.T, index.scores(queries)
    reached = exact >= 0.5 * np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(rows, axis=1)
    assert np.allclose(scores[reached], exact[reached]) and (scores[~reached] == -np.inf).all()
    assert index.indexed.max() < 8  # of eight steps


def test_empty_table(spark):
    assert hard_negatives.mine(hard_negatives.vectors(spark.createDataFrame([], SCHEMA)), F.col("vec_id") % 10 == 0).isEmpty()
