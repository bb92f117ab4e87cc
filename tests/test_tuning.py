"""Cells, the models trained on them, grid searches and saved votes."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabulon.models import cells as cell_table
from tabulon.models import  trees
from tabulon.models.cells import Cells, cells_of
from tabulon.models.classifiers import decision_tree, prob_one
from tabulon.models.trees import BoostingOfCells, ForestOfCells, boosting_scores, forest_scores, grow


def made_up(n: int = 400, folds: int = 4, seed: int = 5) -> Cells:
    """Cells of made-up rows: class 1 is likelier the higher the first feature and the lower the third."""
    random = np.random.default_rng(seed)
    codes = np.unique(random.integers(0, [8, 3, 5], (n, 3)), axis=0)
    rows = random.integers(0, 6, (len(codes), folds))
    rows[:, 0] += 1
    ones = random.binomial(rows, (0.1 + 0.1 * codes[:, 0] * (codes[:, 2] < 3))[:, None])
    return Cells(codes, codes.astype(float), rows, ones, [np.arange(m) + 0.5 for m in codes.max(0)])


def table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, x array<double>, label double, fold int").withColumn("features", array_to_vector("x"))


def test_cells_hold_every_row_once(spark, monkeypatch):
    random = np.random.default_rng(1)
    rows = [(i, [float(i % 3), float(random.normal())], float(i % 2), i % 5) for i in range(500)]
    found = cells_of(table(spark, rows).repartition(3), "fold")
    assert found.rows.sum(0).tolist() == [100] * 5 and found.ones.sum() == 250
    assert found.edges[0].tolist() == [0.5, 1.5] and len(found.codes) > 100
    for code, value in zip(found.codes, found.values):
        assert [int((edges < v).sum()) for edges, v in zip(found.edges, value)] == code.tolist()
    monkeypatch.setattr(cell_table, "MOST_CELLS", 60)
    coarse = cells_of(table(spark, rows), "fold")
    assert len(coarse.codes) <= 60 and coarse.rows.sum() == 500


def test_cells_need_rows(spark):
    with pytest.raises(ValueError):
        cells_of(table(spark, []))


def best_split(codes, rows, ones, at, min_leaf):
    """Lowest Gini impurity over all splits of one node, by trying each."""
    def impurity(own):
        n, k = rows[own].sum(), ones[own].sum()
        return 2 * k * (n - k) / n if n else 0.0

    found = []
    for feature, code in product(range(codes.shape[1]), range(codes.max())):
        low, high = [i for i in at if codes[i, feature] <= code], [i for i in at if codes[i, feature] > code]
        if rows[low].sum() >= min_leaf and rows[high].sum() >= min_leaf:
            found.append(impurity(low) + impurity(high))
    return min(found, default=None)


@pytest.mark.parametrize("min_leaf", [1, 10])
def test_trees_take_the_best_split_everywhere(min_leaf):
    cells = made_up()
    rows, ones = cells.without(1)
    tree = grow(cells.codes, rows[None], ones[None], 3, min_leaf, None, np.random.default_rng(0))
    members = {0: list(range(len(rows)))}
    for node in range(len(tree.rows)):
        at = members[node]
        best = best_split(cells.codes, rows, ones, at, min_leaf)
        if tree.feature[node] < 0:
            assert best is None or ones[at].sum() in (0, rows[at].sum()) or rows[at].sum() < 2 * min_leaf
            assert all(tree.place[0, i] == node for i in at)
            continue
        right = cells.codes[at, tree.feature[node]] > tree.code[node]
        parts = members[tree.left[node]], members[tree.left[node] + 1] = [[i for i, r in zip(at, right) if r == side] for side in (False, True)]
        own = sum(2 * ones[p].sum() * (rows[p].sum() - ones[p].sum()) / rows[p].sum() for p in parts)
        assert own == pytest.approx(best)


def test_smaller_forests_are_within_the_largest():
    cells = made_up()
    found = {(s, n): a for s, n, a in forest_scores(cells, 2, 1, 1, (2, 9), (4, 12))}
    alone = {(s, n): next(a for _, _, a in forest_scores(cells, 2, 1, 1, (s,), (n,))) for s, n in ((2, 12), (9, 12))}
    assert set(found) == set(product((2, 9), (4, 12)))
    assert all(found[key] == a for key, a in alone.items())


def test_rows_below_a_cut_share_its_chance():
    cells = made_up()
    whole, cut = (ForestOfCells(1, 1, s, 5).fit_cells(cells) for s in (2, 30))
    assert (whole.feature >= 0).sum() > (cut.feature >= 0).sum() > 0
    rows, ones = cells.without(None)
    assert (cut.chance(cells.values) * rows).sum() == pytest.approx(ones.sum())  # each tree keeps the total


def test_early_rounds_are_a_model_of_their_own():
    cells = made_up()
    settings = {"rate": 0.2, "max_depth": 3, "min_leaf": 5, "n_features": 3}
    both = list(boosting_scores(cells, [0], (5, 20), **settings))
    assert both[0] == next(boosting_scores(cells, [0], (5,), **settings)) and [b[1] for b in both] == [5, 20]
    rows, ones = cells.without(None)

    def loss(rounds):
        chance = BoostingOfCells(rounds, 0.2, 3, 5, 3).fit_cells(cells).chance(cells.values)
        return -(ones * np.log(chance) + (rows - ones) * np.log(1 - chance)).sum()

    assert loss(40) < loss(10) < loss(1)


def test_large_forest_is_grown_by_several_tasks(monkeypatch):
    random = np.random.default_rng(5)
    codes = np.unique(random.integers(0, 6, (200, 3)), axis=0)
    rows = random.integers(1, 9, (len(codes), 1))
    cells = Cells(codes, codes.astype(float), rows, rows * (codes[:, :1] > 2), [np.arange(5) + 0.5] * 3)
    monkeypatch.setattr(trees, "TASK", 4 * len(codes))
    forest = ForestOfCells(2, n_trees=10, bootstrap=True)
    parts = forest.parts(cells)
    assert [part.n_trees for part, _ in parts] == [4, 4, 2]
    models = [part.fit_cells(cells) for part, _ in parts]
    whole = forest.joined(models, cells)
    votes = sum(len(m.roots) * m.chance(cells.values) for m in models) / 10
    assert len(whole.roots) == 10 and np.allclose(whole.chance(cells.values), votes)
