"""Forests and boosted trees on weighted cells, scored at several sizes from one fit.

Trees grow level by level, many at once: histograms of rows and targets by node and bin give every
split. For labels of 0 and 1 the split that lowers Gini impurity most is also the one that lowers
variance most, so classification trees and the regression trees of boosting grow alike.

A forest without bootstrap contains the smaller ones: its first trees are a forest, too, and cutting
nodes of few rows gives the trees that a larger ``min_split`` would have grown. Likewise the first
rounds of boosting are a model of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tabulon.models.cells import MOST_BINS, Cells, cells_of, fit_on_cells
from tabulon.models.store import load_arrays, save_arrays

SEED = 17
#: Cells times trees that grow together, and that one task grows.
TOGETHER, TASK = 50_000, 1_000_000


@dataclass
class Grown:
    """Nodes of some trees, parents before children; ``feature`` is -1 in leaves, rows up to bin ``code``
    go ``left``, others to the node after it. ``place`` is the leaf of each cell, by tree."""

    parent: np.ndarray
    rows: np.ndarray
    target: np.ndarray
    feature: np.ndarray
    code: np.ndarray
    left: np.ndarray
    place: np.ndarray

    def shares(self, min_split: int = 2) -> np.ndarray:
        """Mean target of each node, or of the first one above it that has too few rows to be split."""
        kept = np.where((self.parent >= 0) & (self.rows[self.parent] < min_split), self.parent, np.arange(len(self.parent)))
        while (above := kept[kept] != kept).any():
            kept[above] = kept[kept[above]]
        return (self.target / np.maximum(self.rows, 1e-300))[kept]


def grow(codes: np.ndarray, rows: np.ndarray, target: np.ndarray, n_features: int, min_leaf: int,
         max_depth: int | None, random: np.random.Generator) -> Grown:
    """One tree for each row of ``rows`` and ``target``, the number of rows and sum of targets by cell.

    Every split tries ``n_features`` features, and more only until one is not constant in the node; the
    others cost nothing. Cells are kept in the order of their nodes, so that no level has to sort them.
    """
    n_trees, n_cells = rows.shape
    width, tried = codes.shape[1], min(n_features, codes.shape[1])
    columns, bins = codes.T.astype(np.uint8), codes.max(0) + 1
    packed = np.zeros((n_cells, -(-width // 8) * 8), np.uint8)
    packed[:, :width] = codes
    eights = packed.view(np.uint64).T.copy()
    place, level, start, depth = np.empty(n_trees * n_cells, np.int64), [], 0, 0
    own, cell = np.arange(n_trees * n_cells), np.tile(np.arange(n_cells), n_trees)
    weight, goal = rows.ravel().astype(float), target.ravel().astype(float)
    parent, size = np.full(n_trees, -1), np.full(n_trees, n_cells)

    while n := len(parent):
        node = np.repeat(np.arange(n), size)
        w, g = np.bincount(node, weight, n), np.bincount(node, goal, n)
        feature, code, left = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        live = (w >= 2 * min_leaf) & (g != 0) & (g != w) & (max_depth is None or depth < max_depth)
        own, cell, weight, goal, node = _leave(live, place, start + np.arange(n), own, cell, weight, goal, node)
        live, size = np.flatnonzero(live), size[live]
        if len(live):
            order = random.random((len(live), width)).argsort(1)
            varies = _varying(eights, cell, weight, size)[:, :width]
            first = np.take_along_axis(varies, order, 1).argmax(1)
            chosen = np.zeros_like(varies)
            np.put_along_axis(chosen, np.where((first < tried)[:, None], order[:, :tried], order[np.arange(len(live)), first][:, None]), True, 1)
            best, code_of = _best_splits(columns, bins, chosen & varies, cell, size, weight, goal, w[live], g[live], min_leaf)
            split = best >= 0
            feature[live[split]], code[live[split]] = best[split], code_of[split]
            left[live[split]] = start + n + 2 * np.arange(split.sum())
            own, cell, weight, goal, node = _leave(split, place, start + live, own, cell, weight, goal, node)
            live, size, best, code_of = live[split], size[split], best[split], code_of[split]
            right = packed.ravel()[cell * packed.shape[1] + best[node]] > code_of[node]
            order, size = _parted(right, node, size)
            own, cell, weight, goal = own[order], cell[order], weight[order], goal[order]
        level.append((parent, w, g, feature, code, left))
        parent, start, depth = np.repeat(live + start, 2), start + n, depth + 1
    return Grown(*map(np.concatenate, zip(*level)), place.reshape(n_trees, n_cells))


def _leave(live: np.ndarray, place: np.ndarray, name: np.ndarray, own: np.ndarray, cell: np.ndarray, weight: np.ndarray, goal: np.ndarray,
           node: np.ndarray) -> tuple[np.ndarray, ...]:
    """Note the ``place`` of cells whose node is not ``live``, by its ``name``; the others, nodes renumbered."""
    if live.all():
        return own, cell, weight, goal, node
    stays = live[node]
    done = np.flatnonzero(~stays)
    place[own[done]] = name[node[done]]
    kept = np.flatnonzero(stays)
    return own[kept], cell[kept], weight[kept], goal[kept], (np.cumsum(live) - 1)[node[kept]]


def _parted(right: np.ndarray, node: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts each node's cells that go left before those that go right, and the halves' sizes."""
    begins = np.cumsum(size) - size
    passed = np.cumsum(right) - right
    rights = np.bincount(node, right, len(size)).astype(np.int64)
    before = passed - passed[begins][node]
    to = np.where(right, (begins + size - rights)[node] + before, np.arange(len(node)) - before)
    order = np.empty_like(to)
    order[to] = np.arange(len(to))
    return order, np.stack([size - rights, rights], 1).ravel()


def _varying(eights: np.ndarray, cell: np.ndarray, weight: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which features take more than one code in rows of a node; ``eights`` holds eight codes in a number."""
    counted = weight > 0
    if not counted.all():
        node = np.repeat(np.arange(len(size)), size)[counted]
        cell, size = cell[counted], np.bincount(node, minlength=len(size))
    begins = np.cumsum(size) - size
    found = np.stack([np.bitwise_or.reduceat(own, begins) ^ np.bitwise_and.reduceat(own, begins) for own in (e[cell] for e in eights)], 1)
    return found.view(np.uint8) > 0


def _best_splits(columns: np.ndarray, bins: np.ndarray, tried: np.ndarray, cell: np.ndarray, size: np.ndarray, weight: np.ndarray,
                 goal: np.ndarray, w: np.ndarray, g: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature that splits each node best, -1 if none may, and the last code that goes left.

    ``tried`` tells the features to try by node, ``size`` the number of its cells. Nodes get sums for all bins of a
    feature; where they hold few cells, only for the bins that occur.
    """
    begins_at = np.cumsum(size) - size
    most, feature, code = np.full(len(w), -np.inf), np.full(len(w), -1), np.zeros(len(w), np.int64)
    for f, (column, width) in enumerate(zip(columns, bins)):
        nodes = np.flatnonzero(tried[:, f])
        if not len(nodes):
            continue
        n, held = len(nodes), size[nodes]
        node, own, heavy, hits = np.repeat(np.arange(n), held), cell, weight, goal
        if n < len(w):
            at = np.arange(len(node)) + np.repeat(begins_at[nodes] - np.cumsum(held) + held, held)
            own, heavy, hits = cell[at], weight[at], goal[at]
        key = node * width + column[own]
        if n * width <= 4 * len(key):
            below, below_g = (np.bincount(key, v, n * width).reshape(-1, width)[:, :-1].cumsum(1).ravel() for v in (heavy, hits))
            node, last = np.repeat(np.arange(n), width - 1), np.tile(np.arange(width - 1), n)
        else:
            key, entry = _in_order(key, np.arange(len(key)))
            ends = np.flatnonzero(np.append(key[1:] != key[:-1], True))
            node, last = np.divmod(key[ends], width)
            before = np.searchsorted(node, np.arange(n)) - 1
            sums = [np.append(v[entry].cumsum()[ends], 0) for v in (heavy, hits)]
            below, below_g = (v[:-1] - v[before][node] for v in sums)
        above, above_g = w[nodes][node] - below, g[nodes][node] - below_g
        fits = np.flatnonzero((below >= min_leaf) & (above >= min_leaf))
        if not len(fits):
            continue
        node, last, below, above = node[fits], last[fits], below[fits], above[fits]
        gain = below_g[fits]**2 / below + above_g[fits]**2 / above
        begins = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        top, first = np.full(n, -np.inf), np.zeros(n, np.int64)
        top[node[begins]] = np.maximum.reduceat(gain, begins)
        equal = np.flatnonzero(gain == top[node])[::-1]
        first[node[equal]] = last[equal]
        better = top > most[nodes]
        most[nodes[better]], feature[nodes[better]], code[nodes[better]] = top[better], f, first[better]
    return feature, code


def _in_order(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays ordered by key, then value."""
    bits = int(value.max()).bit_length()
    both = np.sort(key << bits | value)
    return both >> bits, both & ((1 << bits) - 1)


def forest_parts(cells: Cells, fold: int | None, n_trees: int, n_features: int, min_leaf: int,
                 random: np.random.Generator, bootstrap: bool = False) -> Iterator[Grown]:
    """A forest without depth limit, some trees at a time; with ``bootstrap``, each tree learns from rows
    drawn with replacement."""
    rows, ones = cells.without(fold)
    together = max(1, TOGETHER // len(rows))
    for begin in range(0, n_trees, together):
        n = min(together, n_trees - begin)
        own, hits = np.tile(rows, (n, 1)), np.tile(ones, (n, 1))
        if bootstrap:
            hits, misses = random.poisson(hits), random.poisson(own - hits)
            own = hits + misses
        yield grow(cells.codes, own, hits, n_features, min_leaf, None, random)


def forest_scores(cells: Cells, fold: int, n_features: int, min_leaf: int, min_splits: Sequence[int],
                  sizes: Sequence[int], seed: int = SEED) -> Iterator[tuple[int, int, float]]:
    """Accuracy on a fold left out, (min_split, trees, accuracy), of all forests within the largest."""
    sums, done = np.zeros((len(min_splits), len(cells.rows))), 0
    for part in forest_parts(cells, fold, max(sizes), n_features, min_leaf, np.random.default_rng([seed, fold])):
        chances = [part.shares(s)[part.place] for s in min_splits]
        for size in (s for s in sizes if done < s <= done + len(part.place)):
            for s, chance, total in zip(min_splits, chances, sums):
                yield s, size, cells.accuracy((total + chance[:size - done].sum(0)) / size, fold)
        sums += [chance.sum(0) for chance in chances]
        done += len(part.place)


def boosted(cells: Cells, folds: Sequence[int | None], rounds: int, rate: float, max_depth: int, min_leaf: int,
            n_features: int, seed: int = SEED) -> Iterator[tuple[np.ndarray, Grown | None, np.ndarray]]:
    """Log-loss boosting, one model for each fold left out, side by side.

    After each round: the models' margins by cell, the trees grown and their leaves' values; first the
    margins before any tree.
    """
    rows, ones = (np.stack(x).astype(float) for x in zip(*[cells.without(f) for f in folds]))
    prior = np.log((ones.sum(1) + 1e-9) / (rows.sum(1) - ones.sum(1) + 1e-9))
    margin, random = np.repeat(prior[:, None], rows.shape[1], 1), np.random.default_rng(seed)
    yield margin, None, prior
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        trees = grow(cells.codes, rows, ones - rows * chance, n_features, min_leaf, max_depth, random)
        bend = np.bincount(trees.place.ravel(), (rows * chance * (1 - chance)).ravel(), len(trees.rows))
        value = rate * trees.target / np.maximum(bend, 1e-12)
        margin = margin + value[trees.place]
        yield margin, trees, value


def boosting_scores(cells: Cells, folds: Sequence[int], stages: Sequence[int], **settings) -> Iterator[tuple[int, int, float]]:
    """(fold, rounds, accuracy) of each fold's model after some of its rounds."""
    for done, (margin, _, _) in enumerate(boosted(cells, folds, max(stages), **settings)):
        if done in stages:
            for fold, own in zip(folds, margin):
                yield fold, done, cells.accuracy(1 / (1 + np.exp(-own)), fold)


@dataclass
class TreesModel:
    """Trees whose values add up to the probability of class 1, or to its log-odds if ``logistic``.

    ``edges`` cuts each feature into bins. The other arrays describe nodes; ``roots`` says where each tree
    starts. Bins up to ``code`` go left.
    """

    roots: np.ndarray
    feature: np.ndarray
    code: np.ndarray
    left: np.ndarray
    value: np.ndarray
    edges: np.ndarray
    base: np.ndarray
    logistic: np.ndarray

    def chance(self, x: np.ndarray) -> np.ndarray:
        codes, same = np.unique(np.stack([np.searchsorted(e, v) for e, v in zip(self.edges, x.T)], 1), axis=0, return_inverse=True)
        return self.chance_of_codes(codes)[same.ravel()]

    def chance_of_codes(self, codes: np.ndarray) -> np.ndarray:
        """The probability of class 1 from each feature's bin."""
        total = np.full(len(codes), float(self.base))
        for root in self.roots:
            node, going = np.full(len(codes), root), np.arange(len(codes))
            while len(going := going[self.feature[node[going]] >= 0]):
                at = node[going]
                node[going] = self.left[at] + (codes[going, self.feature[at]] > self.code[at])
            total += self.value[node]
        return 1 / (1 + np.exp(-total)) if self.logistic else total

    def transform(self, df: DataFrame) -> DataFrame:
        return with_chance(df, self)

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, self.__dict__)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreesModel:
        return cls(**load_arrays(spark, path))


def with_chance(df: DataFrame, model) -> DataFrame:
    """Add ``probability`` and ``prediction`` from ``model.chance``, the probability of class 1 by row."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def chance(features: pd.Series) -> pd.Series:
        return pd.Series(shared.value.chance(np.vstack(features)) if len(features) else [], dtype=float)

    return with_probability(df.withColumn("_chance", chance(vector_to_array("features"))), F.col("_chance")).drop("_chance")


def with_probability(df: DataFrame, chance: Column) -> DataFrame:
    """Add ``probability``, a vector by class, and ``prediction``."""
    return df.withColumn("probability", array_to_vector(F.array(1 - chance, chance))).withColumn("prediction", (chance > 0.5).cast("double"))


def _model(cells: Cells, parts: list[tuple[Grown, np.ndarray, np.ndarray]], base: float, logistic: bool) -> TreesModel:
    """All trees in one; each part has its trees, the values of their nodes, and which of these are inner."""
    before = np.cumsum([0] + [len(p.rows) for p, _, _ in parts])
    longest = max(map(len, cells.edges))
    return TreesModel(np.concatenate([np.flatnonzero(p.parent < 0) + b for (p, _, _), b in zip(parts, before)]),
                      np.concatenate([np.where(inner, p.feature, -1).astype(np.int16) for p, _, inner in parts]),
                      np.concatenate([p.code.astype(np.int16) for p, _, _ in parts]),
                      np.concatenate([(p.left + b).astype(np.int32) for (p, _, _), b in zip(parts, before)]),
                      np.concatenate([value for _, value, _ in parts]),
                      np.array([np.append(e, np.full(longest - len(e), np.inf)) for e in cells.edges]), np.array(base), np.array(logistic))


def _tried(features: int | str, cells: Cells) -> int:
    width = cells.codes.shape[1]
    return {"all": width, "sqrt": math.ceil(math.sqrt(width))}.get(features, features)


@dataclass
class ForestOfCells:
    """A forest of trees without depth limit, with a least number of rows per leaf and split.

    ``max_features``, tried per split: a number, "sqrt" of all or "all". ``bins``: most values told apart.
    """

    max_features: int | str = 3
    min_leaf: int = 1
    min_split: int = 2
    n_trees: int = 300
    seed: int | tuple[int, int] = SEED
    bootstrap: bool = False
    bins: int = MOST_BINS

    def parts(self, cells: Cells, without: int | None = None) -> list[tuple[ForestOfCells, int | None]]:
        """Smaller forests that make up this one, each with random numbers of its own."""
        n = max(1, TASK // len(cells.rows))
        return [(replace(self, n_trees=min(n, self.n_trees - begin), seed=(self.seed, begin) if begin else self.seed), without)
                for begin in range(0, self.n_trees, n)]

    def joined(self, models: list[TreesModel], cells: Cells) -> TreesModel:
        """One model of the parts' trees."""
        if len(models) == 1:
            return models[0]
        before = np.cumsum([0] + [len(m.value) for m in models])
        return replace(models[0], roots=np.concatenate([m.roots + b for m, b in zip(models, before)]),
                       left=np.concatenate([(m.left + b).astype(np.int32) for m, b in zip(models, before)]),
                       value=np.concatenate([m.value * (len(m.roots) / self.n_trees) for m in models]),
                       **{name: np.concatenate([getattr(m, name) for m in models]) for name in ("feature", "code")})

    def fit_cells(self, cells: Cells, without: int | None = None) -> TreesModel:
        """A model of all cells' rows but those of the fold ``without``."""
        grown = forest_parts(cells, without, self.n_trees, _tried(self.max_features, cells), self.min_leaf, np.random.default_rng(self.seed),
                             self.bootstrap)
        parts = [(p, p.shares() / self.n_trees, (p.feature >= 0) & (p.rows >= self.min_split)) for p in grown]
        return _model(cells, parts, 0.0, False)

    def fit(self, df: DataFrame) -> TreesModel:
        return fit_on_cells(self, cells_of(df, bins=self.bins), df.sparkSession)


@dataclass
class BoostingOfCells:
    """Gradient boosting of regression trees for log loss."""

    n_rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf: int = 1
    max_features: int | str = 3
    seed: int = SEED

    def fit_cells(self, cells: Cells, without: int | None = None) -> TreesModel:
        """A model of all cells' rows but those of the fold ``without``."""
        steps = boosted(cells, [without], self.n_rounds, self.learning_rate, self.max_depth, self.min_leaf, _tried(self.max_features, cells),
                        self.seed)
        _, _, prior = next(steps)
        return _model(cells, [(trees, value, trees.feature >= 0) for _, trees, value in steps], float(prior[0]), True)

    def fit(self, df: DataFrame) -> TreesModel:
        return fit_on_cells(self, cells_of(df), df.sparkSession)
