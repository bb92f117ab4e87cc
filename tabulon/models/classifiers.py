"""Classifier families, configured to the objectives they stand for.

Every estimator reads a ``features`` vector column and a double ``label`` column and
adds ``prediction`` and ``probability``. Trees learn from weighted cells, so that a fit
passes over the rows once, however deep or many its trees are. Penalties given as an inverse strength C over a
sum of losses become Spark's per-row ``regParam = 1 / (C * n)``, with n counted per fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.models.trees import BoostingOfCells, ForestOfCells

SEED = 17


def assemble(df: DataFrame, features: list[str], label: str | None = "Survived",
             keep: tuple[str, ...] = ("PassengerId",)) -> DataFrame:
    """(keys, features vector, label) from feature columns, in the given order."""
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(
        df.select(*keep, *features, *([label] if label and label in df.columns else [])))
    cols = [*keep, "features"]
    if label and label in df.columns:
        cols.append(F.col(label).cast("double").alias("label"))
    return vec.select(*cols)


def prob_one(df: DataFrame, column: str = "probability") -> F.Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(column))[1]


def decision_tree(seed: int = SEED) -> ForestOfCells:
    """CART with Gini impurity and no depth limit, which tells 256 values of a feature apart."""
    return ForestOfCells(max_features="all", n_trees=1, seed=seed, bins=256)


def gaussian_nb() -> NaiveBayes:
    """Gaussian naive Bayes: class priors, per-class means and variances plus a small share
    of the largest feature variance."""
    return NaiveBayes(modelType="gaussian")


def random_forest(n_trees: int = 10, max_features: int | str = "sqrt", min_leaf: int = 1,
                  bootstrap: bool = True, seed: int = SEED) -> ForestOfCells:
    """Forest of unlimited-depth Gini trees; ``max_features`` are tried per split."""
    return ForestOfCells(max_features=max_features, min_leaf=min_leaf, n_trees=n_trees, seed=seed, bootstrap=bootstrap)


def gradient_boosting(n_rounds: int = 100, learning_rate: float = 0.1, max_depth: int = 3,
                      min_leaf: int = 1, max_features: int | str = "all", seed: int = SEED) -> BoostingOfCells:
    """Log-loss gradient boosting of regression trees."""
    return BoostingOfCells(n_rounds, learning_rate, max_depth, min_leaf, max_features, seed)


@dataclass
class PenalisedLogistic:
    """L1-penalised logistic regression with inverse strength C over the summed loss."""

    C: float = 1.0
    tol: float = 1e-6

    def fit(self, df: DataFrame):
        n = df.count()
        return LogisticRegression(elasticNetParam=1.0, regParam=1.0 / (self.C * max(n, 1)),
                                  standardization=False, tol=self.tol, maxIter=1_000_000).fit(df)  # ends by tol


def logistic_l1(C: float = 1.0, tol: float = 1e-6) -> PenalisedLogistic:
    return PenalisedLogistic(C=C, tol=tol)
