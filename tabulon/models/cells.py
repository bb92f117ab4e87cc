"""Training tables compressed to weighted cells, so that many models can be fitted at once.

Rows that fall into the same bin of every feature form a cell, which is kept as its number of rows by
fold and class and the mean of its features. One aggregation over the data makes the cells; their
number depends on the bins, not on the rows, and is held below ``MOST_CELLS`` by coarser bins. A fit
that leaves a fold out only leaves out that fold's counts, so all candidates and folds of a grid share
one small table, and every fit is a Spark task of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import ensure_checkpoint_dir

#: Bins of a feature, and cells of a table.
MOST_BINS, MOST_CELLS = 64, 100_000


@dataclass
class Cells:
    """``codes`` and ``values``: bin and mean of each feature by cell. ``rows`` and ``ones``: all rows and
    those of class 1 by cell and fold. ``edges``: largest value of each bin but the last, by feature."""

    codes: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    ones: np.ndarray
    edges: list[np.ndarray]

    def without(self, fold: int | Sequence[int] | None) -> tuple[np.ndarray, np.ndarray]:
        """All rows and those of class 1 by cell, but for the rows of one fold or several."""
        kept = np.setdiff1d(np.arange(self.rows.shape[1]), [] if fold is None else fold)
        return self.rows[:, kept].sum(1), self.ones[:, kept].sum(1)

    def accuracy(self, probability: np.ndarray, fold: int | Sequence[int]) -> float:
        """Share of the rows of one fold or several predicted correctly: class 1 where the probability exceeds one half."""
        rows, ones = (counts[:, np.atleast_1d(fold)].sum(1) for counts in (self.rows, self.ones))
        return float(np.where(probability > 0.5, ones, rows - ones).sum() / max(rows.sum(), 1))


def _edges(data: DataFrame, width: int, bins: int) -> list[np.ndarray]:
    """Values between neighbours for features of few values, quantiles for the others."""
    xs = [F.col("x")[j] for j in range(width)]
    shares = [i / bins for i in range(1, bins)]
    counts = data.agg(*[F.approx_count_distinct(x) for x in xs], *[F.percentile_approx(x, shares, 10_000) for x in xs]).first()
    few = [j for j in range(width) if counts[j] <= bins]
    values = dict(zip(few, data.agg(*[F.sort_array(F.collect_set(xs[j])) for j in few]).first())) if few else {}
    return [np.unique((np.array(values[j][1:]) + values[j][:-1]) / 2 if j in values else counts[width + j] or []) for j in range(width)]


def _binned(data: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Add the number of edges below each feature as ``code_<place>``."""
    cut = [j for j, own in enumerate(edges) if len(own)]
    data = data.withColumns({f"x_{j}": F.col("x")[j] for j in range(len(edges))})
    if cut:  # a Bucketizer's bins start at their edge, these end there
        data = Bucketizer(inputCols=[f"x_{j}" for j in cut], outputCols=[f"bin_{j}" for j in cut], handleInvalid="keep",
                          splitsArray=[[-np.inf, *np.nextafter(edges[j], np.inf).tolist(), np.inf] for j in cut]).transform(data)
    return data.withColumns({f"code_{j}": F.least(f"bin_{j}", F.lit(len(own))).cast("int") if len(own) else F.lit(0)
                             for j, own in enumerate(edges)})


def cells_of(data: DataFrame, fold: str | None = None, bins: int = MOST_BINS) -> Cells:
    """Cells of a table with ``features``, ``label`` (0 or 1) and the column ``fold``, numbers from 0 on.

    Finer bins than usual may make more cells, in proportion to the square of their number.
    """
    ensure_checkpoint_dir(data.sparkSession)
    of = F.col(fold) if fold else F.lit(0)
    data = data.select(vector_to_array("features").alias("x"), F.col("label"), of.cast("int").alias("fold"))
    width, folds = data.agg(F.max(F.size("x")), F.max("fold") + 1).first()
    if not width:
        raise ValueError("a model needs rows to learn from")
    most = MOST_CELLS * max(1, bins // MOST_BINS)**2
    while True:
        edges = _edges(data, width, bins)
        found = _binned(data, edges).groupBy(*[f"code_{j}" for j in range(width)]).agg(
            *[F.avg(f"x_{j}") for j in range(width)], *[F.count_if(F.col("fold") == f) for f in range(folds)],
            *[F.count_if((F.col("fold") == f) & (F.col("label") == 1)) for f in range(folds)]).checkpoint()
        if found.count() <= most or bins <= 2:
            columns = [column.to_numpy() for column in found.toArrow().columns]
            order = np.lexsort(columns[:width][::-1])  # an order that does not depend on the partitions
            ends = np.cumsum([width, width, folds, folds])
            return Cells(*[np.stack(columns[end - n:end], 1)[order] for end, n in zip(ends, (width, width, folds, folds))], edges)
        bins //= 2


def each_fit(spark: SparkSession, cells: Cells, fits: list, fit: Callable[[Cells, object], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``fit(cells, x)`` yields for each x of ``fits``, every fit in its own task."""
    shared = spark.sparkContext.broadcast(cells)
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                yield pd.DataFrame(list(fit(shared.value, fits[number])), columns=names)

    return spark.range(0, len(fits), 1, len(fits)).mapInPandas(run, schema)


def fit_all_on_cells(cells: Cells, fits: list[tuple[object, int | None]], spark: SparkSession) -> list:
    """A model for each (estimator, fold left out), trained in tasks.

    An estimator whose ``parts(cells, fold)`` can be trained apart gets a task for each, and its ``joined``
    makes one model of them.
    """
    parts = [estimator.parts(cells, fold) if hasattr(estimator, "parts") else [(estimator, fold)] for estimator, fold in fits]
    numbered = list(enumerate(part for own in parts for part in own))
    fit = lambda cells, own: [(own[0], pickle.dumps(own[1][0].fit_cells(cells, own[1][1])))]
    found = sorted(each_fit(spark, cells, numbered, fit, "place int, model binary").collect(), key=lambda row: row["place"])
    models = iter([pickle.loads(model) for _, model in found])
    own = [[next(models) for _ in part] for part in parts]
    return [estimator.joined(some, cells) if hasattr(estimator, "parts") else some[0] for (estimator, _), some in zip(fits, own)]


def fit_on_cells(estimator, cells: Cells, spark: SparkSession):
    """The model of all rows, trained in tasks."""
    return fit_all_on_cells(cells, [(estimator, None)], spark)[0]
