"""Feature operators as ``pyspark.ml`` stages, so a recipe is a ``Pipeline`` that is fitted on
the rows the caller chooses (training rows, each table itself, or both pooled), then saved,
reloaded and applied to any other table.

Fitted statistics are small (one value per column, or one per group of a bounded
grouping column) and are stored as JSON parameters of the model, so the standard
``DefaultParamsWritable`` persistence saves them.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import cut, encode_values
from tabulon.operators.aggregates import column_mode

MAX_GROUPS = 10_000


class _Json:
    values = Param(Params._dummy(), "values", "fitted values as JSON", typeConverter=TypeConverters.toString)

    def _values(self) -> dict:
        return json.loads(self.getOrDefault(self.values))


class FillMissingModel(Model, HasInputCols, _Json, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULLs of each input column with its fitted value."""

    @keyword_only
    def __init__(self, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        types = dict(df.dtypes)
        fills = self._values()
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c]).cast(types[c]))
                               for c in self.getInputCols() if fills.get(c) is not None})


class FillMissing(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a fill value per column: the mean of known values, or the mode (most frequent,
    smallest on a tie), which also works for text and codes."""

    strategy = Param(Params._dummy(), "strategy", "mean or mode", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, strategy="mean"):
        super().__init__()
        self._setDefault(strategy="mean")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> FillMissingModel:
        cols = self.getInputCols()
        fn = F.avg if self.getOrDefault(self.strategy) == "mean" else column_mode
        row = df.agg(*[fn(c).alias(c) for c in cols]).first()
        return FillMissingModel(inputCols=cols, values=json.dumps({c: row[c] for c in cols}))


class GroupMeanFillModel(Model, _Json, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULLs of ``column`` with the fitted mean of the row's group."""

    column = Param(Params._dummy(), "column", "column to fill", typeConverter=TypeConverters.toString)
    groupCol = Param(Params._dummy(), "groupCol", "grouping column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, column=None, groupCol=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = {k: v for k, v in self._values().items() if v is not None}
        col = self.getOrDefault(self.column)
        if not means:
            return df
        lookup = F.create_map(*[F.lit(x) for kv in means.items() for x in kv])
        group = F.col(self.getOrDefault(self.groupCol)).cast("string")
        return df.withColumn(col, F.coalesce(F.col(col), F.try_element_at(lookup, group)))


class GroupMeanFill(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the mean known value of ``column`` per group (at most 10,000 groups)."""

    column = Param(Params._dummy(), "column", "column to fill", typeConverter=TypeConverters.toString)
    groupCol = Param(Params._dummy(), "groupCol", "grouping column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, column=None, groupCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> GroupMeanFillModel:
        col, group = self.getOrDefault(self.column), self.getOrDefault(self.groupCol)
        rows = (df.where(F.col(group).isNotNull()).groupBy(group).agg(F.avg(col).alias("m"))
                .limit(MAX_GROUPS + 1).collect())
        if len(rows) > MAX_GROUPS:
            raise ValueError(f"{group} has more than {MAX_GROUPS} groups; join a grouped table instead")
        values = json.dumps({str(r[group]): r["m"] for r in rows})
        return GroupMeanFillModel(column=col, groupCol=group, values=values)


class PopulationScalerModel(Model, HasInputCols, _Json, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores with fitted means and population deviations; a constant column gives 0."""

    @keyword_only
    def __init__(self, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self._values()
        out = {}
        for c in self.getInputCols():
            mean, sd = stats[c]
            if mean is None:
                continue
            out[c] = (F.when(F.col(c).isNotNull(), F.lit(0.0)) if not sd
                      else (F.col(c) - F.lit(mean)) / F.lit(sd))
        return df.withColumns(out)


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns mean and population standard deviation (divisor n) per column."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        aggs = [x for c in cols for x in (F.avg(c).alias(f"m{c}"), F.stddev_pop(c).alias(f"s{c}"))]
        row = df.agg(*aggs).first()
        return PopulationScalerModel(inputCols=cols,
                                     values=json.dumps({c: [row[f"m{c}"], row[f"s{c}"]] for c in cols}))


class RightClosedBinner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Bin code i when edges[i] < x <= edges[i + 1]; -1 when NULL or outside."""

    inputCol = Param(Params._dummy(), "inputCol", "column to bin", typeConverter=TypeConverters.toString)
    edges = Param(Params._dummy(), "edges", "ascending edges", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, edges=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        return df.withColumn(col, cut(col, self.getOrDefault(self.edges)))


class ValueEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Maps normalised text values to integer codes; anything unmapped becomes NULL.
    ``normalize`` is 'lower' or 'upper' (after trimming spaces) or 'none'."""

    inputCol = Param(Params._dummy(), "inputCol", "column to encode", typeConverter=TypeConverters.toString)
    mapping = Param(Params._dummy(), "mapping", "JSON value -> code", typeConverter=TypeConverters.toString)
    normalize = Param(Params._dummy(), "normalize", "lower, upper or none", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, mapping=None, normalize="none"):
        super().__init__()
        self._setDefault(normalize="none")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        how = self.getOrDefault(self.normalize)
        value = F.trim(F.col(col))
        value = F.lower(value) if how == "lower" else F.upper(value) if how == "upper" else F.col(col)
        return df.withColumn(col, encode_values(value, json.loads(self.getOrDefault(self.mapping))).cast("int"))
