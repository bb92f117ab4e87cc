"""Cleaning and feature operators that learn a statistic and apply it.

Each operator computes its statistics in one aggregate over the rows it is given (the
fitting rows) and applies them as literals or a small joined table, like a fitted
``pyspark.ml`` model: only a handful of numbers reach the driver. Group statistics keep
one row per group and are joined back; no window sorts a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import split_tags
from tabulon.operators.aggregates import column_mode, discover_values
from tabulon.operators.relational import join_dimension


def impute_mean(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the mean of the known values (of ``fit`` rows, by default ``df``)."""
    source = fit if fit is not None else df
    stats = source.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(stats[c]).cast("double")) for c in cols})


def impute_mode(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the most frequent value (the smallest on a tie); works for text too."""
    source = fit if fit is not None else df
    stats = source.agg(*[column_mode(c).alias(c) for c in cols]).first()
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(stats[c]).cast(types[c])) for c in cols})


def impute_group_mean(df: DataFrame, col: str, by: str, fit: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the mean known value of the row's group; known values stay and a
    group without known values stays NULL."""
    source = fit if fit is not None else df
    means = source.groupBy(by).agg(F.avg(col).alias("_group_mean"))
    joined = join_dimension(df, means, by, how="left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_group_mean"))).drop("_group_mean")


def impute_subset_mean(df: DataFrame, col: str, where: Column, fit: DataFrame | None = None) -> DataFrame:
    """Fill every NULL with the mean of the known values on rows meeting ``where``, whatever
    the row's own values."""
    source = fit if fit is not None else df
    m = source.agg(F.avg(F.when(where, F.col(col)))).first()[0]
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(m).cast("double")))


def standardize(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Z-scores with the mean and population deviation; a constant column becomes 0."""
    source = fit if fit is not None else df
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = source.agg(*aggs).first()
    out = {}
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None:
            continue
        out[c] = (F.when(F.col(c).isNotNull(), F.lit(0.0)) if not sd
                  else (F.col(c) - F.lit(mean)) / F.lit(sd))
    return df.withColumns(out)


def one_hot(df: DataFrame, cols: Sequence[str], values: dict[str, Sequence] | None = None) -> DataFrame:
    """``<col>_<value>`` 0/1 columns for every (sorted) value; NULL gives all zeros.

    Values are taken from ``values`` or discovered with a checked cap.
    """
    values = values or {}
    out = df
    for c in cols:
        vocab = values.get(c) or discover_values(df, c)
        names = [f"{c}_{v}" for v in vocab]
        lowered = [n.lower() for n in names]
        if len(set(lowered)) != len(lowered) or set(lowered) & {x.lower() for x in df.columns}:
            raise ValueError(f"one_hot: generated names collide for {c}")
        out = out.withColumns({n: F.coalesce(F.col(c).eqNullSafe(F.lit(v)).cast("int"), F.lit(0))
                               for n, v in zip(names, vocab)})
    return out


def multi_hot(df: DataFrame, col: str, sep: str = "|", vocabulary: Sequence[str] | None = None) -> DataFrame:
    """One 0/1 column per tag, in sorted order, appended to the table; a tag listed twice
    counts once. Spellings that differ only in case share the column of the first one."""
    tags = split_tags(col, sep)
    if vocabulary is None:
        exploded = df.select(F.explode(tags).alias("_tag"))
        vocabulary = discover_values(exploded, "_tag")
    spellings: dict[str, list[str]] = {}
    for v in vocabulary:
        spellings.setdefault(v.lower(), []).append(v)
    with_tags = df.withColumn("_tags", tags)
    return with_tags.withColumns({same[0]: F.arrays_overlap("_tags", F.array(*map(F.lit, same))).cast("int")
                                  for same in spellings.values()}).drop("_tags")


def tag_vocabulary(df: DataFrame, col: str, sep: str = "|") -> DataFrame:
    """Sorted union of every row's tag set."""
    return df.select(F.explode(split_tags(col, sep)).alias("tag")).distinct().orderBy("tag")
