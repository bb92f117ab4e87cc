"""Aggregations, reshaping and statistics.

All statistics are single ``agg`` passes with partial (map-side) aggregation. Wide
results whose columns depend on the data (pivots, crosstabs, one-hot) take an explicit,
bounded list of values; ``discover_values`` finds one with a checked cap.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DISCOVERED_VALUES = 1000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def discover_values(df: DataFrame, column: str, cap: int = MAX_DISCOVERED_VALUES) -> list:
    """Sorted distinct non-NULL values of a column, refusing more than ``cap`` of them."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().limit(cap + 1).collect()
    if len(rows) > cap:
        raise ValueError(f"{column} has more than {cap} distinct values; pass them explicitly")
    return sorted(r[0] for r in rows)


def profile(df: DataFrame) -> DataFrame:
    """Per column: zero-based position, name, Spark type, non-NULL count, and the row count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(_q(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        F.col("e.position").cast("int").alias("position"), F.col("e.column").alias("column"),
        F.col("e.type").alias("type"), F.col("e.non_null").alias("non_null"),
        F.col("_rows").alias("rows"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column as stored; NULL is one value."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), column))


def group_size(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group; groups with a NULL key are dropped."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Mean of each numeric column per composite key (NaN read as missing)."""
    numeric = {"bigint", "int", "double", "float", "smallint", "tinyint"}
    cols = cols or [f.name for f in df.schema.fields
                    if f.name not in keys and f.dataType.simpleString() in numeric]
    return df.groupBy(*keys).agg(*[F.avg(F.nanvl(_q(c).cast("double"), F.lit(None))).alias(c)
                                   for c in cols])


def group_std(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sample standard deviation per group; NULL for a single row."""
    return df.groupBy(*keys).agg(F.stddev_samp(column).alias(column))


def frequent_keys(df: DataFrame, key: str, min_count: int = 100) -> DataFrame:
    """Keys with at least ``min_count`` rows (HAVING)."""
    return group_size(df, [key], "n").where(F.col("n") >= min_count)


def column_mean(df: DataFrame, column: str, where: Column | None = None) -> Column:
    """Aggregate expression: mean of the known values, optionally of a subset of rows."""
    value = F.col(column) if where is None else F.when(where, F.col(column))
    return F.avg(value)


def column_mode(column: Column | str) -> Column:
    """Aggregate expression: most frequent non-NULL value, the smallest on a tie."""
    return F.mode(column, deterministic=True)


def column_sums(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One total per column, as (column, total) rows."""
    sums = df.agg(*[F.sum(_q(c)).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return sums.selectExpr(f"stack({len(cols)}, {stack}) AS (column, total)")


def summary_table(df: DataFrame, index: Sequence[str], values: Sequence[str],
                  agg: str = "mean") -> DataFrame:
    """pivot_table without column keys: one aggregate of each value per index group."""
    fn = {"mean": F.avg, "sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[agg]
    return df.groupBy(*index).agg(*[fn(v).alias(v) for v in values])


def pivot_table(df: DataFrame, index: Sequence[str], column: str, value: str,
                values: Sequence, agg: str = "mean") -> DataFrame:
    """One output column per listed value of ``column``; an empty cell is NULL.

    Written as conditional aggregates, so the pivot is one partial-aggregate pass.
    """
    fn = {"mean": F.avg, "sum": F.sum, "count": F.count}[agg]
    return df.groupBy(*index).agg(*[
        fn(F.when(F.col(column) == F.lit(v), F.col(value))).alias(str(v)) for v in values])


def unstack(df: DataFrame, keys: Sequence[str], level: str, value: str, values: Sequence) -> DataFrame:
    """Move one key of an aggregate into columns (one row per remaining key)."""
    rest = [k for k in keys if k != level]
    return df.groupBy(*rest).agg(*[
        F.first(F.when(F.col(level) == F.lit(v), F.col(value)), ignorenulls=True).alias(str(v))
        for v in values])


def crosstab(df: DataFrame, row: str, col: str, col_values: Sequence) -> DataFrame:
    """Counts per (row value, column value); empty cells are 0 and NULL keys are dropped."""
    data = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    return data.groupBy(row).agg(*[
        F.count(F.when(F.col(col) == F.lit(v), F.lit(1))).alias(str(v)) for v in col_values])


def normalize_rows(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Divide each listed cell by its row total; a zero total gives NULL."""
    total = sum((_q(c) for c in cols), F.lit(0))
    return df.select(*[c for c in df.columns if c not in cols or suffix],
                     *[F.try_divide(_q(c).cast("double"), total).alias(c + suffix) for c in cols])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (col_a, col_b), over rows where both are known.

    One aggregate computes the co-moments of each unordered pair once; the matrix is
    mirrored from them. r is NULL when a column is constant or fewer than two complete
    rows remain, and 1 on the diagonal otherwise.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = _q(a).cast("double"), _q(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}")]
    moments = df.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"sxy{i}"), F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return moments.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def target_correlation(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Pearson r of the label with each column (the label itself included)."""
    full = correlation_matrix(df, cols)
    return full.where(F.col("col_a") == label).select(F.col("col_b").alias("column"), "r")


def chi2_scores(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Chi-squared score of each feature against the label, treating values as counts.

    For class c, O_c is the feature's sum in the class and E_c the class's share of rows
    times the feature's total; score = sum over classes of (O_c - E_c)^2 / E_c, NULL when
    some E_c is 0. A negative feature value fails the job.
    """
    per_class = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(_q(c).cast("double")).alias(f"_o{i}") for i, c in enumerate(cols)],
        *[F.min(_q(c)).alias(f"_min{i}") for i, c in enumerate(cols)],
    )
    everything = Window.partitionBy()
    with_totals = per_class.select(
        "*", F.sum("_n").over(everything).alias("_total"),
        *[F.sum(f"_o{i}").over(everything).alias(f"_t{i}") for i in range(len(cols))],
        *[F.min(f"_min{i}").over(everything).alias(f"_gmin{i}") for i in range(len(cols))],
    )
    terms = []
    for i, c in enumerate(cols):
        expected = F.col("_n") / F.col("_total") * F.col(f"_t{i}")
        term = (F.when(F.col(f"_gmin{i}") < 0, F.raise_error(F.lit(f"chi2: negative value in {c}")))
                .when(expected != 0, (F.col(f"_o{i}") - expected) ** 2 / expected))
        terms.append(F.struct(F.lit(c).alias("feature"), term.cast("double").alias("t"),
                              (expected == 0).alias("z")))
    exploded = with_totals.select(F.explode(F.array(*terms)).alias("e")).select("e.*")
    return exploded.groupBy("feature").agg(
        F.when(F.max(F.col("z").cast("int")) == 1, F.lit(None)).otherwise(F.sum("t")).cast("double")
        .alias("score"))


def select_k_best(scores: DataFrame, k: int = 5) -> DataFrame:
    """The k features with the highest score (rounded to 6 places), NULL last, name tie-break."""
    return scores.orderBy(F.round("score", 6).desc_nulls_last(), "feature").limit(k)
