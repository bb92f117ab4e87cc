"""Relational building blocks: projections, filters, joins, unions, top-k.

Each function maps DataFrames to a DataFrame and adds no action of its own, except
``join_dimension``, which counts the small side once to decide whether it may be
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when its counted rows, and their estimated size, stay under
# these bounds; beyond them the join is a shuffle join whose hot keys AQE splits.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Estimated bytes per value by type name, used to size a side before broadcasting it;
# text and nested values are costed generously.
_VALUE_BYTES = {"bigint": 8, "double": 8, "int": 4, "float": 4, "smallint": 2, "tinyint": 1,
                "boolean": 1, "date": 4, "timestamp": 8, "timestamp_ntz": 8, "string": 64}


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project and reorder columns by name."""
    return df.select(*names)


def select_column_range(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Columns at schema positions ``start`` up to, not including, ``stop``."""
    return df.select(*df.columns[start:stop])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows meeting every predicate (AND). NULL predicates reject the row."""
    return df.where(reduce(lambda a, b: a & b, predicates))


def filter_any_of(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose column equals any of the values; NULL never qualifies."""
    return df.where(F.col(column).isin(list(values)))


def filter_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose column contains a match of a case-sensitive regular expression."""
    return df.where(F.col(column).rlike(pattern))


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def row_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """The rows whose key equals ``value``; pushed down to the scan as a filter."""
    return df.where(F.col(key) == F.lit(value))


def set_where(df: DataFrame, column: str, predicate: Column, value) -> DataFrame:
    """Replace the column's value where the predicate holds."""
    return df.withColumn(column, F.when(predicate, F.lit(value)).otherwise(F.col(column)))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def relabel_values(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Rename values through a dictionary; values absent from it are kept as text."""
    pairs = [F.lit(x) for kv in mapping.items() for x in (str(kv[0]), kv[1])]
    lookup = F.create_map(*pairs)
    as_text = F.col(column).cast("string")
    return df.withColumn(column, F.coalesce(F.try_element_at(lookup, as_text), as_text))


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a dimension table.

    The dimension side is broadcast only after counting it: its row count and estimated
    size are checked, not assumed. A larger dimension falls back to a shuffle join, where
    adaptive execution splits skewed key partitions.
    """
    if fits_in_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on=_cols(on), how=how)


def fits_in_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether a table is small enough to send to every executor (counts it once)."""
    width = sum(_VALUE_BYTES.get(t, 256) for _, t in df.dtypes) + 16
    n = df.count()
    return n <= max_rows and n * width <= max_bytes


def natural_join(*dfs: DataFrame, how: str = "inner") -> DataFrame:
    """Join tables on all the column names they share, left to right."""
    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        shared = [c for c in left.columns if c in right.columns]
        if not shared:
            raise ValueError("natural_join: the tables share no column")
        return left.join(right, on=shared, how=how)
    return reduce(step, dfs)


def lookup_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join on a key: every left row is kept, right columns are NULL when unmatched."""
    return left.join(right, on=_cols(key), how="left")


def restrict_to_keys(df: DataFrame, keys_df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``keys_df`` (a semi join: no duplication, no new columns)."""
    return df.join(keys_df.select(*_cols(key)), on=_cols(key), how="left_semi")


def concat_columns(dfs: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Align tables side by side on a key (full outer join)."""
    return reduce(lambda a, b: a.join(b, on=_cols(key), how="full"), dfs)


def concat_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns missing on one side become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def head(df: DataFrame, order_by: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order."""
    return df.orderBy(*_cols(order_by)).limit(n)


def top_k(df: DataFrame, by: Column | str, tie_break: str | Sequence[str], k: int = 10,
          round_to: int | None = 6) -> DataFrame:
    """The k rows with the greatest ``by`` (NULL last), ties broken by ``tie_break``.

    Float metrics are ranked on their rounded value so that equal-looking values tie
    deterministically. Spark plans this as a per-partition top-k and one merge.
    """
    metric = F.col(by) if isinstance(by, str) else by
    if round_to is not None:
        metric = F.round(metric, round_to)
    return df.orderBy(metric.desc_nulls_last(), *[F.col(c).asc() for c in _cols(tie_break)]).limit(k)


def last_k(df: DataFrame, by: str, tie_break: str | Sequence[str], k: int = 10) -> DataFrame:
    """The last k rows of an ascending order, returned in ascending order."""
    keys = [by, *_cols(tie_break)]
    tail = df.orderBy(*[F.col(c).desc() for c in keys]).limit(k)
    return tail.orderBy(*keys)


def size_partitions(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Give a table about ``rows_per_partition`` rows per partition.

    Iterative jobs (model fits) run one task per partition per pass, so a small table
    spread over many partitions pays task overhead on every iteration, and a large table
    in few partitions overloads its tasks. Shrinking uses ``coalesce`` (no shuffle);
    growing uses a round-robin ``repartition``.
    """
    n = df.count()
    target = max(1, -(-n // rows_per_partition))
    current = df.rdd.getNumPartitions()
    if target < current:
        return df.coalesce(target)
    if target > current:
        return df.repartition(target)
    return df
