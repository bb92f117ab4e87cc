"""Column expressions used by the reports and feature recipes.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def title_year(title: Column | str) -> Column:
    """Release year read from a title without validation: drop the last character, then keep
    the last four characters of the rest (all of it if shorter). 'X (1999)' -> '1999',
    'X (1999) ' -> '999)', 'abc' -> 'ab'. Counts Unicode code points."""
    t = _c(title)
    body = F.substring(t, F.lit(1), F.greatest(F.char_length(t) - 1, F.lit(0)))
    return F.when(t.isNull(), None).otherwise(
        F.substring(body, F.greatest(F.char_length(body) - 3, F.lit(1)), F.lit(4))
    )


def extract_honorific(name: Column | str) -> Column:
    """First run of ASCII letters immediately followed by a dot, searching from the left;
    '' when there is none and NULL for a NULL name."""
    return F.regexp_extract(_c(name), r"([A-Za-z]+)\.", 1)


def split_tags(tags: Column | str, sep: str = "|") -> Column:
    """Split on a literal separator, trim spaces, drop empty names and repeated names,
    keeping the order of first appearance. An empty string gives an empty array."""
    parts = F.split(_c(tags), _regex_literal(sep))
    trimmed = F.transform(parts, lambda x: F.trim(x))
    return F.array_distinct(F.filter(trimmed, lambda x: x != F.lit("")))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def normalized_upper(column: Column | str) -> Column:
    """Trim spaces and upper-case ('f ' -> 'F'); NULL stays NULL."""
    return F.upper(F.trim(_c(column)))


def normalized_lower(column: Column | str) -> Column:
    return F.lower(F.trim(_c(column)))


def add_columns(*columns: Column | str) -> Column:
    """Sum of several columns (family size = siblings or spouses + parents or children)."""
    out = _c(columns[0])
    for col in columns[1:]:
        out = out + _c(col)
    return out


def missing_flags(column: str) -> tuple[Column, Column]:
    """Complementary 0/1 flags ``<col>_null`` and ``<col>_nnull``."""
    c = F.col(column)
    return (c.isNull().cast("int").alias(f"{column}_null"),
            c.isNotNull().cast("int").alias(f"{column}_nnull"))


def log_or_zero(column: Column | str) -> Column:
    """Natural log where the value is positive, else 0, also for NULL."""
    c = _c(column)
    return F.when(c > 0, F.log(c)).otherwise(F.lit(0.0)).cast("double")


def cut(column: Column | str, edges: Sequence[float]) -> Column:
    """Right-closed bin code: i when edges[i] < x <= edges[i + 1]; -1 if NULL or outside.

    Spark's Bucketizer is left-closed, so the bins are written as a CASE chain.
    """
    c = _c(column)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(-1)).cast("int")


def encode_values(column: Column | str, mapping: dict) -> Column:
    """Map values through a dictionary; unmapped values and NULL become NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _c(column))
