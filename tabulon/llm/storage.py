"""Intermediate tables of multi-step jobs, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabulon.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps neither repeat its work nor depend on
    the executors that did it."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
