"""Saving and loading fitted models that are a few arrays."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to a table under ``path``, in place of what was there."""
    rows = []
    for name, array in arrays.items():
        file = io.BytesIO()
        np.save(file, array, allow_pickle=False)
        rows.append((name, bytearray(file.getvalue())))
    spark.createDataFrame(rows, "name string, content binary").coalesce(1).write.mode("overwrite").parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in spark.read.parquet(path).collect()}
