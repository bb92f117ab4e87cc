"""Explicit schemas and readers for the ratings and passenger tables.

Every reader names its schema instead of inferring it: inference costs an extra pass
over the data and silently changes values (a zip code ``01234`` becomes ``1234``).
Tables live as Parquet under a root folder, one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "occupations": "occupation BIGINT, name STRING",
    "raters": "uid BIGINT, sex STRING, age BIGINT, occupation BIGINT, zip STRING",
    "films": "mid BIGINT, title STRING, genres STRING",
    "film_ratings": "uid BIGINT, mid BIGINT, rating BIGINT, timestamp BIGINT, ingested_at TIMESTAMP",
    "passenger_train": (
        "PassengerId BIGINT, Survived BIGINT, Pclass BIGINT, Name STRING, Sex STRING, Age DOUBLE, "
        "SibSp BIGINT, Parch BIGINT, Ticket STRING, Fare DOUBLE, Cabin STRING, Embarked STRING"
    ),
    "passenger_test": (
        "PassengerId BIGINT, Pclass BIGINT, Name STRING, Sex STRING, Age DOUBLE, "
        "SibSp BIGINT, Parch BIGINT, Ticket STRING, Fare DOUBLE, Cabin STRING, Embarked STRING"
    ),
    "raw_lines": "file STRING, line_no BIGINT, line STRING",
}

# Columns shared by both passenger tables, in their stored order.
PASSENGER_COLUMNS = [
    "PassengerId", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin",
    "Embarked",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
