"""Reports and recipes as functions of ``(spark, root)``.

Where a report's result can be stated in SQL, the statement sits beside the code as
``<report>.sql``: DuckDB SQL over the tables registered as views under their own names.
The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, package: str = __name__) -> str:
    """The SQL statement that states what report ``name`` returns."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def reference_sql_names(package: str = __name__) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
