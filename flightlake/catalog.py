"""Catalog of named queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "changes",
    "reports",
    "schedule",
    "network",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module; all take a data directory."""
    modules = [import_module(f"flightlake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it cannot be expressed in SQL.

    The SQL is loaded from `sql/<name>.sql` next to the query's module. It runs against the input
    tables and favors readability over performance.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    shared_views_sql = (Path(__file__).parent / "sql" / "shared_views.sql").read_text()
    return f"{shared_views_sql}SELECT * FROM (\n{path.read_text()})"
