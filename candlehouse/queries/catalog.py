"""Look up queries and their SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from candlehouse.queries import (
    dashboards,
    ingestion,
    learning,
    loading,
    quality,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files("candlehouse.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return every public function of the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            loading,
            upkeep,
            quality,
            dashboards,
            streams,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_sql() -> dict[str, str]:
    """Return the DuckDB statement for each query that has one. They read views named after the input tables."""
    return {
        name: read_sql_text(name)
        for name in all_queries()
        if (_SQL_FOLDER / f"{name}.sql").is_file()
    }


def read_sql_text(name: str) -> str:
    """Read a file from the `sql` folder, recursively inlining each `{{other}}` file reference as a subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_sql_text(match[1])})", template
    )
