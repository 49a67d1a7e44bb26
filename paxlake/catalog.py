"""The ready-made queries, and the SQL that defines their results.

Every package has a ``queries`` module whose public functions take a session and a dataset folder.
Where SQL can state a result, ``sql/<query>.sql`` beside that module does so in DuckDB's dialect, in the
shared terms of ``terms.sql``. The tests compare each query with its definition.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "analytics",
    "quality",
    "graphs",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Every ready-made query by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """DuckDB SQL over the dataset's tables that gives the query's result, if there is any."""
    source = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(source.read_text(encoding="utf-8"))
        if source.is_file()
        else None
    )


def prepend_shared_ctes(sql: str) -> str:
    """Make a query self-contained by putting the shared terms that it uses in front of it."""
    terms = (files(__package__) / "terms.sql").read_text(encoding="utf-8")
    used: list[str] = []
    for name, body in reversed(
        re.findall(r"^CREATE VIEW (\w+) AS\n(.*?);$", terms, re.MULTILINE | re.DOTALL)
    ):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([sql, *used])):
            used.insert(0, f"{name} AS (\n{body}\n)")
    return "WITH " + ",\n".join(used) + f"\nSELECT * FROM (\n{sql}\n)" if used else sql
