"""Look up jobs and their SQL validation queries by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs: the public functions in ``jobs`` modules whose first parameter is ``spark``."""
    registry = {}
    for path in sorted(_PACKAGE.rglob("jobs.py")):
        module = import_module(
            ".".join(path.relative_to(_PACKAGE.parent).with_suffix("").parts)
        )
        for name, function in vars(module).items():
            is_local = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if (
                is_local
                and not name.startswith("_")
                and next(iter(inspect.signature(function).parameters)) == "spark"
            ):
                registry[name] = function
    return registry


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.rglob("*.sql")}


def load_validation_queries() -> dict[str, str]:
    """Return a DuckDB query over the input tables for each job whose result can be expressed in SQL."""
    return {name: sql(name) for name in jobs() if name in _find_sql_files()}


def sql(name: str) -> str:
    """Load ``<name>.sql`` as a single statement, including its ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(query):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, query)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
