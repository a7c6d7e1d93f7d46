"""Discover query functions and the reference SQL that defines their expected results."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGE_ROOT = Path(__file__).parent

_QUERY_MODULES = (
    "plans.queries",
    "star.queries",
    "star.steps",
    "sources.queries",
    "landing.queries",
    "history.queries",
    "quality.queries",
    "reports.queries",
    "monitoring.queries",
    "models.queries",
    "streaming.queries",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    functions = {
        name: obj for name, obj in vars(module).items() if inspect.isfunction(obj)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a data directory."""
    queries = {}
    for name in _QUERY_MODULES:
        queries |= get_module_queries(importlib.import_module(f"starforge.{name}"))
    return queries


def load_sql_statements(root: Path = PACKAGE_ROOT) -> dict[str, str]:
    """Load the DuckDB SQL in each ``<package>/sql/<query>.sql`` under ``root``, by query name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(root.glob("*/sql/*.sql"))
    }
