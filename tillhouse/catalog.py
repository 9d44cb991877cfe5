"""Registry of the warehouse's queries and their SQL specifications.

A query is a public function whose first two parameters are ``spark`` and ``data_dir``.

A specification is a file ``sql/<name>.sql`` in the query's package. It is a reference implementation
in plain DuckDB SQL, not designed to scale, that the tests compare the query against. A specification
may select from other specifications by name.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "stages",
    "streaming",
    "maintenance",
    "reports",
    "models",
)
_ROOT = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def queries() -> dict[str, Query]:
    """Discover all warehouse queries and return them keyed by name."""
    registry = {}
    for module in _import_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_signature
                and _has_no_extra_required_params(function)
                and not name.startswith("_")
            ):
                registry[name] = function
    return dict(sorted(registry.items()))


def has_specification(name: str) -> bool:
    """Return whether the query has a SQL specification of its exact result."""
    return name in _load_sql_files()


def get_specification(name: str) -> str:
    """Return a query's specification as a single SQL statement over the input tables."""
    return prepend_dependency_ctes(_load_sql_files()[name])


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend a CTE for each specification that ``sql`` references, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(statement):
            if name in _load_sql_files() and name not in ctes:
                collect_dependencies(_load_sql_files()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"


def _import_modules() -> Iterator[ModuleType]:
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            [str(_ROOT / package)], f"tillhouse.{package}."
        ):
            yield importlib.import_module(module_info.name)


def _has_no_extra_required_params(function: Query) -> bool:
    extra_params = list(inspect.signature(function).parameters.values())[2:]
    return all(param.default is not param.empty for param in extra_params)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = (
        path for package in _PACKAGES for path in (_ROOT / package).glob("sql/*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
