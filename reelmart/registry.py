"""Discovery of named queries and their reference SQL.

A query is a public function taking `(spark, data_dir)` in a package's `queries` module. If its
result can be expressed in SQL, a DuckDB SQL file of the same name is stored alongside it. The tests
compare the two results; jobs never run the reference SQL.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "incremental",
    "text",
    "reports",
    "mining",
    "models",
    "streaming",
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries in definition order."""
    module = import_module(f"reelmart.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def has_sql(name: str) -> bool:
    """Return whether any package contains `<name>.sql`."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load `<name>.sql` and prepend its dependencies as CTEs."""
    return with_ctes(_read_sql_file(name))


def with_ctes(statement: str) -> str:
    """Prepend the SQL files listed in the statement's `-- uses:` comments as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_dependencies(statement).items()
    ]
    if not ctes:
        return statement
    return "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes), statement)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _read_sql_file(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for dependency_names in _USES_PATTERN.findall(statement):
        for name in dependency_names.split(", "):
            dependencies |= _resolve_dependencies(_read_sql_file(name)) | {
                name: _read_sql_file(name)
            }
    return dependencies
