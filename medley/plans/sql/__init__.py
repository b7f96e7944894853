"""Reference DuckDB SQL for the expected output of each job at its default settings.

The statements target correctness, not scale; tests compare each job with its reference statement.
``<job>.sql`` defines a job's result and ``terms/<name>.sql`` defines a shared CTE.
A statement can reference any other by name.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the names of the jobs that have a reference statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def get_statement(name: str) -> str:
    """Return a self-contained statement that requires only the input tables as views."""
    return prepend_dependencies(_load_sql_files()[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the statements that ``query`` depends on as CTEs."""
    dependencies = _resolve_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order."""
    dependencies = []
    for name in _RELATION_PATTERN.findall(query):
        if name in _load_sql_files():
            dependencies += [*_resolve_dependencies(_load_sql_files()[name]), name]
    return list(dict.fromkeys(dependencies))
