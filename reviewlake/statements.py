"""Reference SQL statements (DuckDB dialect) that define each query's expected result.

Statements are stored in the ``sql`` directory of the query's package, and tests compare the Spark
results against them. A ``-- uses: a, b`` line makes other statements available as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies expanded."""
    return expand_dependencies(_text(name))


def expand_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as common table expressions."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{text})" for name, text in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            text = _text(name)
            dependencies |= _resolve_dependencies(text) | {name: text}
    return dependencies


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
