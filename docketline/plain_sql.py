"""Reference implementations of the queries in DuckDB SQL, used to independently verify the Spark results.

Each statement is a file in the ``sql`` directory next to the code it verifies. Shared CTEs live in
``operators/sql``; a file declares them as dependencies on its first line, e.g. ``-- uses: steps, amounts``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEFINITIONS_DIR = _PACKAGE_DIR / "operators" / "sql"
_USES_PATTERN = re.compile(r"-- uses: (.+)\n")

SQL_FILES = {
    path.stem: path
    for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    if path.parent != _DEFINITIONS_DIR
}


def build_statement(query_name: str) -> str:
    """Build a query's self-contained SQL statement, which reads from views named after the tables."""
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in _read_with_dependencies(SQL_FILES[query_name]).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {query_name}"


def _read_with_dependencies(path: Path) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies, keyed by name, with dependencies first."""
    sql = path.read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.match(sql)
    sql_by_name = {}
    for name in uses_match[1].split(", ") if uses_match else []:
        sql_by_name |= _read_with_dependencies(_DEFINITIONS_DIR / f"{name}.sql")
    return sql_by_name | {path.stem: _USES_PATTERN.sub("", sql)}
