"""DuckDB SQL reference implementations of the exact queries, used to independently verify the Spark code.

Each file contains one SELECT, which can reference the raw tables and other statements by their file names.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql_file(current)))
            & set(names())
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_read_sql_file(dep)})"
        for dep in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
