"""Reference SQL specs for the queries, in DuckDB's dialect.

Each package keeps its specs in its ``sql`` folder. A spec is a concise, single-node definition
of a result that the tests compare the Spark output against. A spec declares its dependencies on
other specs in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files(*extra_roots: Path) -> dict[str, Path]:
    roots = (Path(__file__).parent, *extra_roots)
    return {file.stem: file for root in roots for file in root.glob("*/sql/*.sql")}


def list_spec_names() -> set[str]:
    """Return the names of all specs. A spec that defines a query shares that query's name."""
    return set(_files())


def build_spec_sql(name: str, *extra_roots: Path) -> str:
    """Build a self-contained SELECT for ``name`` over the input tables, with dependencies as CTEs.

    ``extra_roots`` are other packages whose specs depend on the ones in this library.
    """
    files = _files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(statement):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = statement

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
