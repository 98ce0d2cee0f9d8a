"""Reference implementations of the tables and reports in DuckDB SQL.

Each package keeps its queries in its ``sql`` folder, one file per result. They favour clarity over
scalability, and the tests compare the Spark jobs against them. A query may reference another query
by its file name.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_PACKAGE = Path(__file__).parent
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL files as standalone queries over views of the raw tables, keyed by name."""
    files = (
        file
        for folder in (_PACKAGE, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    )
    queries = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return {name: _build_standalone_query(name, queries) for name in queries}


def _build_standalone_query(name: str, queries: Mapping[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _RELATION_PATTERN.findall(queries[cte_name]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = queries[cte_name]

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
