"""Reference implementations of the jobs in plain SQL (DuckDB dialect).

Each statement is a ``.sql`` file beside the job it describes, written for clarity instead of
scale. The tests compare job output against them. A statement may select from another by its file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_sql_query(name: str, *extra_dirs: Path) -> str:
    """Build the query ``name`` over the bronze tables, with its dependencies included as CTEs."""
    sql_files = {
        path.stem: path
        for directory in (_PACKAGE, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for relation in _RELATION_PATTERN.findall(sql):
            if (
                relation in sql_files
                and relation != statement_name
                and relation not in statements
            ):
                add_with_dependencies(relation)
        statements[statement_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
