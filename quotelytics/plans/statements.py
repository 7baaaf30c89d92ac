"""Reference DuckDB SQL that defines the expected result of each named query.

The statements favour simplicity over scalability; tests validate the Spark results against them.
Each is stored next to its query as ``<name>.sql``, and shared statements are in ``shared_sql``.
Tables use their names in the data directory, and ``@name`` expands to the statement of that name.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for ``name``. Approximate and ML queries have none."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the SQL for ``name``, recursively expanding ``@name`` references into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
