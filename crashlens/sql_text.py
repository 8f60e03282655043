"""Load the DuckDB reference SQL that defines expected query results independently of Spark.

Each statement is in a ``.sql`` file next to its Spark implementation, and tests compare the two.
Use ``${name}`` to include another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def read_sql(name: str) -> str:
    """Read the SQL statement ``name``, recursively expanding its includes."""
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        raise FileNotFoundError(f"No SQL statement is called {name!r}")
    sql = path.read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: read_sql(match.group(1)), sql)
