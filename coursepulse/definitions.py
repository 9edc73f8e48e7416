"""Reference SQL definitions of the jobs' outputs, in the DuckDB dialect.

Each query is stored in the `sql` directory next to its job. It references the raw tables by name
and can include another query with a `${name}` placeholder.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_sql(name: str) -> str:
    """Load the named SQL query with all includes expanded."""
    (path,) = Path(__file__).parent.rglob(f"sql/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `${name}` placeholder with the query of that name."""
    return _INCLUDE.sub(lambda match: load_sql(match[1]), sql)
