"""Reference implementations of the queries in DuckDB SQL.

The statements favour readability over performance; the tests compare query results against them.
`{name}` expands to the subquery in `shared/name.sql`, and `{name:table}` applies it to a table.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

_FRAGMENT_PATTERN = re.compile(r"\{([a-z_]+)(?::([a-z_]+))?\}")


def load_statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """Load a folder's SQL statements with shared fragments expanded, keyed by query name."""
    return {
        path.stem: _expand_fragments(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }


def _expand_fragments(sql: str) -> str:
    def render_subquery(match: re.Match) -> str:
        fragment = (SQL_DIR / "shared" / f"{match[1]}.sql").read_text()
        return f"(\n{_expand_fragments(fragment.replace('{input}', match[2] or ''))})"

    return _FRAGMENT_PATTERN.sub(render_subquery, sql)
