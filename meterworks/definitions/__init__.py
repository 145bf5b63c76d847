"""Reference DuckDB SQL definitions of the jobs' expected results.

A job whose result can be expressed in SQL has a ``<job>.sql`` file next to its code. The query is written for
clarity rather than scale, and the tests compare the Spark job's output against it. Macros shared by
several definitions live in this directory: ``{{valid_trips trips_raw}}`` expands to the contents of
``valid_trips.sql`` with ``trips_raw`` substituted for ``$1``.
"""

import re
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_MACRO_PATTERN = re.compile(r"\{\{(\w+) ([\w.]+)\}\}")


def load_sql_definitions(folder: Path = _SHARED_SQL_DIR.parent) -> dict[str, str]:
    """Recursively load the SQL definitions in a directory, keyed by job name and with macros expanded."""
    files = sorted(
        file for file in folder.rglob("*.sql") if file.parent != _SHARED_SQL_DIR
    )
    return {
        file.stem: expand_macros(file.read_text(encoding="utf-8")) for file in files
    }


def expand_macros(sql: str) -> str:
    """Recursively expand the shared macros in a SQL statement."""

    def expand_match(match: re.Match) -> str:
        template = (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_macros(template.replace('$1', match[2]))})"

    return _MACRO_PATTERN.sub(expand_match, sql)
