"""Reference SQL of the jobs, for checking them with another engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, tables
registered as views under their names) what the job of the same name
returns. A ``{other}`` placeholder inlines ``sql/other.sql`` as a subquery,
so shared steps such as the parsed log samples are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The reference SQL of ``name`` with its includes expanded."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())

    def expand(match: re.Match[str]) -> str:
        inner = match.group(1)
        if (SQL_DIR / f"{inner}.sql").exists():
            return reference_sql(inner)
        return match.group(0)

    return _INCLUDE.sub(expand, text)


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
