"""Reference SQL for jobs whose result plain SQL can state.

Each ``.sql`` file beside the operators is DuckDB SQL over the input tables
registered as views under their names (``listings``, ``captures``, ...).
Tests compare the jobs with these queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, one per ``.sql`` file."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
