"""SQL statements of what some jobs return, for checking them elsewhere.

Each ``<job>.sql`` file beside the plan modules states one job's result in
plain SQL over the landed tables (registered as views under their table
names), with the job's default parameters.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
