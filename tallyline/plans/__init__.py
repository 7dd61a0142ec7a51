"""Jobs over the marketplace tables: each takes a session and the folder holding
the tables and returns a lazy DataFrame.

Some jobs ship with a DuckDB statement that states the same result
independently (``<job>.sql`` beside these modules, written against views named
after the tables); the test suite runs both over the same tables and compares
them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what the job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
