"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each file reads the landed tables as views named after them and computes
what the Spark job of the same name returns; tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in this folder."""
    return {path.stem: path.read_text() for path in sorted(FOLDER.glob("*.sql"))}
