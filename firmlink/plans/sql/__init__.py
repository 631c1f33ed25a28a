"""SQL statements of queries that plain SQL can state, one file per query.

Each file reads the source tables by their names and returns what the query
of the same name returns, so it can be run on another engine (DuckDB in the
tests) over the same Parquet files to check the Spark result.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(FOLDER.glob("*.sql"))}
