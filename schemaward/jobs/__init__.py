"""Ready-to-run jobs over a warehouse directory, and DuckDB reference SQL for them."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Reference SQL of the jobs that have one, keyed by job name.

    Each ``<job>.sql`` file beside the jobs states in plain SQL over the same
    tables (registered as views under their names) what the job returns."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
