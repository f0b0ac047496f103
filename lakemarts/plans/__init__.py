"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Reference SQL for a job, where its result can be stated in SQL, sits beside the job as a
``.sql`` file named after it; :func:`reference_sql` reads one.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` beside the plans (DuckDB dialect, tables as views by name)."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
