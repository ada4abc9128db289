"""Access to the DuckDB statements that state what each job returns."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The DuckDB SQL for ``job``, over views named after the feeds."""
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
