"""Reference queries for corpus jobs, written in DuckDB SQL against views named after the tables."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if it has no SQL equivalent."""
    sql_file = resources.files(__package__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
