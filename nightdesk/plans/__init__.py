"""The jobs of an election night, each a function of ``(spark, data_dir)``.

``reference_sql(name)`` returns a plain-SQL statement of what a job
computes, written for DuckDB over the same tables; the test suite compares
the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of a job, from ``plans/sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
