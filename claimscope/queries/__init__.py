"""Named queries over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Queries that have an
independent statement in SQL keep it beside their code as ``<name>.sql``
(DuckDB dialect, over views named after the tables); the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statement_sql(name: str) -> str:
    """The SQL statement of query ``name``, if it has one."""
    return (SQL_DIR / f"{name}.sql").read_text()


def statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
