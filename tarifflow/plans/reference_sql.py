"""Reference SQL that states what a job returns, for checking the Spark jobs against DuckDB.

Each ``sql/<job>.sql`` file runs over the raw tables registered as views under
their own names. ``{modelling}`` in a file stands for the common table
expressions of ``sql/modelling_table.sql``, which end in a ``modelling`` view.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "modelling_table")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with the modelling table expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    if "{modelling}" in text:
        text = text.replace("{modelling}", (SQL_DIR / "modelling_table.sql").read_text().strip())
    return text
