"""Expected results of the jobs as DuckDB SQL, for testing.

Each statement is the shared prefix ``sql/feed_readings.sql`` (landed files,
cells, city dimension, checked cells and readings) followed by the job's own
``sql/<job>.sql``; it runs against views named after the tables.  The SQL is
written independently of the Spark plans so that the two can be compared.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX_FILE = "feed_readings.sql"


def expected_sql(job: str) -> str | None:
    """The full DuckDB statement stating ``job``'s result, or None."""
    tail = SQL_DIR / f"{job}.sql"
    if not tail.exists():
        return None
    return (SQL_DIR / PREFIX_FILE).read_text() + "\n" + tail.read_text()


def expected_jobs() -> list[str]:
    """Names of the jobs that have an expected-result statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != PREFIX_FILE)
