"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name
returns, over the input tables registered as views under their table
names (event_store, store_files, store_commits, topic_records,
stream_progress). Tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
