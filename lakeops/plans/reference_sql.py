"""Reference SQL of the jobs whose result plain SQL can state, one ``.sql`` file per job in
``sql/`` named after it. The statements read the input tables as views named after the tables
(DuckDB dialect); tests run them beside the Spark jobs and compare the rows."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
