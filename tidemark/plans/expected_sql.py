"""Expected results, as SQL, for jobs whose result a plain SQL query over the given tables can state.

Each ``sql/<job>.sql`` file computes, in standard SQL (written for DuckDB) over views named
after the tables, exactly what the job of the same name returns. The tests run both and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
