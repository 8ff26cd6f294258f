"""Reference SQL that states what a query returns.

Each ``sql/<query>.sql`` file beside this module is a DuckDB query over
views named like the source tables (``users``, ``movies`` ...); the tests
compare the Spark job with it. ``row_number() OVER ()`` over a view stands
for file order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
