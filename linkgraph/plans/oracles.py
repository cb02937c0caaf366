"""DuckDB statements of what some jobs return, used to check the Spark plans.

Each ``sql/<job>.sql`` file is plain SQL over views named after the tables
(``article_dump``, ``relation_lines``, ``adjacency_lines``, ``rank_lines``).
Only jobs whose result SQL can state completely have a file.
"""

from __future__ import annotations

from pathlib import Path

from linkgraph.plans.converged_sql import STATEMENTS

SQL_DIR = Path(__file__).with_name("sql")

# Streams whose final output equals a batch job's result.
STREAM_EQUALS_BATCH = {
}


def oracle_statements() -> dict[str, str]:
    found = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
    found |= STATEMENTS
    for stream, batch in STREAM_EQUALS_BATCH.items():
        found[stream] = found[batch]
    return found
