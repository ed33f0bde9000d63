"""Reference SQL of the queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the data folder's tables
registered as views under their own names. The test suite runs it next to the Spark
query and compares the two results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
