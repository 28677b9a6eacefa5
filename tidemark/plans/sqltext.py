"""Small builders for the DuckDB SQL that states what the jobs return.

The SQL is written over the stored tables (views named after them) and is
used by the test suite to check the Spark jobs against an independent engine.
"""

from __future__ import annotations


def over(n: int | None = None, key: str = "ticker", order: str = "date", frame: str | None = None) -> str:
    """``OVER (...)`` for a per-ticker window; ``n`` gives a trailing ROWS frame."""
    base = f"PARTITION BY {key} ORDER BY {order}"
    if n is not None:
        base += f" ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
    elif frame is not None:
        base += f" {frame}"
    return f"OVER ({base})"


def strict(expr: str, source: str, n: int) -> str:
    """``expr`` only where the trailing ``n`` rows all hold a non-NULL ``source``."""
    return f"CASE WHEN count({source}) {over(n)} = {n} THEN {expr} END"


def div(num: str, den: str) -> str:
    """Division that is NULL for a zero or NULL divisor."""
    return f"(({num}) / NULLIF(({den}), 0))"


def growth(now: str, before: str) -> str:
    return f"({div(now, before)} - 1)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
