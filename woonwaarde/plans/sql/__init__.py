"""Reference SQL (DuckDB dialect) stating what a query returns.

Each file is named for the result it computes and reads the input tables as
views under their own names. The test suite runs it next to the Spark query
and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
