"""Reference SQL of the queries whose result can be stated exactly.

Each ``<query>.sql`` file sits beside the module that computes the query
and is written in a portable dialect (run by DuckDB in the tests, with the
recall tables registered as views under their names).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """All reference SQL texts by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))
            if not p.stem.startswith("_")}
