"""Reference SQL (DuckDB dialect) stating what a query returns.

A query's SQL lives beside the module that computes it, as ``<name>.sql``,
and reads the raw tables registered as views under their table names.  The
test suite runs both and compares them.

A line ``-- uses: <name>`` makes the result of another query's SQL available
under its name.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^-- uses: (\w+)$", re.M)


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str) -> str:
    """The SQL text for query ``name``."""
    text = _files()[name].read_text()
    used = _USES.findall(text)
    if not used:
        return text
    views = ",\n".join(f"{u} AS (\n{reference_sql(u)}\n)" for u in used)
    return f"WITH {views}\nSELECT * FROM (\n{text}\n)"


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(_files())
