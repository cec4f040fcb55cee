"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("cell_counts", "legacy_sheet", "taxa_lookup", "taxa_levels", "taxa_groups")


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def bag(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _pair_leftovers(extra: Counter, missing: Counter, rel: float) -> bool:
    """Rows left over after exact matching still agree when each one pairs
    with a row on the other side whose floats differ only in rounding."""
    rest = list(missing.elements())
    for row in extra.elements():
        for i, other in enumerate(rest):
            if _close(row, other, rel):
                del rest[i]
                break
        else:
            return False
    return not rest


def assert_same(spark_df, sql: str, root: str, digits: int = 12) -> int:
    """Spark result and reference SQL agree on column names and on the
    multiset of rows (floats to ``digits`` significant digits, or within a
    relative ``10**-digits`` where rounding lands on either side of a digit)."""
    cols, expected = duck_rows(sql, root)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = bag(got, digits), bag(expected, digits)
    if a != b and not _pair_leftovers(a - b, b - a, 10.0 ** -digits):
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {extra}; "
                             f"only in SQL: {missing}")
    return len(got)
