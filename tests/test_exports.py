"""CSV sinks write what reads back."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import types as T

from abundance.operators.reshape import with_position
from tests.fixture import ROWS, counts_df


def _dir():
    return tempfile.mkdtemp(prefix="abundance-export-")


def test_landing_replaces_and_never_appends(spark):
    import pytest

    from abundance.sources.landing import land_counts

    out = os.path.join(_dir(), "landing")
    counts = counts_df(spark)
    land_counts(counts, out)
    with pytest.raises(Exception):
        land_counts(counts, out)
    land_counts(counts, out, replace=True)
    typed = spark.read.parquet(os.path.join(out, "typed"))
    assert typed.count() == 12
    assert "col_year" in typed.columns
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 0


def test_landing_deals_out_a_large_file(spark):
    from abundance.sources.landing import land_counts

    out, coalesce = os.path.join(_dir(), "landing"), "spark.sql.adaptive.coalescePartitions.enabled"
    rows = [(f"S{i}", *ROWS[0][1:]) for i in range(40)]
    spark.conf.set(coalesce, "false")
    try:
        land_counts(counts_df(spark, rows).coalesce(1), out)
    finally:
        spark.conf.unset(coalesce)
    files = os.listdir(os.path.join(out, "typed", "col_year=2019"))
    assert len([f for f in files if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(os.path.join(out, "typed")).count() == 40
