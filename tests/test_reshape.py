"""Matrices, transposition, fills and ordered numbering."""

from __future__ import annotations

import pytest

from abundance.operators.aggregates import sum_all_columns
from abundance.operators.reshape import (
    fill_blank,
    fill_zero,
    pivot_longer,
    pivot_wider,
    transpose_with_header,
    with_position,
)
from pyspark.sql import functions as F


def test_pivot_wider_names_and_nulls(spark):
    long = spark.createDataFrame(
        [("A", "m1", "1001", 1.0), ("A", "m2", None, 2.0), ("B", "m1", "1002", 3.0)],
        "site string, ym string, code string, v double")
    wide = pivot_wider(long, ["site", "ym"], "code", "v")
    assert wide.columns == ["site", "ym", "1001", "1002", "NA"]
    rows = {(r.site, r.ym): tuple(r)[2:] for r in wide.collect()}
    assert rows[("A", "m2")] == (None, None, 2.0)
    back = pivot_longer(wide, ["site", "ym"], "code", "v")
    assert back.count() == 3 * 3


def test_pivot_collision(spark):
    long = spark.createDataFrame(
        [("A", "m1", "1001", 1.0, 2), ("A", "m1", "1001", 5.0, 1)],
        "site string, ym string, code string, v double, d int")
    with pytest.raises(Exception, match="more than one value"):
        pivot_wider(long, ["site", "ym"], "code", "v").collect()
    listed = pivot_wider(long, ["site", "ym"], "code", "v", on_collision="list", order_within="d")
    assert listed.collect()[0]["1001"] == [5.0, 1.0]


def test_transpose_repeated_codes(spark):
    lk = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c"), (None, "d")],
                               "code string, name string")
    with pytest.raises(Exception, match="more than once"):
        transpose_with_header(lk, "code", ["name"]).collect()
    t = transpose_with_header(lk, "code", ["name"], on_repeat="suffix")
    assert t.columns == ["position", "attribute", "1", "2", "2_2", "NA"]
    assert tuple(t.collect()[0])[2:] == ("a", "b", "c", "d")


def test_fills(spark):
    df = spark.createDataFrame([(None, float("nan"), None, "x")],
                               "a long, b double, c string, d string")
    assert tuple(fill_zero(df).collect()[0]) == (0, 0.0, None, "x")
    assert tuple(fill_blank(df).collect()[0]) == (" ", "NaN", " ", "x")


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("k"))
    numbered = with_position(df, [F.col("k")], "pos").collect()
    assert sorted(r.pos for r in numbered) == list(range(1, 5001))
    assert all(r.pos == r.k + 1 for r in numbered)


def test_pivot_wider_fills_gaps_anywhere(spark):
    long = spark.createDataFrame([(1, "b", 1.0), (1, "e", 2.0), (2, "a", 3.0), (2, "f", 4.0), (3, "x", 5.0)],
                                 "row int, name string, v double")
    wide = pivot_wider(long, ["row"], "name", "v", values=list("abcdef"))
    assert sorted(map(tuple, wide.collect())) == [
        (1, None, 1.0, None, None, 2.0, None), (2, 3.0, None, None, None, None, 4.0), (3, *[None] * 6)]


def test_sum_all_columns_misses_blanks(spark):
    """Aliquot 2 of sample A has no genus y, and one of its x cells in sample B is blank."""
    cells = spark.createDataFrame(
        [("A", 1, "x", 1), ("A", 2, "x", 2), ("A", 1, "y", 5), ("B", 1, "x", 3), ("B", None, "x", None), ("B", None, "y", 1),
         ("B", 1, "y", 1), (None, 1, "x", 4)], "s string, al int, g string, n long")
    got = sum_all_columns(cells, ["s"], "al", "g", "n").collect()
    assert {(r.s, r.g): r.n for r in got} == {("A", "x"): 3, ("A", "y"): None, ("B", "x"): None, ("B", "y"): 2, (None, "x"): 4}
