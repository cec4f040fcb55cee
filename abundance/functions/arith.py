"""Arithmetic with the missing-value rules of the count sheets.

* A sum over a group is missing as soon as one part is missing
  (``strict_sum``); Spark's ``sum`` would skip the NULL instead.
* Division and logarithm follow IEEE 754: ``x/0`` is +/-Infinity, ``0/0``
  is NaN, ``ln(0)`` is -Infinity.  Spark raises (ANSI) or returns NULL for
  these, so the special cases are spelled out as ``CASE`` branches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pos_inf() -> Column:
    return F.lit(float("inf"))


def _neg_inf() -> Column:
    return F.lit(float("-inf"))


def _nan() -> Column:
    return F.lit(float("nan"))


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str) -> Column:
    """Sum of a group that is NULL when any value in the group is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def ieee_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double with IEEE results for a zero divisor."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), _null_double())
        .when(d != 0, F.try_divide(n, d))
        .when(F.isnan(n) | (n == 0), _nan())
        .when(n > 0, _pos_inf())
        .otherwise(_neg_inf())
    )


def ieee_log(x: Column | str) -> Column:
    """Natural log: -Infinity at 0, NaN below 0 or for NaN, NULL for NULL."""
    v = _col(x).cast("double")
    return (
        F.when(v.isNull(), _null_double())
        .when(F.isnan(v) | (v < 0), _nan())
        .when(v == 0, _neg_inf())
        .otherwise(F.ln(v))
    )


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes NULL so that averages skip it, as missing values are skipped."""
    v = _col(x).cast("double")
    return F.when(~F.isnan(v), v)
