"""Typed reading of sheet values, labels and IEEE arithmetic."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from abundance.functions import (
    code_text,
    ieee_divide,
    ieee_log,
    parse_decimal,
    record_id,
    sample_key,
    whole_long,
    year_month,
)


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_decimal(spark):
    vals = ["0.5", "0.50", " 1", "1,5", "??", "", "12 cells", "1.0", ".25", "-2", None]
    got = _one(spark, parse_decimal("v"), "v string", [(v,) for v in vals])
    assert got == [0.5, 0.5, 1.0, None, None, None, None, 1.0, 0.25, -2.0, None]


def test_whole_long_and_code_text(spark):
    vals = [1004.0, 10010.0, 1057.5, None, 500.0, -3.0]
    assert _one(spark, whole_long("v"), "v double", [(v,) for v in vals]) == \
        [1004, 10010, None, None, 500, -3]
    assert _one(spark, code_text("v"), "v double", [(v,) for v in vals]) == \
        ["1004", "10010", "1057.5", None, "500", "-3"]


def test_ieee_divide_and_log(spark):
    rows = [(4.0, 2.0), (3.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (None, 1.0), (1.0, None)]
    got = _one(spark, ieee_divide("a", "b"), "a double, b double", rows)
    assert got[0] == 2.0 and got[1] == math.inf and math.isnan(got[2]) and got[3] == -math.inf
    assert got[4] is None and got[5] is None
    logs = _one(spark, ieee_log("a"), "a double", [(0.0,), (-1.0,), (math.e,), (None,)])
    assert logs[0] == -math.inf and math.isnan(logs[1]) and math.isclose(logs[2], 1.0)
    assert logs[3] is None


def test_labels(spark):
    schema = T.StructType([T.StructField("site", T.StringType()),
                           T.StructField("d", T.DateType()),
                           T.StructField("code", T.StringType())])
    rows = [("LM", dt.date(2019, 1, 15), "1001"), (None, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = df.select(year_month("d"), sample_key("site", "d"), record_id("code", "d", "site")).collect()
    assert tuple(got[0]) == ("2019-Jan", "LM2019-01-15", "1001_2019-01-15_LM")
    assert tuple(got[1]) == ("NA-NA", "NANA", "NA_NA_NA")


def test_no_python_udfs_in_density_plan(spark, sf0001):
    from abundance import catalog

    plan = catalog.species_density(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
