"""Densities, matrices, summaries and tags of the golden count sheet, worked out by
hand from the density formula."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from abundance.plans import  screened, species
from tests.fixture import ROWS, change, counts_df, lookup_df


def test_species_protocol_densities(spark):
    d = species.species_density(counts_df(spark))
    got = {(r.site, r.ym, r.sp_code): r.density for r in d.collect()}
    assert got == {
        ("GR", "2018-Dec", "1001"): 3.0,
        ("GR", "2019-Jan", "2001"): 6.0,
        ("GR", "2019-Jan", "4001"): 1.0,
        ("GR", "2019-Apr", "1999"): 2.0,
        ("LM", "2019-Jan", "1001"): 16.0,
        ("LM", "2019-Jan", "1002"): 4.0,
        ("LM", "2019-Apr", "1001"): 3.0,
        ("LM", "2019-Apr", "2001"): 1.0,
    }
    row = [r for r in d.collect() if r.site == "LM" and r.sp_code == "1001" and r.month == "Jan"][0]
    assert row.sitedate == "LM2019-01-15"
    assert row.ID == "1001_2019-01-15_LM"
    assert row.year == 2019 and row.tot_sam_vol == 1.0 and row.sp_counts_sample == 16


def test_screened_levels(spark):
    c, lk = counts_df(spark), lookup_df(spark)
    sp = {(r.site, r.ym, r.sp_code): (r.tot_sam_vol, r.sp_density)
          for r in screened.screened_species_density(c).collect()}
    assert sp == {
        ("GR", "2019-Jan", "2001"): (1.0, 8.0),
        ("GR", "2019-Apr", "1999"): (2.0, 2.0),
        ("LM", "2019-Jan", "1001"): (1.0, 16.0),
        ("LM", "2019-Jan", "1002"): (1.0, 4.0),
        ("LM", "2019-Apr", "1001"): (2.0, 3.0),
    }
    ge = {(r.site, r.ym, r.genus_code): r.genus_density
          for r in screened.genus_density(c, lk).collect()}
    assert ge == {("GR", "2019-Jan", "200"): 8.0, ("GR", "2019-Apr", None): 2.0,
                  ("LM", "2019-Jan", "100"): 20.0, ("LM", "2019-Apr", "100"): 3.0}
    hi = {(r.site, r.ym, r.hi_lvl_code): r.hi_lvl_density
          for r in screened.high_level_density(c, lk).collect()}
    assert hi == {("GR", "2019-Jan", "2"): 8.0, ("GR", "2019-Apr", None): 2.0,
                  ("LM", "2019-Jan", "1"): 20.0, ("LM", "2019-Apr", "1"): 3.0}
    check = screened.level_consistency_check(c, lk).collect()
    assert all(r.consistent for r in check) and len(check) == 4


def test_code_compared_as_text(spark):
    rows = change(change(ROWS, 0, sp_code=500.0), 1, sp_code=10000.0)
    d = {r.sp_code: r.sp_density for r in screened.screened_species_density(counts_df(spark, rows))
         .where(F.col("site") == "LM").where(F.col("ym") == "2019-Jan").collect()}
    assert "500" not in d and d["10000"] == 4.0
