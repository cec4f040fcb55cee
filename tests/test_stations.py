"""Analyses of stations' series, repairs, releases and yearly means, worked out by hand.

All counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from abundance.plans import corrections, releases, trends
from abundance.plans.species import species_density
from abundance.sources.tables import LEGACY_SHEET, TAXA_LEVELS
from tests.fixture import counts_df

D = dt.date
NAN = float("nan")


def densities(spark, rows):
    """Densities given as site, date, code, density."""
    return spark.createDataFrame(rows, "site string, col_date date, sp_code string, density double")


def row(site, date, code, total, al=1.0, vol="1", mag="200x", mode=0.0):
    return site, date, al, vol, mag, code, total, mode, 0.0


def entered(spark, rows):
    """Count rows, each followed by its entry date."""
    return counts_df(spark, [r[:-1] for r in rows]).drop("ent_date").join(spark.createDataFrame(
        [(r[1], r[2], r[5], r[-1]) for r in rows], "col_date date, al double, sp_code double, ent_date date"),
        ["col_date", "al", "sp_code"])


def _written(folder):
    paths = [os.path.join(d, f) for d, _, files in os.walk(folder) for f in files]
    return {p: os.stat(p).st_mtime_ns for p in paths}


def test_release_lists_additions_and_revisions_and_leaves_older_ones_alone(spark, tmp_path):
    jan, feb, mar = (D(2019, m, 1) for m in (1, 2, 3))
    old, new, later = D(2019, 6, 1), D(2020, 6, 1), D(2021, 6, 1)
    counts = entered(spark, [
        (*row("A", jan, 1.0, 4.0), old), (*row("A", jan, 2.0, 6.0), old), (*row("A", jan, 2.0, 6.0, al=2.0), new),
        (*row("A", feb, 1.0, 4.0), old), (*row("A", feb, 3.0, 5.0), new),
        (*row("A", mar, 1.0, 4.0), later), (*row("A", mar, 2.0, 4.0), None)])
    folder = str(tmp_path)
    first = releases.write_release(counts, D(2019, 12, 31), folder)
    before = _written(folder)
    got = releases.release_changes_job(counts, folder)
    # The new aliquot doubles January's volume, so both of its species change.
    assert sorted(map(tuple, got.collect())) == [
        ("A", jan, "1", "revised", 4.0, 2.0), ("A", jan, "2", "revised", 6.0, 6.0), ("A", feb, "3", "added", None, 5.0)]
    after = _written(folder)
    assert before.items() <= after.items() and len(after) > len(before) and first.count() == 3
    with pytest.raises(Exception, match="exist"):
        releases.write_release(counts, D(2019, 12, 31), folder)
    assert releases.release_changes(first, first).count() == 0


def test_repairs_settle_volumes_and_ignore_repeats_and_case(spark, tmp_path):
    jan = D(2019, 1, 1)
    rows = [row("LM", jan, 1.0, 4.0, vol="0.5"), row("LM", jan, 2.0, 1.5, vol=" 0.50"), row("LM", jan, 3.0, 2.0, vol="5"),
            row("LM", jan, 1.0, 4.0, al=2.0, vol="2"), row("LM", jan, 2.0, 1.0, al=2.0, vol="1"),
            row("GR", jan, 1.0, 3.0, vol="bad"), row("GR", jan, 9.0, None)]
    got = corrections.corrected_density_job(counts_df(spark, rows), str(tmp_path / "a"))
    want = sorted([("LM", jan, "1", 8.0, 1.5, 8 / 1.5), ("LM", jan, "2", 2.5, 1.5, 2.5 / 1.5), ("LM", jan, "3", 2.0, 1.5, 2 / 1.5),
                   ("GR", jan, "1", 3.0, 1.0, 3.0), ("GR", jan, "9", None, 1.0, None)])
    assert sorted(map(tuple, got.collect())) == want
    assert spark.read.parquet(str(tmp_path / "a/settled_volumes")).select("site", "al", "vol_ml").orderBy("al").collect() == [
        ("LM", 1.0, 0.5), ("LM", 2.0, 1.0)]

    typed_badly = rows + [("lm ", *rows[0][1:]), (" Lm", *rows[2][1:]), rows[4]]
    again = corrections.corrected_density_job(counts_df(spark, typed_badly), str(tmp_path / "b"))
    assert sorted(map(tuple, again.collect())) == want
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "b/renamed_stations")).collect())) == [(" Lm", "LM", 1), ("lm ", "LM", 1)]
    assert [r[0] for r in spark.read.parquet(str(tmp_path / "b/repeated_rows")).select("n_left_out").collect()] == [1, 1, 1]


def test_yearly_means_count_absent_categories_as_zero(spark):
    jan, feb, mar = (D(2019, m, 1) for m in (1, 2, 3))
    counts = counts_df(spark, [
        row("A", jan, 1.0, 4.5, vol="0.5"), row("A", jan, 2.0, 1.0, vol="0.5"), row("A", feb, 1.0, 3.0),
        row("A", mar, 2.0, None), row("A", mar, 8.0, 5.0, mag=" 400X"), row("B", jan, 8.0, 0.0, vol="0")])
    legacy = spark.createDataFrame([("A", "14/03/2019", "1", "2", "200x", "1", "6", "0", "0", None, None)], LEGACY_SHEET)
    # Code 1 is listed twice with one category, and once more with another.
    levels = spark.createDataFrame([(1.0, "a", 10.0, "x"), (1.0, "b", 10.0, "y"), (1.0, "c", 20.0, "z"), (2.0, "d", 20.0, "z")], TAXA_LEVELS)
    record = trends.whole_record(counts, legacy)
    assert record.count() == 7 and record.where("sheet = 'old'").select("col_date", "total").collect() == [(D(2019, 3, 14), 6.0)]
    got = {(r.site, r.year, r.hi_lvl_code): (r.n_samples, r.mean_density) for r in trends.annual_means(record, levels).collect()}
    assert got.pop(("B", 2019, None))[0] == 1
    # Category 10: densities 9, 3, 0 and 3.  Category 20: 11, 3, unknown and 3.
    assert got == {("A", 2019, "10"): (4, 15 / 4), ("A", 2019, "20"): (4, 17 / 3)}
