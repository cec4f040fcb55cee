"""Laboratory reports, trends, ordination, outlook and the published archive, worked out by hand.

All counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from abundance.plans import laboratory, ordination, outlook, trends
from tests.fixture import counts_df
from tests.test_stations import densities, row

D = dt.date


def test_chance_of_chi_square():
    """Values from printed tables."""
    for x, degrees, chance in ((3.841, 1, 0.05), (6.635, 1, 0.01), (5.991, 2, 0.05), (11.345, 3, 0.01), (18.307, 10, 0.05), (0.0, 2, 1.0)):
        assert laboratory.chance_of_chi_square(x, degrees) == pytest.approx(chance, abs=2e-5)


def test_aliquot_agreement(spark):
    jan, feb = D(2019, 1, 1), D(2019, 2, 1)
    rows = [
        # Volumes 1 and 3.  Species 1: 10 + 30 cells as expected.  Species 2: 20 + 0 instead of 5 + 15.
        row("A", jan, 1.0, 10.0), row("A", jan, 1.0, 30.0, al=2.0, vol="3"), row("A", jan, 2.0, 20.0),
        row("A", jan, 3.0, None), row("A", jan, 4.0, 0.0),
        row("A", feb, 1.0, 10.0),  # one aliquot only
        row("B", jan, 1.0, 10.0), row("B", jan, 1.0, 10.0, al=2.0, vol="bad")]
    got = sorted(map(tuple, laboratory.aliquot_agreement(counts_df(spark, rows)).collect()))
    assert got == [("A", jan, "1", 2, 40.0, 0.0, False), ("A", jan, "2", 2, 20.0, 15 * 15 / 5 + 15, True)]


def test_backlog_balances(spark):
    counts = counts_df(spark, [row("A", D(2019, 1, 10), 1.0, 1.0), row("A", D(2019, 1, 31), 1.0, 1.0), row("B", D(2019, 4, 30), 1.0, 1.0),
                               row("B", D(2019, 4, 30), 2.0, 1.0)])  # identified three days later
    got = sorted(map(tuple, laboratory.lab_backlog(counts).collect()))
    assert got == [(D(2019, 1, 1), 2, 1, 1, 0), (D(2019, 2, 1), 0, 1, 0, None), (D(2019, 3, 1), 0, 0, 0, None),
                   (D(2019, 4, 1), 1, 0, 1, 0), (D(2019, 5, 1), 0, 1, 0, None)]


def test_seasonal_trend(spark):
    dens = densities(spark, [("A", D(y, 1, 5), "1", d) for y, d in ((2014, 1.0), (2015, 3.0), (2016, 3.0), (2018, 9.0))]
                     + [("A", D(2015, 7, 1), "2", 4.0), ("A", D(2016, 7, 1), "2", None), ("A", D(2014, 1, 20), "2", 6.0)])
    got = {r.sp_code: r for r in trends.seasonal_trend_test(dens).collect()}
    # Species 1: Januaries 0.5 (two dates in 2014), 3, 3, 9; Julys 0, 0.
    slopes = sorted([2.5, 1.25, 8.5 / 4, 0, 2, 3, 0])
    variance = (4 * 3 * 13 - 2 * 1 * 9) / 18
    assert (got["1"].n_pairs, got["1"].score) == (7, 5) and got["1"].slope == pytest.approx(slopes[3])
    assert got["1"].z == pytest.approx(4 / math.sqrt(variance))
    # Species 2: Januaries 3, 0, 0, 0; its July of 2016 is unknown, which leaves one value.
    assert (got["2"].n_pairs, got["2"].score, got["2"].slope) == (6, -3, -0.375)


def test_seasonal_trend_of_rare_species_equals_all_pairs(spark):
    """Months without a species count as 0, yet no row is made for them."""
    some = random.Random(5)
    days = [D(y, m, 3) for y in range(2014, 2020) for m in (1, 2, 7) if some.random() < 0.8]
    found = {(s, d): some.choice([0.0, 1.0, 2.0, 5.0]) for s in "12345" for d in days if some.random() < int(s) / 5}
    out = trends.seasonal_trend_test(densities(spark, [("A", d, s, v) for (s, d), v in found.items()]))
    assert "Generate" not in out._jdf.queryExecution().optimizedPlan().toString()
    visited = {d for _, d in found}
    for r in out.collect():
        pairs = [(a, b) for a in visited for b in visited if a.month == b.month and a.year < b.year]
        rises = [(found.get((r.sp_code, b), 0.0) - found.get((r.sp_code, a), 0.0)) / (b.year - a.year) for a, b in pairs]
        assert (r.n_pairs, r.score) == (len(pairs), int(sum(np.sign(rises))))
        assert r.slope == pytest.approx(float(np.median(rises)))


def test_ordination_equals_a_plain_decomposition(spark, tmp_path):
    some = random.Random(4)
    rows = [("A", D(2019, 1, 1) + dt.timedelta(days=i), f"{s}.5", some.expovariate(1 / (1 + s))) for i in range(40) for s in range(5)
            if some.random() < 0.7]
    got = ordination.community_ordination(densities(spark, rows), str(tmp_path / "a")).collect()
    table = np.zeros((40, 5))
    for _, day, code, d in rows:
        table[(day - D(2019, 1, 1)).days, int(code[0])] = d
    table = table[table.sum(axis=1) > 0]
    table = np.sqrt(table / table.sum(axis=1, keepdims=True))
    centred = table - table.mean(axis=0)
    axes = np.linalg.svd(centred)[2][:2]
    axes *= np.sign(axes[np.arange(2), np.abs(axes).argmax(axis=1)])[:, None]
    found = np.array([[r.axis1, r.axis2] for r in sorted(got)])
    assert np.allclose(found, centred @ axes.T, atol=1e-9)
    weights = sorted(map(tuple, spark.read.parquet(str(tmp_path / "a/weights")).collect()))
    assert np.allclose([w[1:] for w in weights], axes.T, atol=1e-9)

    alike = densities(spark, [("A", D(2019, m, 1), "1", 2.0) for m in (1, 2, 3)])
    for few in (alike, alike.limit(1), alike.limit(0)):
        scores = ordination.community_ordination(few, str(tmp_path / f"b{few.count()}")).collect()
        assert all((r.axis1, r.axis2) == (0.0, 0.0) for r in scores) and len(scores) == few.count()


def test_outlook_learns_stations_from_the_past_only(spark, tmp_path):
    days = [D(2017, 1, 1) + dt.timedelta(days=30 * i) for i in range(48)]
    rows = [(s, d, "1", 90.0 if s == "always" else 1.0) for s in ("always", "never") for d in days]
    first = outlook.bloom_outlook_job(densities(spark, rows), str(tmp_path / "a"))
    n, model, constant = spark.read.parquet(str(tmp_path / "a/errors")).first()
    assert n > 10 and constant == pytest.approx(0.25) and model < 0.1 * constant
    last = first.where("next_date IS NULL").collect()
    assert len(last) == 2 and all(r.next_bloomed is None and r.probability is not None for r in last)
    # A late change of fortune alters no earlier probability.
    turned = [(s, d, c, 90.0 if d == days[-1] else v) for s, d, c, v in rows]
    second = outlook.bloom_outlook_job(densities(spark, turned), str(tmp_path / "b"))
    one, two = ({(r.site, r.col_date): r.probability for r in t.collect() if r.col_date < days[-1]} for t in (first, second))
    assert one == two
    assert outlook.bloom_outlook_job(densities(spark, rows[-1:]), str(tmp_path / "c")).first().probability == 0.5
