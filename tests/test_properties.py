"""Properties on random small count sheets (all rows made up by the test)."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from abundance.plans import species
from tests.fixture import counts_df

SITES = ["LM", "GR", None]
DATES = [dt.date(2019, 1, 15), dt.date(2019, 2, 12)]
CODES = [1001.0, 1002.0, 2001.0, 1057.5, None]
VOLS = ["0.5", "1", "??", None, "0.25"]

row = st.tuples(
    st.sampled_from(SITES), st.sampled_from(DATES), st.sampled_from([1.0, 2.0]),
    st.sampled_from(VOLS), st.sampled_from(["200x", "400x", "400X"]), st.sampled_from(CODES),
    st.sampled_from([0.0, 3.0, 10.0, None]), st.sampled_from([0.0, 1.0, 2.0, None]),
    st.sampled_from([0.0, 1.0]),
)


def _vol(v):
    try:
        return float(v.strip()) if v is not None else None
    except ValueError:
        return None


def _code(c):
    if c is None:
        return None
    return str(int(c)) if float(c).is_integer() else str(c)


def brute_force_diversity(rows):
    """The widen / zero-fill / pool / lengthen procedure, in pandas."""
    recs = [dict(site=r[0], col_date=r[1], al=int(r[2]), vol=_vol(r[3]), code=_code(r[5]),
                 total=None if r[6] is None else int(r[6]), flag=r[7])
            for r in rows if r[7] is not None and r[7] != 1.0]
    if not recs:
        return {}
    df = pd.DataFrame(recs)
    keys = ["site", "col_date", "code", "al"]

    def strict(s):
        return None if s.isna().any() else s.sum()

    g = df.groupby(keys, dropna=False).agg(v=("vol", strict), c=("total", strict)).reset_index()
    g = g.astype({"site": object, "code": object})
    g["site"] = [None if isinstance(x, float) else x for x in g["site"]]
    g["code"] = [None if isinstance(x, float) else x for x in g["code"]]
    g["v"] = pd.to_numeric(g["v"]).fillna(0.0)
    g["c"] = pd.to_numeric(g["c"]).fillna(0.0)
    out = {}
    taxa = list(dict.fromkeys(g["code"].tolist()))
    for (site, date), part in g.groupby(["site", "col_date"], dropna=False):
        site = None if isinstance(site, float) else site
        vol = part.drop_duplicates(["al", "v"])["v"].sum()
        for t in taxa:
            sel = part[part["code"].isna()] if t is None else part[part["code"] == t]
            n = sel["c"].sum()
            if vol != 0:
                d = n / vol
            else:
                d = math.nan if n == 0 else math.inf
            out[(site, date, t)] = d
    return out


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30), st.integers(min_value=1, max_value=5))
def test_species_density_ignores_partitioning(spark, rows, parts):
    df = counts_df(spark, rows)
    a = species.species_density(df).collect()
    b = species.species_density(df.repartition(parts)).collect()
    assert sorted(map(_text_row, a)) == sorted(map(_text_row, b))


def _text_row(r):
    return tuple(str(x) for x in r)
