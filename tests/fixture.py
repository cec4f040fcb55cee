"""The small golden count sheet used by the unit tests (all values made up for the
tests): twelve count rows at two stations and a five-code lookup."""

from __future__ import annotations

import datetime as dt

from abundance.sources.tables import CELL_COUNTS, TAXA_GROUPS, TAXA_LEVELS, TAXA_LOOKUP

D = dt.date

# site, col_date, al, vol, tot_mag, sp_code, total, al_notes, qaqc
ROWS = [
    ("LM", D(2019, 1, 15), 1.0, "0.5", "200x", 1001.0, 10.0, 0.0, 0.0),
    ("LM", D(2019, 1, 15), 1.0, "0.5", "200x", 1002.0, 4.0, 0.0, 0.0),
    ("LM", D(2019, 1, 15), 2.0, "0.5", "200X", 1001.0, 6.0, 0.0, 0.0),
    ("LM", D(2019, 1, 15), 3.0, "0.25", "200x", 2001.0, 50.0, 1.0, 0.0),
    ("GR", D(2019, 1, 15), 1.0, "1", "200x", 2001.0, 8.0, 0.0, 0.0),
    ("GR", D(2019, 1, 15), 1.0, "1", "200x", 4001.0, 2.0, 0.0, 0.0),
    ("GR", D(2019, 1, 15), 2.0, "1", "400X", 2001.0, 4.0, 0.0, 0.0),
    ("LM", D(2019, 4, 10), 1.0, "2", "200x", 1001.0, 6.0, 0.0, 0.0),
    ("LM", D(2019, 4, 10), 2.0, "2", "200x", 1002.0, 10.0, 2.0, 0.0),
    ("LM", D(2019, 4, 10), 1.0, "2", "200x", 2001.0, 2.0, 0.0, 1.0),
    ("GR", D(2018, 12, 5), 1.0, "1", "200x", 1001.0, 3.0, 0.0, 0.0),
    ("GR", D(2019, 4, 10), 1.0, "2", "200x", 1999.0, 4.0, 0.0, 0.0),
]

# code, description, genus code, genus name, high-level code, high-level name, group
LOOKUP = [
    (1001.0, "Taxon a", 100.0, "Genus A", 1.0, "Diatoms", "diatom"),
    (1002.0, "Taxon b", 100.0, "Genus A", 1.0, "Diatoms", "diatom"),
    (2001.0, "Taxon c", 200.0, "Genus B", 2.0, "Dinoflagellates", "dino"),
    (3001.0, "Taxon d", 300.0, "Genus C", 2.0, "Dinoflagellates", "dino"),
    (4001.0, "Taxon e", 400.0, "Genus D", 4.0, "Other", "other"),
]


def counts_df(spark, rows=ROWS):
    """Count rows in the full twenty-column layout (bookkeeping columns NULL,
    except set and identification dates a few days after collection)."""
    full = []
    for r in rows:
        col_date = r[1]
        later = col_date + dt.timedelta(days=3) if col_date else None
        full.append(tuple(r) + (later, later, None, None, None, None, None, later, None, None,
                                None))
    return spark.createDataFrame(full, CELL_COUNTS)


def lookup_df(spark, rows=LOOKUP):
    return spark.createDataFrame([r[:6] for r in rows], TAXA_LOOKUP)


def levels_df(spark, rows=LOOKUP):
    return spark.createDataFrame([(r[0], r[1], r[4], r[5]) for r in rows], TAXA_LEVELS)


def groups_df(spark, rows=LOOKUP):
    return spark.createDataFrame([(r[0], r[1], r[6], None) for r in rows], TAXA_GROUPS)


def change(rows, index, **values):
    """A copy of ``rows`` with fields of row ``index`` (0-based) replaced."""
    names = ["site", "col_date", "al", "vol", "tot_mag", "sp_code", "total", "al_notes", "qaqc"]
    out = [list(r) for r in rows]
    for k, v in values.items():
        out[index][names.index(k)] = v
    return [tuple(r) for r in out]
