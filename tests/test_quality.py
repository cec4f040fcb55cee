"""Quality reports, including a heavily repeated row."""

from __future__ import annotations
from abundance.plans.corrections import distinct_rows
from tests.fixture import counts_df


NOTES = "site string, col_date date, al double, sp_code double, ent_name string, ent_notes string, total double"


def test_notes_are_compared_by_a_short_digest(spark):
    counts = spark.createDataFrame([("GR", None, 1.0, 7.0, n, m, 1.0) for n, m in
                                    (("x", None), (None, "x"), (None, "x"), ("", "x"))], NOTES)
    full = counts_df(spark, []).unionByName(counts, allowMissingColumns=True)
    once = distinct_rows(full)
    assert sorted(r.n_copies for r in once.collect()) == [1, 1, 2]
    assert "unhex(md5(" in once._jdf.queryExecution().optimizedPlan().toString()
