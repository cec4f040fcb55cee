"""The three counting protocols and the typed view of count rows they share.

A protocol fixes which rows enter the density formula

    density(sample, taxon) = cells of the taxon in the sample / volume examined

* ``SPECIES`` keeps diversity counts (flag 0) after dropping rows whose raw
  volume is unknown (``??`` or missing) or whose raw magnification is exactly
  ``400x``; ``400X`` passes, because the screen runs before case folding.
* ``SCREENED`` keeps diversity counts (flag 0) from a first year on, drops
  ``400x`` in any case, keeps quality flag 0 and codes whose text sorts
  before a limit.
* ``DIVERSITY`` pools every non-single count (flags other than 1) per
  aliquot and fills absent taxa with explicit zeros; single-species counts
  (flag 1) give row-by-row densities.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abundance.functions import code_text, parse_decimal, whole_long
from abundance.operators.filters import quality_condition, sentinel_condition


@dataclass(frozen=True)
class Protocol:
    name: str
    mode_flag: float = 0.0
    unknown_volume: str = "??"
    excluded_mag: str = "400x"
    first_date: _dt.date | None = None
    qaqc_flag: float | None = None
    code_limit: str | None = None

    def screen(self, counts: DataFrame) -> DataFrame:
        """Raw count rows that this protocol counts."""
        if self.name == "species":
            cond = sentinel_condition(self.unknown_volume, self.excluded_mag) & (
                F.col("al_notes") == F.lit(self.mode_flag)
            )
        elif self.name == "screened":
            cond = quality_condition(
                first_date=self.first_date,
                excluded_mag=self.excluded_mag,
                mode_flag=self.mode_flag,
                qaqc_flag=self.qaqc_flag,
                code_limit=self.code_limit,
            )
        else:
            raise ValueError(f"protocol {self.name!r} has no single screen")
        return counts.where(cond)


SPECIES = Protocol("species")
SCREENED = Protocol(
    "screened",
    first_date=_dt.date(2019, 1, 1),
    qaqc_flag=0.0,
    code_limit="4000",
)
DIVERSITY = Protocol("diversity")


def typed_rows(counts: DataFrame) -> DataFrame:
    """The count columns the density jobs use, typed.

    ``vol_ml`` is the volume text read as a decimal number, ``sp_code`` the
    code as text, ``total_n`` and ``al_n`` the whole-valued numbers as longs
    (a fraction reads as NULL).  Raw ``total`` is kept for sums that include
    fractions, raw ``al`` for de-duplicating aliquot volumes.
    """
    return counts.select(
        "site",
        "col_date",
        "al",
        whole_long("al").alias("al_n"),
        parse_decimal("vol").alias("vol_ml"),
        "tot_mag",
        code_text("sp_code").alias("sp_code"),
        "total",
        whole_long("total").alias("total_n"),
        "al_notes",
        "set_date",
    )
