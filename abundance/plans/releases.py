"""Densities as known on a release date, and what changed since the release before.

Count rows keep arriving for years.  A release holds the rows entered up to its date,
so it can be made again later with the same result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abundance.operators.joins import null_safe_join
from abundance.plans.species import species_density

KEY = ["site", "col_date", "sp_code"]
#: Sums that differ by no more than this share are equal but for rounding.
ROUNDING = 1e-9


def release(counts: DataFrame, date: dt.date) -> DataFrame:
    """Species-protocol densities over the rows entered up to ``date``."""
    return species_density(counts.where(F.col("ent_date") <= F.lit(date)))


def write_release(counts: DataFrame, date: dt.date, folder: str) -> DataFrame:
    """Write a release under ``folder`` and read it back.  A release that is there already
    is never touched: writing it again is an error."""
    path = os.path.join(folder, f"released={date:%Y-%m-%d}")
    rows = release(counts, date)
    rows.write.mode("errorifexists").parquet(path)
    return counts.sparkSession.read.schema(rows.schema).parquet(path)


def _differs(a: str, b: str) -> Column:
    x, y = F.col(a), F.col(b)
    close = F.abs(x - y) <= ROUNDING * F.greatest(F.abs(x), F.abs(y))
    return ~x.eqNullSafe(y) & ~F.coalesce(close, F.lit(False))


def release_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that the release ``after`` added or revised, with both densities.

    A row is revised if its cells or its sample's volume changed, so a new aliquot
    revises every species of its sample.
    """
    values = ["sp_counts_sample", "tot_sam_vol", "density"]
    old = before.select(*KEY, *[F.col(c).alias(f"{c}_before") for c in values], F.lit(True).alias("known"))
    both = null_safe_join(after.select(*KEY, *values), old, KEY)
    change = F.when(F.col("known").isNull(), "added").when(
        _differs("sp_counts_sample_before", "sp_counts_sample") | _differs("tot_sam_vol_before", "tot_sam_vol"), "revised")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *KEY, "change", "density_before", F.col("density").alias("density_after"))


def release_changes_job(counts: DataFrame, folder: str, previous: dt.date = dt.date(2019, 12, 31),
                        current: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Write the current release in full, and list what changed since the previous one."""
    return release_changes(release(counts, previous), write_release(counts, current, folder))
