"""Screened protocol: quality-screened counts to densities by species, genus
and high-level category, plus the lab turnaround report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abundance.functions import days_between, ieee_divide, strict_sum, year_month
from abundance.operators.aggregates import sample_volume, taxon_counts
from abundance.operators.joins import attach_sample_volume, attach_taxonomy, null_safe_join
from abundance.plans.protocol import SCREENED, typed_rows
from abundance.sources.lookups import from_taxa_lookup

# Taxonomy level -> (code column in the harmonised lookup, output prefix).
LEVELS = {
    "species": ("sp_code", "sp"),
    "genus": ("genus_code", "genus"),
    "high_level": ("hi_lvl_code", "hi_lvl"),
}


def screened_rows(counts: DataFrame) -> DataFrame:
    """Typed rows that pass the five-term quality screen."""
    return typed_rows(SCREENED.screen(counts)).select(
        "site", "col_date", "al", "vol_ml", "sp_code", "total_n", "set_date"
    )


def level_rows(rows: DataFrame, lookup: DataFrame, level: str) -> DataFrame:
    """Screened rows carrying the code of ``level``.

    Species codes come from the rows themselves.  Genus and high-level codes
    come from the lookup by code text: a code listed twice repeats its rows,
    and an unknown code keeps its rows under a NULL code.
    """
    code_col, _ = LEVELS[level]
    if level == "species":
        return rows
    lk = from_taxa_lookup(lookup).select("sp_code", code_col)
    joined = attach_taxonomy(rows, lk, how="left")
    return joined


def level_counts(rows: DataFrame, lookup: DataFrame, level: str) -> DataFrame:
    """Cells per screened sample and taxon code of ``level``."""
    code_col, _ = LEVELS[level]
    return taxon_counts(level_rows(rows, lookup, level), code=code_col, out="counts_sample")


def level_long(counts: DataFrame, lookup: DataFrame | None, level: str) -> DataFrame:
    """Per screened sample (site, col_date) and taxon of ``level``: cells,
    examined volume and density."""
    rows = screened_rows(counts)
    tallies = level_counts(rows, lookup, level)
    joined = attach_sample_volume(tallies, sample_volume(rows))
    return joined.withColumn("density", ieee_divide("counts_sample", "tot_sam_vol"))


def level_density(counts: DataFrame, lookup: DataFrame | None, level: str) -> DataFrame:
    """Density per screened sample and taxon of ``level``, labelled by month.

    A station sampled twice in one month gives two rows for that month.
    """
    code_col, prefix = LEVELS[level]
    return level_long(counts, lookup, level).select(
        "site",
        year_month("col_date").alias("ym"),
        F.col(code_col),
        F.col("counts_sample").alias(f"{prefix}_counts_sample"),
        "tot_sam_vol",
        F.col("density").alias(f"{prefix}_density"),
    )


def screened_species_density(counts: DataFrame) -> DataFrame:
    return level_density(counts, None, "species")


def genus_density(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    return level_density(counts, lookup, "genus")


def high_level_density(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    return level_density(counts, lookup, "high_level")


def all_level_long(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """The three level tables stacked with ``level`` and ``code`` columns,
    keeping the collection date."""
    parts = []
    for level, (code_col, _) in LEVELS.items():
        d = level_long(counts, lookup, level)
        parts.append(d.select(
            F.lit(level).alias("level"), "site", "col_date", F.col(code_col).alias("code"),
            "counts_sample", "tot_sam_vol", "density",
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sample_turnaround(counts: DataFrame) -> DataFrame:
    """Each distinct lab lag (days from collection to settling) of a screened
    sample, with the sample's examined volume."""
    rows = screened_rows(counts)
    lags = rows.select(
        "site",
        "col_date",
        year_month("col_date").alias("ym"),
        days_between("set_date", "col_date").alias("sample_ID_time"),
    ).distinct()
    joined = null_safe_join(lags, sample_volume(rows).select("site", "col_date", "tot_sam_vol"),
                            ["site", "col_date"])
    return joined.select("site", "ym", "sample_ID_time", "tot_sam_vol")


def level_consistency_check(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per screened sample, cells summed at species, genus and high level.

    Joining the lookup repeats a row once per lookup row of its code (once if
    the code is unknown), at the genus and the high level alike; the species
    level is not joined.  So per sample the species total is the sum of the
    counts and both other totals are the sum of count x repeat factor, and any
    level is missing exactly when some count of the sample is missing.  That
    is one aggregation per sample, with the repeat factors (one per code of a
    fixed-size lookup) broadcast.  ``consistent`` is true when the three
    totals are equal and present.
    """
    rows = screened_rows(counts).select("site", "col_date", "sp_code", "total_n")
    repeats = from_taxa_lookup(lookup).groupBy("sp_code").agg(F.count(F.lit(1)).alias("__times"))
    joined = attach_taxonomy(rows, repeats, how="left")
    times = F.coalesce(F.col("__times"), F.lit(1))
    per_sample = joined.groupBy("site", "col_date").agg(
        strict_sum("total_n").alias("species_cells"),
        strict_sum(F.col("total_n") * times).alias("genus_cells"),
    )
    s, g = F.col("species_cells"), F.col("genus_cells")
    return per_sample.select(
        "site", "col_date", s, g, g.alias("hi_lvl_cells"),
        F.coalesce(s == g, F.lit(False)).alias("consistent"),
    )
