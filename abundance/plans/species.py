"""Species protocol: density of each species in each sample, its community
matrix and the label rows that go with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abundance.functions import ieee_divide, month_label, record_id, sample_key, year_month
from abundance.operators.aggregates import sample_volume, taxon_counts
from abundance.operators.joins import attach_sample_volume
from abundance.plans.protocol import SPECIES, typed_rows

DENSITY_COLUMNS = [
    "site",
    "col_date",
    "sp_code",
    "sp_counts_sample",
    "sitedate",
    "tot_sam_vol",
    "density",
    "year",
    "month",
    "ym",
    "ID",
]


def species_rows(counts: DataFrame) -> DataFrame:
    """Typed rows kept by the species protocol."""
    return typed_rows(SPECIES.screen(counts)).select(
        "site", "col_date", "al", "vol_ml", "sp_code", "total", "total_n"
    )


def species_volume(counts: DataFrame) -> DataFrame:
    """Examined volume per sample under the species protocol."""
    return sample_volume(species_rows(counts))


def species_counts(counts: DataFrame) -> DataFrame:
    """Cells per sample and species under the species protocol."""
    return taxon_counts(species_rows(counts))


def label_density(df: DataFrame) -> DataFrame:
    """Add the text labels used to name densities: ``sitedate``, ``year``,
    ``month``, ``ym`` and ``ID``."""
    return df.select(
        "*",
        sample_key("site", "col_date").alias("sitedate"),
        F.year("col_date").alias("year"),
        month_label("col_date").alias("month"),
        year_month("col_date").alias("ym"),
        record_id("sp_code", "col_date", "site").alias("ID"),
    )


def unlabelled_density(counts: DataFrame) -> DataFrame:
    """Density of each species in each sample, cells per mL.

    Two aggregations over the same kept rows (cells per sample and species;
    volume per sample over distinct aliquot volumes) and one join on the
    sample.  Fractions of cells count too.
    """
    rows = species_rows(counts)
    joined = attach_sample_volume(taxon_counts(rows, total="total"), sample_volume(rows))
    return joined.select("site", "col_date", "sp_code", "sp_counts_sample", "tot_sam_vol",
                         ieee_divide("sp_counts_sample", "tot_sam_vol").alias("density"))


def species_density(counts: DataFrame) -> DataFrame:
    """Density of each species in each sample with its text labels."""
    return label_density(unlabelled_density(counts)).select(*DENSITY_COLUMNS)
