"""Ready-to-run jobs over a folder of monitoring tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``cell_counts.parquet``, ``taxa_lookup.parquet``, ...), reads what it
needs with declared schemas and returns the job's result as a DataFrame.
Jobs that also write files write them under a new folder inside the
session's shared folder (``spark.checkpoint.dir``); jobs whose result is a
written file return the file as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abundance.functions import clean_names as _clean_names
from abundance.functions import parse_decimal
from abundance.operators import filters as _filters
from abundance.operators import quality as _quality
from abundance.operators import reshape as _reshape
from abundance.functions import strict_sum
from abundance.operators.aggregates import sum_all_columns as _sum_all_columns
from abundance.plans import analysis as _analysis
from abundance.plans import corrections as _corrections
from abundance.plans import diversity as _diversity
from abundance.plans import jobs as _jobs
from abundance.plans import laboratory as _laboratory
from abundance.plans import matrices as _matrices
from abundance.plans import occurrences as _occurrences
from abundance.plans import ordination as _ordination
from abundance.plans import outlook as _outlook
from abundance.plans import releases as _releases
from abundance.plans import screened as _screened
from abundance.plans import species as _species
from abundance.plans import stations as _stations
from abundance.plans import trends as _trends
from abundance.session import new_output_dir, stored
from abundance.sources import export as _export
from abundance.sources import landing as _landing
from abundance.sources import lookups as _lookups
from abundance.sources.tables import (
    COUNT_COLUMNS,
    read_counts,
    read_groups,
    read_legacy,
    read_levels,
    read_lookup,
)

# ---------------------------------------------------------------- species protocol


def species_density(spark: SparkSession, root: str) -> DataFrame:
    """Species-protocol density of each species in each sample, cells per mL."""
    return _species.species_density(read_counts(spark, root))


def species_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Species-protocol matrix by station and month; a cell of a station
    sampled twice in the month lists both densities in date order."""
    return _matrices.species_matrix(read_counts(spark, root), on_collision="list")


def sample_volume(spark: SparkSession, root: str) -> DataFrame:
    """Examined volume per sample under the species protocol."""
    return _species.species_volume(read_counts(spark, root))


def species_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells per sample and species under the species protocol."""
    return _species.species_counts(read_counts(spark, root))


def species_tags(spark: SparkSession, root: str) -> DataFrame:
    """Label rows for the species matrix, from the level lookup."""
    return _matrices.species_tags(read_levels(spark, root))


def species_density_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole species-protocol run; writes the matrix, the tags and a report on both."""
    out = new_output_dir(spark, "species_density_job")
    return _jobs.species_density_job(read_counts(spark, root), read_levels(spark, root), out)


def corrected_density_job(spark: SparkSession, root: str) -> DataFrame:
    """Species-protocol densities after repairing entry faults; writes a record of every repair."""
    out = new_output_dir(spark, "corrected_density_job")
    return _corrections.corrected_density_job(read_counts(spark, root), out)


def release_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the densities known at the end of 2020; returns what entries of that year changed."""
    out = new_output_dir(spark, "density_releases")
    return _releases.release_changes_job(read_counts(spark, root), out)


def station_resemblance(spark: SparkSession, root: str) -> DataFrame:
    """Dissimilarity of species composition between every two samples of a station."""
    return _stations.station_resemblance(_species.species_density(read_counts(spark, root)))


def bloom_periods(spark: SparkSession, root: str) -> DataFrame:
    """Runs of successive visits at which a species blooms."""
    return _stations.bloom_periods(_species.species_density(read_counts(spark, root)))


def seasonal_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's total density against what is usual there in that calendar month."""
    return _stations.seasonal_anomalies(_species.species_density(read_counts(spark, root)))


def annual_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes both sheets as one typed table; returns yearly means per station and category."""
    record = stored(_trends.whole_record(read_counts(spark, root), read_legacy(spark, root)), "whole-record")
    return _trends.annual_means(record, read_levels(spark, root))


def seasonal_trend_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether each species' density at a station rises or falls over the years."""
    return _trends.seasonal_trend_test(_species.species_density(read_counts(spark, root)))


def community_ordination(spark: SparkSession, root: str) -> DataFrame:
    """Samples on the two main axes of difference in composition; writes the species' weights."""
    out = new_output_dir(spark, "community_ordination")
    return _ordination.community_ordination(_species.species_density(read_counts(spark, root)), out)


def bloom_outlook_job(spark: SparkSession, root: str) -> DataFrame:
    """The chance that the next visit finds a bloom; writes the learned model and its error."""
    out = new_output_dir(spark, "bloom_outlook_job")
    return _outlook.bloom_outlook_job(_species.species_density(read_counts(spark, root)), out)


def occurrence_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the counts as a Darwin Core archive; returns its occurrences."""
    out = new_output_dir(spark, "occurrence_archive_job")
    return _occurrences.occurrence_archive_job(read_counts(spark, root), read_levels(spark, root), out)


# ---------------------------------------------------------------- laboratory


def aliquot_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the counts of a sample's aliquots differ by more than chance allows."""
    return _laboratory.aliquot_agreement(read_counts(spark, root))


def lab_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Samples that came in, were identified and were still waiting, month by month."""
    return _laboratory.lab_backlog(read_counts(spark, root))


# ---------------------------------------------------------------- screened protocol


def filter_quality(spark: SparkSession, root: str) -> DataFrame:
    """Count rows passing the five-term quality screen."""
    return _filters.filter_quality(read_counts(spark, root)).select(*COUNT_COLUMNS)


def filter_code_range(spark: SparkSession, root: str) -> DataFrame:
    """Count rows whose code text sorts before '4000'."""
    return _filters.filter_code_range(read_counts(spark, root)).select(*COUNT_COLUMNS)


def screened_species_density(spark: SparkSession, root: str) -> DataFrame:
    return _screened.screened_species_density(read_counts(spark, root))


def genus_density(spark: SparkSession, root: str) -> DataFrame:
    return _screened.genus_density(read_counts(spark, root), read_lookup(spark, root))


def high_level_density(spark: SparkSession, root: str) -> DataFrame:
    return _screened.high_level_density(read_counts(spark, root), read_lookup(spark, root))


def _level_counts(spark: SparkSession, root: str, level: str) -> DataFrame:
    counts, lookup = read_counts(spark, root), read_lookup(spark, root)
    code_col, _ = _screened.LEVELS[level]
    c = _screened.level_counts(_screened.screened_rows(counts), lookup, level)
    return c.select("site", "col_date", code_col, "counts_sample")


def genus_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells per screened sample and genus code."""
    return _level_counts(spark, root, "genus")


def high_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cells per screened sample and high-level code."""
    return _level_counts(spark, root, "high_level")


def sample_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return _screened.sample_turnaround(read_counts(spark, root))


def screened_species_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _matrices.screened_matrix(read_counts(spark, root), None, "species")


def _exported_matrix(spark: SparkSession, root: str, level: str) -> DataFrame:
    return _matrices.screened_matrix_text(read_counts(spark, root), read_lookup(spark, root),
                                          level)


def genus_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Genus matrix as exported: all-text cells, blanks for absent cells,
    1-based row index."""
    return _exported_matrix(spark, root, "genus")


def high_level_matrix(spark: SparkSession, root: str) -> DataFrame:
    """High-level matrix as exported."""
    return _exported_matrix(spark, root, "high_level")


def genus_tags(spark: SparkSession, root: str) -> DataFrame:
    return _matrices.genus_tags(read_lookup(spark, root))


def high_level_tags(spark: SparkSession, root: str) -> DataFrame:
    return _matrices.high_level_tags(read_lookup(spark, root))


def level_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return _screened.level_consistency_check(read_counts(spark, root), read_lookup(spark, root))


def screened_density_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole screened-protocol run; writes matrices, tags and turnaround."""
    out = new_output_dir(spark, "screened_density_job")
    return _jobs.screened_density_job(read_counts(spark, root), read_lookup(spark, root), out)


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Genus density rows numbered by code, station and month label."""
    dens = _screened.genus_density(read_counts(spark, root), read_lookup(spark, root))
    order = [F.col(c).asc_nulls_last() for c in ("genus_code", "site", "ym")]
    return _reshape.with_position(dens.select("genus_code", "site", "ym", "genus_density"),
                                  order, "position")


def pivot_wider(spark: SparkSession, root: str) -> DataFrame:
    """Screened genus densities widened: one column per genus code."""
    return _matrices.screened_matrix(read_counts(spark, root), read_lookup(spark, root), "genus")


def fill_blank(spark: SparkSession, root: str) -> DataFrame:
    """The genus matrix as text, one space for each absent cell."""
    return _matrices.screened_matrix_text(read_counts(spark, root), read_lookup(spark, root),
                                          "genus", numbered=False)


def transpose_with_header(spark: SparkSession, root: str) -> DataFrame:
    """The genus lookup sideways: species codes as columns."""
    return _matrices.lookup_transpose(read_lookup(spark, root))


def sum_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per-aliquot genus tallies of screened counts summed per sample, one column per
    genus.  An aliquot without the genus makes the sum missing."""
    counts, lookup = read_counts(spark, root), read_lookup(spark, root)
    rows = _screened.level_rows(_screened.screened_rows(counts), lookup, "genus")
    per_aliquot = rows.groupBy("site", "col_date", "al", "genus_code").agg(
        strict_sum("total_n").alias("cells")
    )
    sums = _sum_all_columns(per_aliquot, ["site", "col_date"], "al", "genus_code", "cells")
    return _reshape.pivot_wider(sums, ["site", "col_date"], "genus_code", "cells")


# ---------------------------------------------------------------- diversity protocol


def single_species_density(spark: SparkSession, root: str) -> DataFrame:
    return _diversity.single_species_density(read_counts(spark, root), read_groups(spark, root))


def aliquot_totals(spark: SparkSession, root: str) -> DataFrame:
    return _diversity.aliquot_totals(read_counts(spark, root), read_groups(spark, root))


def diversity_density(spark: SparkSession, root: str) -> DataFrame:
    return _diversity.diversity_density(read_counts(spark, root), read_groups(spark, root))


def full_density(spark: SparkSession, root: str) -> DataFrame:
    return _diversity.full_density(read_counts(spark, root), read_groups(spark, root))


def site_group_summary(spark: SparkSession, root: str) -> DataFrame:
    long = _diversity.full_density(read_counts(spark, root), read_groups(spark, root))
    return _diversity.site_group_summary(long)


def site_species_summary(spark: SparkSession, root: str, site: str = "ST00AA") -> DataFrame:
    long = _diversity.full_density(read_counts(spark, root), read_groups(spark, root))
    return _diversity.site_species_summary(long, site)


def log_density_series(spark: SparkSession, root: str,
                       sites: tuple[str, ...] = ("ST00AA", "ST00AB")) -> DataFrame:
    long = _diversity.full_density(read_counts(spark, root), read_groups(spark, root))
    return _diversity.log_density_series(long, sites)


def diversity_density_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole diversity-protocol run; writes the long CSV and both summaries."""
    out = new_output_dir(spark, "diversity_density_job")
    return _jobs.diversity_density_job(read_counts(spark, root), read_groups(spark, root), out)


def fill_zero(spark: SparkSession, root: str) -> DataFrame:
    """Counts with volume read as a number and missing numbers set to 0."""
    counts = read_counts(spark, root).select(
        "site", "col_date", "al", parse_decimal("vol").alias("vol"), "tot_mag", "sp_code",
        "total", "al_notes", "qaqc",
    )
    return _reshape.fill_zero(counts, ["al", "vol", "sp_code", "total", "al_notes", "qaqc"])


def pivot_longer(spark: SparkSession, root: str) -> DataFrame:
    """Diversity tallies with a row for every sample and code, NULL where the sample lacks the code."""
    return _diversity.tallies_of_every_code(read_counts(spark, root))


# ---------------------------------------------------------------- analyses


def protocol_density_comparison(spark: SparkSession, root: str) -> DataFrame:
    return _analysis.protocol_density_comparison(read_counts(spark, root),
                                                 read_groups(spark, root))


def relative_abundance(spark: SparkSession, root: str) -> DataFrame:
    return _analysis.relative_abundance(_species.species_density(read_counts(spark, root)))


def sample_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Richness, Shannon and Simpson diversity per sample (species protocol)."""
    return _analysis.sample_diversity(_species.species_density(read_counts(spark, root)))


def taxon_occurrence(spark: SparkSession, root: str) -> DataFrame:
    return _analysis.taxon_occurrence(_species.species_density(read_counts(spark, root)))


def approx_density_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _analysis.approx_density_quantiles(_species.species_density(read_counts(spark, root)))


def approx_distinct_taxa(spark: SparkSession, root: str) -> DataFrame:
    return _analysis.approx_distinct_taxa(read_counts(spark, root))


def community_clusters(spark: SparkSession, root: str) -> DataFrame:
    return _analysis.community_clusters(_species.species_density(read_counts(spark, root)))


# ---------------------------------------------------------------- filters and labels


def filter_sentinels(spark: SparkSession, root: str) -> DataFrame:
    return _filters.filter_sentinels(read_counts(spark, root)).select(*COUNT_COLUMNS)


def filter_count_mode(spark: SparkSession, root: str) -> DataFrame:
    return _filters.filter_count_mode(read_counts(spark, root)).select(*COUNT_COLUMNS, "mode")


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    return _quality.period_labels(read_counts(spark, root))


def sample_keys(spark: SparkSession, root: str) -> DataFrame:
    return _quality.sample_keys(read_counts(spark, root))


def lab_lag(spark: SparkSession, root: str) -> DataFrame:
    return _quality.lab_lag(read_counts(spark, root))


# ---------------------------------------------------------------- landing and lookups


def counts_landing(spark: SparkSession, root: str) -> DataFrame:
    """Typed counts written by collection year, invalid rows quarantined."""
    out = new_output_dir(spark, "counts_landing")
    return _landing.land_counts(read_counts(spark, root), out)


def legacy_sheet_landing(spark: SparkSession, root: str) -> DataFrame:
    """The legacy sheet typed, written in the count layout and read back."""
    out = os.path.join(new_output_dir(spark, "legacy_sheet_landing"), "typed")
    typed = _landing.land_legacy(_clean_names(read_legacy(spark, root)))
    typed.write.parquet(out)
    return spark.read.schema(typed.schema).parquet(out)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    return _landing.union_current_legacy(read_counts(spark, root), read_legacy(spark, root))


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    return _clean_names(read_legacy(spark, root))


def lookup_harmonize(spark: SparkSession, root: str) -> DataFrame:
    return _lookups.lookup_harmonize(read_lookup(spark, root), read_levels(spark, root),
                                     read_groups(spark, root))


# ---------------------------------------------------------------- data quality


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return _quality.profile_columns(read_counts(spark, root))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return _quality.distinct_values(read_counts(spark, root), ("vol", "tot_mag"))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return _quality.find_duplicates(read_counts(spark, root))


def volume_parse(spark: SparkSession, root: str) -> DataFrame:
    return _quality.volume_parse(read_counts(spark, root))


def _canonical_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "taxa_lookup": _lookups.from_taxa_lookup(read_lookup(spark, root)),
        "taxa_levels": _lookups.from_taxa_levels(read_levels(spark, root)),
        "taxa_groups": _lookups.from_taxa_groups(read_groups(spark, root)),
    }


def unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    return _quality.unknown_codes(read_counts(spark, root), _canonical_lookups(spark, root))


def unobserved_taxa(spark: SparkSession, root: str) -> DataFrame:
    return _quality.unobserved_taxa(read_counts(spark, root),
                                    _lookups.from_taxa_lookup(read_lookup(spark, root)))


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return _quality.lookup_key_conflicts({
        "taxa_lookup": (read_lookup(spark, root), "code_for_vlookup"),
        "taxa_levels": (read_levels(spark, root), "code"),
        "taxa_groups": (read_groups(spark, root), "code"),
    })


def aliquot_volume_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return _quality.aliquot_volume_conflicts(read_counts(spark, root))


def site_month_collisions(spark: SparkSession, root: str) -> DataFrame:
    return _quality.site_month_collisions(read_counts(spark, root))


def repeated_species_in_aliquot(spark: SparkSession, root: str) -> DataFrame:
    return _quality.repeated_species_in_aliquot(read_counts(spark, root))


def late_entries(spark: SparkSession, root: str) -> DataFrame:
    return _quality.late_entries(read_counts(spark, root))


def station_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _quality.station_month_coverage(read_counts(spark, root))


# ---------------------------------------------------------------- exports

_LONG_TEXT_SCHEMA = T.StructType(
    [T.StructField("row_index", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ("site", "col_date", "sp_code", "density", "species_description", "group")]
)


def export_long_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the diversity long table as CSV with a row index; return the
    file as read back."""
    path = os.path.join(new_output_dir(spark, "export_long_csv"), "densities_csv")
    samples, expand = _diversity.density_by_sample(read_counts(spark, root), read_groups(spark, root))
    _export.export_long_csv(samples, path, _jobs.sample_order(), expand=expand)
    return spark.read.schema(_LONG_TEXT_SCHEMA).csv(path, header=True, nullValue="\u0000",
                                                     escape='"')


def export_matrix_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the genus matrix as fully quoted text with a row index; return
    the file as read back."""
    path = os.path.join(new_output_dir(spark, "export_matrix_csv"), "genus_density_csv")
    written = _matrices.screened_matrix_text(read_counts(spark, root), read_lookup(spark, root),
                                             "genus")
    _export.write_matrix_csv(written, path, compression="gzip")
    return spark.read.schema(written.schema).csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, nullValue="\u0000")


def export_tags_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the genus tag table as CSV with codes as the header; return the
    file as read back."""
    path = os.path.join(new_output_dir(spark, "export_tags_csv"), "genus_tags_csv")
    written = _export.export_tags_csv(_matrices.genus_tags(read_lookup(spark, root)), path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in written.columns])
    return spark.read.schema(schema).csv(path, header=True, escape='"', nullValue="\u0000")

