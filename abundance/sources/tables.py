"""Declared schemas of the monitoring tables and their Parquet readers.

Every reader passes an explicit ``StructType`` so that no job depends on
schema inference, and so that Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _DT = T.StringType(), T.DoubleType(), T.DateType()

# One tally of one taxon in one aliquot, as the current count sheet holds it.
CELL_COUNTS = T.StructType(
    [
        T.StructField("site", _S),
        T.StructField("col_date", _DT),
        T.StructField("al", _D),
        T.StructField("vol", _S),
        T.StructField("tot_mag", _S),
        T.StructField("sp_code", _D),
        T.StructField("total", _D),
        T.StructField("al_notes", _D),
        T.StructField("qaqc", _D),
        T.StructField("id_date", _DT),
        T.StructField("set_date", _DT),
        T.StructField("col_met", _S),
        T.StructField("id_name", _S),
        T.StructField("comment", _S),
        T.StructField("ent_name", _S),
        T.StructField("ent_notes", _S),
        T.StructField("ent_date", _DT),
        T.StructField("checked_by", _S),
        T.StructField("checked_date", _DT),
        T.StructField("check_comment", _S),
    ]
)

# The older sheet: every cell is text.
LEGACY_SHEET = T.StructType(
    [
        T.StructField(name, _S)
        for name in (
            "site",
            "col_date",
            "al",
            "vol",
            "tot_mag",
            "sp_code",
            "total",
            "al_notes",
            "qaqc",
            "id_date",
            "comment",
        )
    ]
)

# Species lookup with genus and high-level category.
TAXA_LOOKUP = T.StructType(
    [
        T.StructField("code_for_vlookup", _D),
        T.StructField("species_description", _S),
        T.StructField("general_species_cat", _D),
        T.StructField("general_species_desc", _S),
        T.StructField("hi_lvl_cat", _D),
        T.StructField("hi_lvl_desc", _S),
    ]
)

# Species lookup with high-level category only.
TAXA_LEVELS = T.StructType(
    [
        T.StructField("code", _D),
        T.StructField("species_description", _S),
        T.StructField("hi_lvl_cat", _D),
        T.StructField("hi_lvl_desc", _S),
    ]
)

# Species lookup with a coarse group such as ``diatom``.
TAXA_GROUPS = T.StructType(
    [
        T.StructField("code", _D),
        T.StructField("species_description", _S),
        T.StructField("group", _S),
        T.StructField("notes", _S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "cell_counts": CELL_COUNTS,
    "legacy_sheet": LEGACY_SHEET,
    "taxa_lookup": TAXA_LOOKUP,
    "taxa_levels": TAXA_LEVELS,
    "taxa_groups": TAXA_GROUPS,
}

# The count columns that a sheet row carries before the bookkeeping columns.
COUNT_COLUMNS = [f.name for f in CELL_COUNTS.fields[:9]]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one monitoring table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_counts")


def read_legacy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_sheet")


def read_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxa_lookup")


def read_levels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxa_levels")


def read_groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxa_groups")
