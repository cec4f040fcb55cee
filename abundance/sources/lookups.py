"""The three species lookups in one canonical layout keyed by code text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abundance.functions import code_text

CANONICAL = [
    "sp_code",
    "species_description",
    "genus_code",
    "genus_desc",
    "hi_lvl_code",
    "hi_lvl_desc",
    "group",
]



def _null():
    return F.lit(None).cast("string")


def from_taxa_lookup(lookup: DataFrame) -> DataFrame:
    """Genus-level lookup: code, genus and high-level category."""
    return lookup.select(
        code_text("code_for_vlookup").alias("sp_code"),
        "species_description",
        code_text("general_species_cat").alias("genus_code"),
        F.col("general_species_desc").alias("genus_desc"),
        code_text("hi_lvl_cat").alias("hi_lvl_code"),
        "hi_lvl_desc",
        _null().alias("group"),
    )


def from_taxa_levels(levels: DataFrame) -> DataFrame:
    """High-level lookup: code and high-level category."""
    return levels.select(
        code_text("code").alias("sp_code"),
        "species_description",
        _null().alias("genus_code"),
        _null().alias("genus_desc"),
        code_text("hi_lvl_cat").alias("hi_lvl_code"),
        "hi_lvl_desc",
        _null().alias("group"),
    )


def from_taxa_groups(groups: DataFrame) -> DataFrame:
    """Group lookup: code and coarse group; ``notes`` is dropped."""
    return groups.select(
        code_text("code").alias("sp_code"),
        "species_description",
        _null().alias("genus_code"),
        _null().alias("genus_desc"),
        _null().alias("hi_lvl_code"),
        _null().alias("hi_lvl_desc"),
        "group",
    )


def lookup_harmonize(
    lookup: DataFrame, levels: DataFrame, groups: DataFrame
) -> DataFrame:
    """All rows of the three lookups, repeats kept, tagged by ``source``."""
    parts = [
        from_taxa_lookup(lookup).withColumn("source", F.lit("taxa_lookup")),
        from_taxa_levels(levels).withColumn("source", F.lit("taxa_levels")),
        from_taxa_groups(groups).withColumn("source", F.lit("taxa_groups")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", *CANONICAL)
