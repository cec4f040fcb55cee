"""Species-protocol densities after repairing entry faults, with a record of each repair.

Three faults are repaired: station names typed with another case or outer blanks,
rows entered more than once, and aliquots whose rows disagree on the volume.
Repeating a row or changing a station's case therefore changes no density.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abundance.functions import code_text, ieee_divide, parse_decimal, strict_sum
from abundance.operators.aggregates import SAMPLE, taxon_counts
from abundance.operators.joins import attach_sample_volume
from abundance.plans.protocol import SPECIES
from abundance.session import stored

ALIQUOT = [*SAMPLE, "al"]
#: What densities need of a count row.
USED = [*ALIQUOT, "vol", "tot_mag", "sp_code", "total", "al_notes"]


def station_name(site: str = "site"):
    """A station's name as it should have been typed."""
    return F.upper(F.trim(F.col(site)))


def renamed_stations(counts: DataFrame) -> DataFrame:
    """Each station name that is changed, and how many rows have it."""
    names = counts.groupBy("site").agg(F.count("*").alias("n_rows"))
    return names.select("site", station_name().alias("corrected"), "n_rows").where(F.col("site") != F.col("corrected"))


def distinct_rows(counts: DataFrame) -> DataFrame:
    """The columns that densities need of each different row, and ``n_copies``.

    All columns tell rows apart.  Those that densities don't need, long notes among
    them, are compared by a digest of 16 bytes, so they aren't shuffled.
    """
    rest = [F.col(c) for c in counts.columns if c not in USED]
    # As JSON, a missing value differs from a blank one.
    digest = F.unhex(F.md5(F.to_json(F.struct(*rest)))) if rest else F.lit("")
    rows = counts.withColumn("site", station_name()).select(*USED, digest.alias("rest"))
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies")).drop("rest")


def aliquot_volumes(rows: DataFrame) -> DataFrame:
    """One volume for each aliquot: the number on most of its rows, of several the
    smallest, NULL if no row has one.  ``n_volumes`` counts the different numbers."""
    votes = rows.groupBy(*ALIQUOT, "vol_ml").agg(F.count("*").alias("n"))
    favourite = F.max(F.when(F.col("vol_ml").isNotNull(), F.struct("n", (-F.col("vol_ml")).alias("less"))))
    return votes.groupBy(*ALIQUOT).agg(favourite.alias("v"), F.count("vol_ml").alias("n_volumes"),
                                       F.sum("n").alias("n_rows")).select(
        *ALIQUOT, (-F.col("v.less")).alias("vol_ml"), "n_volumes", "n_rows")


def corrected_density_job(counts: DataFrame, out_dir: str) -> DataFrame:
    """Densities of the repaired counts.  The repairs are written to ``out_dir``:
    ``renamed_stations``, ``repeated_rows`` and ``settled_volumes``."""
    once = stored(distinct_rows(counts), "distinct-counts")
    kept = SPECIES.screen(once).withColumns({"vol_ml": parse_decimal("vol"), "sp_code": code_text("sp_code")})
    volumes = stored(aliquot_volumes(kept), "aliquot-volumes")

    renamed_stations(counts).write.parquet(os.path.join(out_dir, "renamed_stations"))
    once.where("n_copies > 1").withColumn("n_left_out", F.col("n_copies") - 1).drop("n_copies").write.parquet(
        os.path.join(out_dir, "repeated_rows"))
    volumes.where("n_volumes > 1").write.parquet(os.path.join(out_dir, "settled_volumes"))

    per_sample = volumes.groupBy(*SAMPLE).agg(strict_sum("vol_ml").alias("tot_sam_vol"))
    cells = taxon_counts(kept, total="total", out="cells")
    return attach_sample_volume(cells, per_sample).select(
        *SAMPLE, "sp_code", "cells", F.col("tot_sam_vol").alias("volume"),
        ieee_divide("cells", "tot_sam_vol").alias("density"))
