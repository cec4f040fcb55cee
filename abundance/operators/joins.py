"""Joins of counts with sample volumes and with taxonomy lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL.

    The key columns come from the left side; for a full join they come from
    whichever side holds the row.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[F.col(f"`{c}`") for c in right.columns if c not in keys])
    lft = left.withColumn("__l_present", F.lit(True)) if how == "full" else left
    cond = None
    for k in keys:
        term = lft[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = lft.join(r, cond, how)
    if how == "full":
        present = F.col("__l_present").isNotNull()
        rest = [c for c in joined.columns
                if c not in keys and c != "__l_present" and not c.startswith("__r_")]
        return joined.select(
            *[F.when(present, F.col(k)).otherwise(F.col(f"__r_{k}")).alias(k) for k in keys],
            *[F.col(f"`{c}`") for c in rest],
        )
    return joined.drop(*[f"__r_{k}" for k in keys])


def attach_sample_volume(counts: DataFrame, volumes: DataFrame) -> DataFrame:
    """Attach each sample's examined volume to its per-taxon rows.

    Both sides are aggregated before the join, so a sample contributes at most
    one volume row and one row per taxon: no key can be hot here.  Adaptive
    execution broadcasts the volume side at run time when its size allows.
    """
    return null_safe_join(counts, volumes.select("site", "col_date", "tot_sam_vol"),
                          ["site", "col_date"], "left")


def attach_taxonomy(
    rows: DataFrame,
    lookup: DataFrame,
    code: str = "sp_code",
    lookup_code: str = "sp_code",
    how: str = "left",
) -> DataFrame:
    """Attach lookup attributes by code text.

    Each matching lookup row repeats the count row (a repeated code multiplies
    rows, as in the source sheets); with ``how='left'`` an unmatched row is
    kept once with NULL attributes, with ``how='inner'`` it is dropped.  Spark
    broadcasts the lookup where its size in bytes allows.
    """
    lk = lookup.withColumnRenamed(lookup_code, "__lookup_code")
    joined = rows.join(lk, rows[code] == lk["__lookup_code"], how)
    return joined.drop("__lookup_code")
