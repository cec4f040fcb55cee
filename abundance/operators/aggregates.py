"""Group sums of the density formula: examined volume per sample and cells
per sample and taxon.

All sums are strict: one missing part makes the group missing.  Every
aggregation is a plain ``groupBy`` so Spark combines rows map-side before the
shuffle; that also keeps a very common taxon or a very large sample from
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abundance.functions import nan_to_null, strict_sum
from abundance.operators.joins import null_safe_join

SAMPLE = ["site", "col_date"]


def sample_volume(
    rows: DataFrame,
    vol: str = "vol_ml",
    keys: Sequence[str] = SAMPLE,
    out: str = "tot_sam_vol",
) -> DataFrame:
    """Examined volume per sample: the sum of ``vol`` over the distinct
    ``(al, vol)`` pairs of the sample.

    Equal volumes of different aliquots both count, and one aliquot carrying
    two volumes counts both.  ``n_aliquot_volumes`` is the number of pairs.
    """
    pairs = rows.select(*keys, "al", vol).distinct()
    return pairs.groupBy(*keys).agg(
        strict_sum(vol).alias(out), F.count(F.lit(1)).alias("n_aliquot_volumes")
    )


def taxon_counts(
    rows: DataFrame,
    code: str = "sp_code",
    total: str = "total_n",
    keys: Sequence[str] = SAMPLE,
    out: str = "sp_counts_sample",
) -> DataFrame:
    """Cells per sample and taxon code; repeated rows each count."""
    return rows.groupBy(*keys, code).agg(
        strict_sum(total).alias(out), F.count(F.lit(1)).alias("n_rows")
    )


def sum_all_columns(cells: DataFrame, keys: Sequence[str], part: str, name: str, value: str) -> DataFrame:
    """What summing every column of a wide table gives, in long form.

    ``cells`` has at most one row for each ``keys``, ``part`` and ``name``, where the wide
    table would have a row for each ``keys`` and ``part`` and a column for each ``name``.
    A part without a cell leaves a blank there, and one blank makes the sum missing.
    """
    n_parts = cells.select(*keys, part).distinct().groupBy(*keys).agg(F.count("*").alias("__parts"))
    sums = cells.groupBy(*keys, name).agg(F.sum(value).alias(value), F.count(value).alias("__cells"))
    whole = F.when(F.col("__cells") == F.col("__parts"), F.col(value))
    return null_safe_join(sums, n_parts, keys).select(*keys, name, whole.alias(value))


def mean_sd(value: Column | str) -> list[Column]:
    """Mean and sample standard deviation that skip NULL and NaN.

    The mean of nothing is NaN; the deviation of fewer than two values is NULL.
    """
    v = nan_to_null(value)
    return [
        F.coalesce(F.avg(v), F.lit(float("nan"))).alias("mean"),
        F.stddev_samp(v).alias("sd"),
    ]
