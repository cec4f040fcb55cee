"""Placing samples on the main axes of difference in species composition."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abundance.operators.aggregates import SAMPLE
from abundance.operators.reshape import pivot_values, spread
from abundance.plans.stations import finite
from abundance.session import stored

AXES = ["axis1", "axis2"]
#: An axis with a smaller share of the variance holds rounding only.
NO_VARIANCE = 1e-12


def compositions(dens: DataFrame) -> DataFrame:
    """The square root of each species' share in its sample's summed density."""
    present = dens.where(F.col("site").isNotNull() & F.col("col_date").isNotNull() & F.col("sp_code").isNotNull()
                         & finite() & (F.col("density") > 0))
    samples = present.groupBy(*SAMPLE).agg(F.sum("density").alias("total"),
                                           F.collect_list(F.struct("sp_code", "density")).alias("taxa"))
    return samples.select(*SAMPLE, "total", F.inline("taxa")).select(
        *SAMPLE, "sp_code", F.sqrt(F.col("density") / F.col("total")).alias("value"))


def community_ordination(dens: DataFrame, out_dir: str) -> DataFrame:
    """Scores of each sample on the first two principal components of its composition.

    Components have length 1 and point so that their largest entry is positive.  An axis
    without variance gives 0.  ``out_dir`` gets ``weights``, each species' weight on both
    axes, and ``variance``, the axes' shares.  The components come from a matrix of species
    by species, which is bounded by the taxonomy.
    """
    spark = dens.sparkSession
    cells = stored(compositions(dens), "compositions")
    codes = pivot_values(cells, "sp_code")
    wide = spread(cells, SAMPLE, "sp_code", "value", codes, fill=0.0)
    rows = stored(wide.select(*SAMPLE, F.array(*[F.col(f"`{c}`") for c in codes]).cast("array<double>").alias("values")), "samples")
    weights, shares = np.zeros((len(codes), 2)), np.zeros(2)
    means = [0.0, 0.0]
    vectors = rows.withColumn("values", array_to_vector("values"))
    if rows.count() > 1:
        model = PCA(k=min(2, len(codes)), inputCol="values", outputCol="scores").fit(vectors)
        found, share = model.pc.toArray(), model.explainedVariance.toArray()
        real = np.flatnonzero(np.nan_to_num(share) > NO_VARIANCE)
        signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
        weights[:, real], shares[real] = (found * signs)[:, real], share[real]
        scores = vector_to_array("scores")
        placed = model.transform(vectors).select(*SAMPLE, *[
            (scores[i] * float(signs[i]) if i in real else F.lit(0.0)).alias(a) for i, a in enumerate(AXES)])
        means = [m or 0.0 for m in placed.agg(*[F.avg(a) for a in AXES]).first()]
    else:
        placed = rows.select(*SAMPLE, *[F.lit(0.0).alias(a) for a in AXES])
    spark.createDataFrame([(c, *map(float, w)) for c, w in zip(codes, weights)],
                          "sp_code string, axis1 double, axis2 double").write.parquet(os.path.join(out_dir, "weights"))
    spark.createDataFrame(list(zip(AXES, map(float, shares))), "axis string, share double").write.parquet(
        os.path.join(out_dir, "variance"))
    return placed.select(*SAMPLE, *[(F.col(a) - m).alias(a) for a, m in zip(AXES, means)])
