"""The laboratory's own work: do its counts agree, and does it keep up with the samples?"""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abundance.operators.aggregates import SAMPLE
from abundance.plans.species import species_rows
from abundance.plans.stations import finite
from abundance.session import ship_package


def chance_of_chi_square(x: float, degrees: int) -> float:
    """The chance that a chi-square variable gets as large as ``x``."""
    half = x / 2
    # Both sums start with the term of the lowest degree and add two degrees at a time.
    total = math.erfc(math.sqrt(half)) if degrees % 2 else 0.0
    power = 0.5 if degrees % 2 else 0.0
    while power < degrees / 2:
        total += math.exp(power * math.log(half) - half - math.lgamma(power + 1)) if half > 0 else float(power == 0)
        power += 1
    return total


def aliquot_agreement(counts: DataFrame, level: float = 0.01) -> DataFrame:
    """Does a species' count differ between a sample's aliquots by more than chance allows?

    A chi-square test of each species in a sample against cells shared out by aliquot
    volume.  An aliquot without the species adds its expected cells, so no row is made
    for it.  Samples with one aliquot, or with an aliquot whose volume is unknown or not
    above 0, are left out, as is a species with an unknown total or no cells.
    """
    ship_package(counts.sparkSession, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    rows = species_rows(counts).where(
        F.col("site").isNotNull() & F.col("col_date").isNotNull() & F.col("al").isNotNull() & F.col("sp_code").isNotNull())
    volumes = rows.select(*SAMPLE, "al", "vol_ml").distinct().groupBy(*SAMPLE, "al").agg(
        F.sum("vol_ml").alias("vol"), F.count_if(F.col("vol_ml").isNull()).alias("unknown"))
    sound = F.bool_and((F.col("unknown") == 0) & finite("vol") & (F.col("vol") > 0))
    samples = volumes.groupBy(*SAMPLE).agg(
        F.count("*").alias("n_aliquots"), F.sum("vol").alias("sample_vol"), sound.alias("sound")).where("sound AND n_aliquots > 1")

    found = rows.groupBy(*SAMPLE, "al", "sp_code").agg(
        F.sum("total").alias("found"), F.count_if(F.col("total").isNull()).alias("unknown"))
    species = found.join(volumes.select(*SAMPLE, "al", "vol"), [*SAMPLE, "al"]).groupBy(*SAMPLE, "sp_code").agg(
        F.sum("found").alias("cells"), F.sum("unknown").alias("unknown"), F.sum("vol").alias("vol"),
        F.collect_list(F.struct("found", "vol")).alias("aliquots"))
    tested = species.where(finite("cells") & (F.col("cells") > 0) & (F.col("unknown") == 0)).join(samples.drop("sound"), SAMPLE)

    def departure(acc, a):
        expected = F.col("cells") * a["vol"] / F.col("sample_vol")
        return acc + (a["found"] - expected) * (a["found"] - expected) / expected

    missed = F.when(F.size("aliquots") < F.col("n_aliquots"), F.col("cells") * (1 - F.col("vol") / F.col("sample_vol")))
    chi_square = F.aggregate("aliquots", F.coalesce(missed, F.lit(0.0)), departure)

    @F.pandas_udf("double")
    def chance(x: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series([chance_of_chi_square(*pair) for pair in zip(x, degrees)], dtype=float)

    return tested.select(*SAMPLE, "sp_code", "n_aliquots", "cells", chi_square.alias("chi_square")).withColumn(
        "disagrees", chance("chi_square", F.col("n_aliquots") - 1) < level)


def lab_backlog(counts: DataFrame) -> DataFrame:
    """Month by month: samples collected, identified and still waiting, and the longest wait.

    A sample is identified on the last identification date of its rows, at the earliest
    on its collection date.  Samples are first counted by the months in which they came
    and went, which leaves at most one row for two months of the calendar.
    """
    known = counts.where(F.col("site").isNotNull() & F.col("col_date").isNotNull())
    samples = known.groupBy(*SAMPLE).agg(F.max("id_date").alias("id_date"))
    done = F.when(F.col("id_date").isNotNull(), F.greatest("id_date", "col_date"))
    flows = samples.groupBy(F.trunc("col_date", "MM").alias("came"), F.trunc(done, "MM").alias("went")).agg(
        F.count("*").alias("n"), F.min("col_date").alias("first"))
    span = flows.agg(F.min("came").alias("a"), F.greatest(F.max("came"), F.max("went")).alias("b"))
    months = span.where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    month, came, went = F.col("month"), F.col("came"), F.col("went")
    waits = (came <= month) & (went.isNull() | (went > month))
    per_month = months.join(flows, came <= month).groupBy("month").agg(
        *(F.sum(F.when(what, F.col("n")).otherwise(0)).alias(name)
          for name, what in (("collected", came == month), ("identified", went == month), ("waiting", waits))),
        F.min(F.when(waits, F.col("first"))).alias("first"))
    return per_month.select("month", "collected", "identified", "waiting",
                            F.datediff(F.last_day("month"), "first").alias("longest_wait"))
