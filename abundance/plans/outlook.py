"""Early warning: how likely a station's next visit finds a bloom."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abundance.operators.aggregates import SAMPLE
from abundance.plans.stations import finite
from abundance.session import stored

#: A wider share counts like so many visits of the narrower one.
PRIOR_VISITS = 20.0


def visits(dens: DataFrame, threshold: float) -> DataFrame:
    """Each visit to a station, whether a species bloomed, and the same of its next visit."""
    bloomed = F.bool_or(finite() & (F.col("density") >= threshold))
    days = dens.where(F.col("site").isNotNull() & F.col("col_date").isNotNull()).groupBy(*SAMPLE).agg(bloomed.alias("bloomed"))
    later = Window.partitionBy("site").orderBy("col_date")
    return days.select("*", F.lead("col_date").over(later).alias("next_date"), F.lead("bloomed").over(later).alias("next_bloomed"))


def learn(past: DataFrame, share: float) -> tuple[DataFrame, dict[bool, float]]:
    """How often a bloom followed, by station and whether one was there; and over all stations.

    ``past`` has visits whose next visit is known.  Each share is drawn towards a wider
    one: that of the station and state to the station's, and this to that of all stations
    in the state.
    """
    seen = past.groupBy("site", "bloomed").agg(F.count("*").alias("n"), F.count_if("next_bloomed").alias("n_followed"))
    states = {r["bloomed"]: r for r in seen.groupBy("bloomed").agg(F.sum("n").alias("n"), F.sum("n_followed").alias("k")).collect()}
    overall = {s: (states[s]["k"] + share) / (states[s]["n"] + 1) if s in states else share for s in (False, True)}
    station = seen.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("n_followed").alias("site_followed"))
    both = station.withColumn("bloomed", F.explode(F.array(F.lit(False), F.lit(True)))).join(seen, ["site", "bloomed"], "left")
    wide = F.when(F.col("bloomed"), overall[True]).otherwise(overall[False])
    own = (F.col("site_followed") + PRIOR_VISITS * wide) / (F.col("site_n") + PRIOR_VISITS)
    n, followed = (F.coalesce(c, F.lit(0)) for c in ("n", "n_followed"))
    return both.select("site", "bloomed", n.alias("n"), followed.alias("n_followed"),
                       ((followed + PRIOR_VISITS * own) / (n + PRIOR_VISITS)).alias("probability")), overall


def bloom_outlook_job(dens: DataFrame, out_dir: str, threshold: float = 50.0, start: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """The chance of a bloom at the next visit, for each visit from ``start`` on.

    Only visits before ``start`` are learned from.  ``out_dir`` gets the ``model`` and
    ``errors``: its mean squared error beside that of always giving the share of blooming
    visits before ``start``.
    """
    days = stored(visits(dens, threshold), "visits")
    before = F.col("col_date") < F.lit(start)
    share = days.where(before).agg(F.avg(F.col("bloomed").cast("double"))).first()[0]
    share = 0.5 if share is None else share
    model, overall = learn(days.where(before & (F.col("next_date") < F.lit(start))), share)
    model = stored(model, "bloom-model")
    model.write.parquet(os.path.join(out_dir, "model"))
    unknown = F.when(F.col("bloomed"), overall[True]).otherwise(overall[False])
    outlook = days.where(~before).join(model.select("site", "bloomed", "probability"), ["site", "bloomed"], "left").select(
        *SAMPLE, "next_date", "next_bloomed", F.coalesce("probability", unknown).alias("probability"))
    came = F.col("next_bloomed").cast("double")
    outlook.agg(F.count(came).alias("n"), F.avg(F.pow(F.col("probability") - came, 2)).alias("model"),
                F.avg(F.pow(F.lit(share) - came, 2)).alias("constant_share")).write.parquet(os.path.join(out_dir, "errors"))
    return outlook
