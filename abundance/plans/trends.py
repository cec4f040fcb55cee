"""The old sheet and the current counts as one record, and yearly means over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abundance.functions import code_text, ieee_divide, parse_decimal, strict_sum
from abundance.operators.aggregates import SAMPLE, sample_volume
from abundance.operators.joins import attach_sample_volume, null_safe_join
from abundance.plans.stations import finite
from abundance.session import stored
from abundance.sources.landing import land_legacy
from abundance.sources.lookups import from_taxa_levels


def whole_record(counts: DataFrame, legacy: DataFrame) -> DataFrame:
    """The rows of both sheets in one typed layout, repeats included."""
    current = counts.select(
        F.lit("current").alias("sheet"), "site", "col_date", "al", parse_decimal("vol").alias("vol_ml"),
        F.lower(F.trim("tot_mag")).alias("tot_mag"), code_text("sp_code").alias("sp_code"), "total", "al_notes")
    old = land_legacy(legacy).select(
        F.lit("old").alias("sheet"), "site", "col_date", F.col("al").cast("double"), F.col("vol").alias("vol_ml"),
        "tot_mag", "sp_code", F.col("total").cast("double"), F.col("al_notes").cast("double"))
    return current.unionByName(old)


def annual_means(record: DataFrame, levels: DataFrame) -> DataFrame:
    """Mean density of each high-level category per station and year, over all of the
    station's samples in that year.

    A sample without the category counts as 0.  No row is made for it: the mean is the
    category's summed density over the number of samples.  Samples whose density is
    missing or NaN are left out of both.
    """
    kept = record.where(
        F.col("site").isNotNull() & F.col("col_date").isNotNull() & F.col("vol_ml").isNotNull()
        & (F.col("al_notes") == 0) & (F.col("tot_mag") != "400x"))
    categories = from_taxa_levels(levels).select("sp_code", "hi_lvl_code").distinct()
    per_category = kept.join(categories, "sp_code", "left").groupBy(*SAMPLE, "hi_lvl_code").agg(
        strict_sum("total").alias("cells"))
    volumes = sample_volume(kept)
    density = ieee_divide("cells", "tot_sam_vol")
    dens = attach_sample_volume(per_category, volumes).select(
        "site", F.year("col_date").alias("year"), "hi_lvl_code", density.alias("density"))
    known = F.col("density").isNotNull() & ~F.isnan("density")
    sums = dens.groupBy("site", "year", "hi_lvl_code").agg(
        F.sum(F.when(known, F.col("density"))).alias("sum"), F.count_if(~known).alias("n_unknown"))
    n_samples = volumes.groupBy("site", F.year("col_date").alias("year")).agg(F.count("*").alias("n_samples"))
    counted = F.col("n_samples") - F.col("n_unknown")
    return null_safe_join(sums, n_samples, ["site", "year"]).select(
        "site", "year", "hi_lvl_code", "n_samples",
        ieee_divide(F.coalesce("sum", F.lit(0.0)), counted).alias("mean_density"))


def monthly_sums(dens: DataFrame) -> DataFrame:
    """``density`` of each species summed over its dates in a month at a station.

    ``days`` has a bit for each of these dates, ``known`` tells that all are finite numbers.
    """
    rows = dens.where(F.col("site").isNotNull() & F.col("col_date").isNotNull() & F.col("sp_code").isNotNull())
    day = F.expr("shiftleft(1, day(col_date) - 1)")
    return rows.groupBy("site", "sp_code", F.month("col_date").alias("month"), F.year("col_date").alias("year")).agg(
        F.sum("density").alias("sum"), F.bool_and(finite()).alias("known"), F.bit_or(day).alias("days"))


def pairs_of(n: Column) -> Column:
    """How many pairs ``n`` things make."""
    return (n * (n - 1) / 2).cast("long")


def seasonal_trend_test(dens: DataFrame) -> DataFrame:
    """Seasonal Kendall test: does a species' density at a station rise or fall over the years?

    A month's density is the mean over the station's dates in it, 0 for dates without the
    species.  It is missing if one of them is missing or not finite.  Only equal calendar
    months of different years are compared.  ``score`` counts rising less falling pairs,
    ``slope`` is the median change per year, and ``z`` is the score in standard deviations,
    moved by one towards 0.

    Most species are absent from most samples.  Two months without the species differ by 0,
    so such pairs are only counted, and no row is made for a month without the species.
    """
    sums = stored(monthly_sums(dens), "monthly-densities")
    # For each station the years in which it was visited in a calendar month, with the number of dates.
    visits = sums.groupBy("site", "month", "year").agg(F.bit_count(F.bit_or("days")).alias("n_dates")).groupBy(
        "site", "month").agg(F.map_from_entries(F.collect_list(F.struct("year", "n_dates"))).alias("years"))
    calendar = visits.groupBy("site").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "years"))).alias("months"),
        F.sum(pairs_of(F.size("years"))).alias("pairs_at_site"))
    dated = sums.join(calendar, "site").withColumn("years", F.col("months")[F.col("month")])
    density = F.col("sum") / F.col("years")[F.col("year")]
    means = dated.select("site", "sp_code", "month", "year", "known", "pairs_at_site", F.map_keys("years").alias("years"),
                         density.alias("density"))
    # Nine digits tell values apart; beyond them lies rounding.
    size = F.pow(F.lit(10.0), F.floor(F.log10("density")) - 8)
    place = F.when(F.col("density") > 0, F.round(F.col("density") / size) * size).otherwise(F.col("density"))
    series = means.groupBy("site", "sp_code", "month").agg(
        F.any_value("pairs_at_site").alias("pairs_at_site"), F.any_value("years").alias("years"),
        F.collect_list(F.when(F.col("known") & (F.col("density") != 0), F.struct("year", "density", place.alias("place")))).alias("found"),
        F.collect_list(F.when(~F.col("known"), F.col("year"))).alias("unknown"))
    absent = F.array_except("years", F.concat("found.year", "unknown"))
    months = series.withColumn("absent", F.transform(absent, lambda y: F.struct(
        y.alias("year"), F.lit(0.0).alias("density"), F.lit(0.0).alias("place"))))
    # Pairs are made within one station's month, so their number is bounded by the calendar.
    pairs = F.flatten(F.transform("found", lambda a: F.transform(
        F.concat("absent", F.filter("found", lambda b: b["year"] > a["year"])),
        lambda b: F.struct((F.signum(b["place"] - a["place"]) * F.signum(b["year"] - a["year"])).alias("sign"),
                           ((b["density"] - a["density"]) / (b["year"] - a["year"])).alias("slope")))))
    per_month = months.withColumn("pairs", pairs)

    def spread(n):
        return n * (n - 1) * (2 * n + 5)

    n_known = F.size("years") - F.size("unknown")
    ties = F.aggregate(F.array_distinct(F.col("found.place")), spread(F.size("absent")), lambda acc, x: acc + spread(
        F.size(F.filter("found", lambda y: y["place"] == x))))
    out = per_month.groupBy("site", "sp_code").agg(
        (F.any_value("pairs_at_site") - F.sum(pairs_of(F.size("years")) - pairs_of(n_known))).alias("n_pairs"),
        F.sum(F.aggregate("pairs", F.lit(0.0), lambda acc, p: acc + p["sign"])).cast("long").alias("score"),
        F.sort_array(F.flatten(F.collect_list("pairs.slope"))).alias("slopes"),
        F.sum((spread(n_known) - ties) / 18).alias("variance"))
    n, score = F.col("n_pairs"), F.col("score")
    falling, unlisted = F.size(F.filter("slopes", lambda x: x < 0)), n - F.size("slopes")

    def slope_at(place):
        """The pairs that were only counted have their place between falling and rising ones."""
        return F.when(place < falling, F.get("slopes", place.cast("int"))).when(
            place < falling + unlisted, F.lit(0.0)).otherwise(F.get("slopes", (place - unlisted).cast("int")))

    median = (slope_at(F.floor((n - 1) / 2)) + slope_at(F.floor(n / 2))) / 2
    return out.select(
        "site", "sp_code", "n_pairs", "score", F.when(n > 0, median).alias("slope"),
        F.when(F.col("variance") > 0, (score - F.signum(score)) / F.sqrt("variance")).alias("z"))
