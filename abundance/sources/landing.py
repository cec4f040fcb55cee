"""Landing raw sheets as typed tables.

``land_counts`` types the current sheet, flags rows that do not convert
cleanly and writes the typed table partitioned by collection year, plus a
quarantine of the flagged rows with their raw values.  ``land_legacy``
reads the older all-text sheet into the same count layout.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abundance.functions import code_text, parse_decimal, whole_long

# Day serials in spreadsheets count from this date (the 1900 date system,
# with its phantom leap day absorbed).
SERIAL_EPOCH = _dt.date(1899, 12, 30)


def _lossless(raw: Column, typed: Column) -> Column:
    """A present input converted without loss (a missing input is fine)."""
    return raw.isNull() | typed.isNotNull()


def typed_counts(counts: DataFrame) -> DataFrame:
    """Typed view of the current sheet with a ``valid`` flag per row.

    A row is valid when station, date, code, aliquot, count mode and volume
    are present and every number present converted without loss.
    """
    al, total = whole_long("al"), whole_long("total")
    notes, qaqc = whole_long("al_notes"), whole_long("qaqc")
    return counts.select(
        "site",
        "col_date",
        al.alias("al"),
        parse_decimal("vol").alias("vol_ml"),
        F.lower(F.trim(F.col("tot_mag"))).alias("tot_mag"),
        code_text("sp_code").alias("sp_code"),
        total.alias("total"),
        notes.alias("al_notes"),
        qaqc.alias("qaqc"),
        "id_date",
        "set_date",
        "ent_date",
        typed_validity(counts).alias("valid"),
    )


def land_counts(counts: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Write the typed sheet and its quarantine; return the typed rows.

    ``out_dir/typed`` is partitioned by collection year (``col_year``), and
    ``out_dir/quarantine`` holds the raw values of invalid rows.  The writer sorts
    what a task holds by year, so rows are first dealt by year and station into parts
    of limited size: however large the sheet's files are, no task sorts one whole.  Landing is
    never appended: a rerun into the same folder with ``replace=True``
    replaces both folders, and without it an existing landing is an error.
    """
    mode = "overwrite" if replace else "errorifexists"
    typed = typed_counts(counts)
    typed.withColumn("col_year", F.year("col_date")).hint("rebalance", F.col("col_year"), F.col("site")).write.mode(mode).partitionBy(
        "col_year"
    ).parquet(f"{out_dir}/typed")
    raw_flagged = counts.select("*", typed_validity(counts).alias("valid"))
    raw_flagged.where(~F.col("valid")).drop("valid").write.mode(mode).parquet(
        f"{out_dir}/quarantine"
    )
    return typed


def typed_validity(counts: DataFrame) -> Column:
    """The ``valid`` flag of ``typed_counts`` as an expression on raw columns."""
    al, total = whole_long("al"), whole_long("total")
    notes, qaqc = whole_long("al_notes"), whole_long("qaqc")
    valid = (
        F.col("site").isNotNull()
        & F.col("col_date").isNotNull()
        & code_text("sp_code").isNotNull()
        & al.isNotNull()
        & notes.isNotNull()
        & parse_decimal("vol").isNotNull()
        & _lossless(F.col("total"), total)
        & _lossless(F.col("qaqc"), qaqc)
    )
    return F.coalesce(valid, F.lit(False))


def parse_sheet_date(c: Column | str) -> Column:
    """A date cell typed as text: ISO ``yyyy-mm-dd``, day-first
    ``dd/mm/yyyy`` or a whole day serial; anything else is NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    serial = F.when(t.rlike(r"^[0-9]{1,6}$"), t.try_cast("int"))
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))
        .when(serial.isNotNull(), F.date_add(F.lit(SERIAL_EPOCH), serial))
    )


def land_legacy(legacy: DataFrame) -> DataFrame:
    """The all-text legacy sheet in the typed count layout."""
    def whole(name: str) -> Column:
        return whole_long(parse_decimal(name))

    return legacy.select(
        "site",
        parse_sheet_date("col_date").alias("col_date"),
        whole("al").alias("al"),
        parse_decimal("vol").alias("vol"),
        F.lower(F.trim(F.col("tot_mag"))).alias("tot_mag"),
        code_text(parse_decimal("sp_code")).alias("sp_code"),
        whole("total").alias("total"),
        whole("al_notes").alias("al_notes"),
        whole("qaqc").alias("qaqc"),
        parse_sheet_date("id_date").alias("id_date"),
        "comment",
    )


def union_current_legacy(counts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current and legacy count rows stacked by column name, tagged by ``source``."""
    current = counts.select(
        F.lit("current").alias("source"),
        "site",
        "col_date",
        whole_long("al").alias("al"),
        parse_decimal("vol").alias("vol"),
        "tot_mag",
        code_text("sp_code").alias("sp_code"),
        whole_long("total").alias("total"),
        whole_long("al_notes").alias("al_notes"),
        whole_long("qaqc").alias("qaqc"),
        "id_date",
        "set_date",
    )
    old = land_legacy(legacy).drop("comment").withColumn("source", F.lit("legacy"))
    return current.unionByName(old, allowMissingColumns=True).select(
        "source", "site", "col_date", "al", "vol", "tot_mag", "sp_code", "total",
        "al_notes", "qaqc", "id_date", "set_date",
    )
