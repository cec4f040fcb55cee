"""Row screens of the count sheets.

Each screen is a plain ``where`` so that Catalyst can push the simple terms
(NULL checks, equalities, the date bound) into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abundance.functions import code_text

DIVERSITY = "diversity"
SINGLE = "single"


def sentinel_condition(
    unknown_volume: str = "??", excluded_mag: str = "400x"
) -> Column:
    """Raw text is known: the volume is present and not the unknown marker,
    and the magnification is present and not the excluded spelling.  The
    comparison is exact, so ``400X`` and `` ??`` pass."""
    vol, mag = F.col("vol"), F.col("tot_mag")
    return (
        vol.isNotNull()
        & (vol != F.lit(unknown_volume))
        & mag.isNotNull()
        & (mag != F.lit(excluded_mag))
    )


def filter_sentinels(
    df: DataFrame, unknown_volume: str = "??", excluded_mag: str = "400x"
) -> DataFrame:
    """Drop rows with an unknown volume or the excluded magnification, on raw text."""
    return df.where(sentinel_condition(unknown_volume, excluded_mag))


def count_mode(al_notes: Column | str = "al_notes") -> Column:
    """``diversity`` for flags 0 and 2, ``single`` for 1, NULL otherwise."""
    flag = F.col(al_notes) if isinstance(al_notes, str) else al_notes
    return F.when(flag.isin(0.0, 2.0), F.lit(DIVERSITY)).when(flag == 1.0, F.lit(SINGLE))


def filter_count_mode(df: DataFrame, mode: str | None = None) -> DataFrame:
    """Rows whose flag is 0, 1 or 2, tagged with their count ``mode``.

    With ``mode`` given, keep only that mode.  A NULL or unknown flag is in
    neither set."""
    out = df.withColumn("mode", count_mode())
    if mode is None:
        return out.where(F.col("mode").isNotNull())
    return out.where(F.col("mode") == F.lit(mode))


def code_below(limit: str = "4000", code: Column | str = "sp_code") -> Column:
    """Code text sorts before ``limit`` by character order: ``'510'`` does not,
    ``'10010'`` does.  The literal is text so that Spark compares text."""
    return code_text(code) < F.lit(str(limit))


def filter_code_range(df: DataFrame, limit: str = "4000") -> DataFrame:
    """Keep rows whose code text sorts before ``limit``; NULL codes are dropped."""
    return df.where(code_below(limit))


def quality_condition(
    first_date: _dt.date = _dt.date(2019, 1, 1),
    excluded_mag: str = "400x",
    mode_flag: float = 0.0,
    qaqc_flag: float = 0.0,
    code_limit: str = "4000",
) -> Column:
    """The five-term screen: collection date on or after ``first_date``,
    lower-cased magnification not ``excluded_mag``, diversity flag 0, quality
    flag 0 and code text below ``code_limit``.  A NULL term fails."""
    return (
        (F.col("col_date") >= F.lit(first_date))
        & (F.lower(F.col("tot_mag")) != F.lit(excluded_mag))
        & (F.col("al_notes") == F.lit(mode_flag))
        & (F.col("qaqc") == F.lit(qaqc_flag))
        & code_below(code_limit)
    )


def filter_quality(df: DataFrame, **params) -> DataFrame:
    """Screen count rows with ``quality_condition``; NULL in any term drops the row."""
    return df.where(quality_condition(**params))


def filter_sites(df: DataFrame, sites: str | Iterable[str]) -> DataFrame:
    """Keep rows of the named stations, matched exactly."""
    wanted = [sites] if isinstance(sites, str) else list(sites)
    return df.where(F.col("site").isin(wanted))
