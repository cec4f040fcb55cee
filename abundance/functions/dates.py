"""Calendar labels and day counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(d: Column | str) -> Column:
    """English three-letter month name, ``Jan`` to ``Dec``; NULL for NULL."""
    return F.date_format(_col(d), "MMM")


def year_month(d: Column | str) -> Column:
    """Period label such as ``2019-Jan``; a missing date gives ``NA-NA``."""
    d = _col(d)
    return F.concat(
        F.coalesce(F.year(d).cast("string"), F.lit("NA")),
        F.lit("-"),
        F.coalesce(month_label(d), F.lit("NA")),
    )


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when ``later`` is earlier."""
    return F.datediff(_col(later), _col(earlier))
