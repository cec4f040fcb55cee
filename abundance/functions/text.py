"""Reading spreadsheet cells as typed values, and building text labels.

Worksheets deliver every number as a double and some numbers as text.  The
helpers here turn them into the types the density jobs need without ever
raising on bad input: what does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, or a
# leading point.  No exponent, no thousands separator, no decimal comma.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text to double with surrounding blanks ignored; anything else is NULL.

    ``'0.50'`` and ``'0.5'`` give 0.5, ``' 1'`` gives 1.0, while ``'??'``,
    ``'1,5'``, ``''`` and ``'12 cells'`` give NULL.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_long(c: Column | str) -> Column:
    """A whole-valued number as a long; a fraction (or NaN) gives NULL.

    A plain cast would truncate 4.5 to 4 and silently change a count.
    """
    v = _col(c).cast("double")
    return F.when(v == F.round(v), v.try_cast("long"))


def code_text(c: Column | str) -> Column:
    """A numeric identifier as text: whole values in plain digits (``1004``,
    ``10010``), others as the shortest decimal text (``1057.5``)."""
    v = _col(c).cast("double")
    return F.when(v == F.round(v), v.try_cast("long").cast("string")).otherwise(
        v.cast("string")
    )


def na_text(c: Column | str) -> Column:
    """Text of a value, with ``NA`` for a missing one (labels never go NULL)."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def sample_key(site: Column | str, col_date: Column | str) -> Column:
    """``sitedate`` label: station followed by the date, such as ``LM2019-01-15``."""
    return F.concat(na_text(site), na_text(_col(col_date).cast("string")))


def record_id(code: Column | str, col_date: Column | str, site: Column | str) -> Column:
    """``ID`` label: code, date and station joined by ``_``."""
    return F.concat_ws(
        "_", na_text(code), na_text(_col(col_date).cast("string")), na_text(site)
    )
