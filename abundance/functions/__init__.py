"""Column expressions shared by every job: typed reading of spreadsheet
values, text labels, dates and IEEE-style arithmetic.

All helpers build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation and behave the same whether or not ANSI mode
is on.
"""

from abundance.functions.arith import (
    ieee_divide,
    ieee_log,
    nan_to_null,
    strict_sum,
)
from abundance.functions.dates import days_between, month_label, year_month
from abundance.functions.text import (
    code_text,
    na_text,
    parse_decimal,
    record_id,
    sample_key,
    whole_long,
)

__all__ = [
    "code_text",
    "days_between",
    "ieee_divide",
    "ieee_log",
    "month_label",
    "na_text",
    "nan_to_null",
    "parse_decimal",
    "record_id",
    "sample_key",
    "strict_sum",
    "whole_long",
    "year_month",
]
