"""Column expressions and header-name helpers used by the models."""

from celltally.functions.dates import parse_date_dmy, period_key
from celltally.functions.flags import CAPITAL_CODES, flag_in_list, flag_threshold
from celltally.functions.numbers import (
    cast_int,
    cast_long,
    cast_text,
    coalesce_default,
    least_of,
    parse_decimal_comma,
    try_cast_int,
)
from celltally.functions.text import replace_text, trim_text, upper_label

__all__ = [
    "CAPITAL_CODES",
    "cast_int",
    "cast_long",
    "cast_text",
    "coalesce_default",
    "flag_in_list",
    "flag_threshold",
    "least_of",
    "parse_date_dmy",
    "parse_decimal_comma",
    "period_key",
    "replace_text",
    "trim_text",
    "try_cast_int",
    "upper_label",
]
