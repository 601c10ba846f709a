"""Numeric parsing and casting expressions.

Every parser here is a guarded built-in expression, so it stays inside
whole-stage code generation and behaves the same whether or not the session
runs in ANSI mode: lenient parsers give null on anything outside their
grammar, strict casts raise instead of wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.functions._col import ColumnOrName, to_col

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# A decimal number after ',' has become '.': optional outer whitespace and
# sign, digits with at most one '.', optional exponent.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_NAN = r"^\s*(?i:nan)\s*$"
# An integer written as sign, digits and an optional '.' fraction.
_ROUNDABLE_INT = r"^([+-]?)(\d+)(\.(\d+))?\z"


def parse_decimal_comma(col: ColumnOrName) -> Column:
    """Read a value written with a decimal comma as a double.

    Every ``,`` becomes ``.`` first, so ``98,5`` is 98.5 and ``1.234,5``
    (two points) is null. ``NaN`` in any case is NaN; anything else that is
    not a plain decimal number, such as ``n/d``, ``-`` or ``1d``, is null.
    """
    text = F.replace(to_col(col), F.lit(","), F.lit("."))
    return (
        F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))
        .when(text.rlike(_NAN), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def try_cast_int(col: ColumnOrName) -> Column:
    """Read text as a 32-bit integer, rounding a fraction half away from zero.

    ``108.5`` gives 109, ``1.234`` gives 1; ``1,5``, ``-``, empty text and
    values beyond the 32-bit range give null. The rounding looks only at the
    first fractional digit, which decides a half-away-from-zero rounding
    exactly, so no floating-point step is involved.
    """
    text = to_col(col).cast("string")
    sign = F.regexp_extract(text, _ROUNDABLE_INT, 1)
    whole = F.regexp_extract(text, _ROUNDABLE_INT, 2).try_cast("bigint")
    whole = F.when(whole <= -INT_MIN, whole)  # anything beyond stays null, also when rounded up
    first_fraction = F.substring(F.regexp_extract(text, _ROUNDABLE_INT, 4), 1, 1)
    magnitude = whole + F.when(first_fraction >= F.lit("5"), 1).otherwise(0)
    value = F.when(sign == "-", -magnitude).otherwise(magnitude)
    return F.when(
        text.rlike(_ROUNDABLE_INT) & value.between(INT_MIN, INT_MAX), value.cast("int")
    ).otherwise(F.lit(None).cast("int"))


def _strict(col: Column, target: str, what: str) -> Column:
    # try_cast gives null both for overflow and for unparseable text, so any
    # null it returns for a non-null input is an error.
    converted = col.try_cast(target)
    failure = F.raise_error(
        F.concat(F.lit(f"value out of {what} range or not a number: "), col.cast("string"))
    ).cast(target)
    return F.when(col.isNull() | converted.isNotNull(), converted).otherwise(failure)


def cast_int(col: ColumnOrName) -> Column:
    """Strict cast to a 32-bit integer: null stays null, anything else that
    does not fit fails the job rather than wrapping or becoming null."""
    return _strict(to_col(col), "int", "int")


def cast_long(col: ColumnOrName) -> Column:
    """Strict cast of text or numbers to a 64-bit integer (leading zeros and
    outer whitespace allowed); unparseable non-null input fails the job."""
    return _strict(to_col(col), "bigint", "bigint")


def cast_text(col: ColumnOrName) -> Column:
    """A number as plain decimal text, no padding or separators."""
    return to_col(col).cast("string")


def coalesce_default(col: ColumnOrName, default: int | float | str) -> Column:
    """Stand ``default`` in for null so comparisons never meet a null."""
    return F.coalesce(to_col(col), F.lit(default))


def least_of(*cols: ColumnOrName) -> Column:
    """Row-wise minimum that skips nulls; null only when all are null."""
    return F.least(*[to_col(c) for c in cols])
