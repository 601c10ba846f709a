"""Text cleaning expressions.

Published labels arrive padded with ordinary and no-break spaces. Spark's
``trim`` strips only U+0020, so trimming here removes every character of the
Unicode space-separator category (``\\p{Zs}``) at either end and nothing else:
tabs and line breaks are kept, as are inner spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.functions._col import ColumnOrName, to_col

# Leading or trailing run of Unicode space separators (U+0020, U+00A0,
# U+2000-U+200A, U+3000, ...), in Java regex syntax.
_OUTER_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def trim_text(col: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode space separators; null stays null."""
    return F.regexp_replace(to_col(col), _OUTER_SPACES, "")


def upper_label(col: ColumnOrName) -> Column:
    """Trim, then upper-case with full Unicode rules (``ô`` becomes ``Ô``)."""
    return F.upper(trim_text(col))


def replace_text(col: ColumnOrName, old: str, new: str) -> Column:
    """Replace every literal, case-sensitive occurrence of ``old`` by ``new``."""
    return F.replace(to_col(col), F.lit(old), F.lit(new))
