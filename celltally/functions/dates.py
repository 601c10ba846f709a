"""Date and period expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.functions._col import ColumnOrName, to_col
from celltally.functions.text import trim_text

# day/month/four-digit year, leading zeros optional.
_DMY = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_date_dmy(col: ColumnOrName) -> Column:
    """Parse ``d/m/yyyy`` text, outer spaces allowed, into a date.

    Anything else - a time part, an impossible date such as ``31/02/2020``,
    another layout such as ISO, a two-digit year - gives null.
    """
    text = trim_text(col)
    return F.when(text.rlike(_DMY), F.try_to_date(text, "d/M/yyyy")).otherwise(
        F.lit(None).cast("date")
    )


def period_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """``yyyyMM`` integer period: the year's digits, then the month padded to
    two. A null part contributes nothing (2024 with a null month gives 2024);
    both null fails the job, as there is no period to key the row by."""
    y, m = to_col(year), to_col(month)
    digits = F.concat_ws("", y.cast("string"), F.lpad(m.cast("string"), 2, "0"))
    return F.when(
        y.isNull() & m.isNull(),
        F.raise_error(F.lit("period key needs a year or a month, both are null")).cast("int"),
    ).otherwise(
        F.when(digits.try_cast("int").isNotNull(), digits.try_cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("period key is not an integer: "), digits)).cast("int")
        )
    )
