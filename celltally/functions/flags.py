"""Flag expressions that never yield null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.functions._col import ColumnOrName, to_col

# IBGE codes of the 27 state capitals (26 capitals and the Federal District),
# sorted ascending. They drive the capital flag of the municipal station mart.
CAPITAL_CODES: tuple[int, ...] = (
    1100205, 1200401, 1302603, 1400100, 1501402, 1600303, 1721000, 2111300, 2211001,
    2304400, 2408102, 2507507, 2611606, 2704302, 2800308, 2927408, 3106200, 3205309,
    3304557, 3550308, 4106902, 4205407, 4314902, 5002704, 5103403, 5208707, 5300108,
)

YES = "SIM"
NO = "NÃO"

# Minimum number of measurements for an indicator sample to be statistically valid.
MIN_MEASUREMENTS = 109


def flag_in_list(col: ColumnOrName, values: Iterable, yes: str = YES, no: str = NO) -> Column:
    """``yes`` when the value is one of ``values``, otherwise ``no`` (null included)."""
    return F.when(to_col(col).isin(list(values)), F.lit(yes)).otherwise(F.lit(no))


def flag_threshold(col: ColumnOrName, minimum: int = MIN_MEASUREMENTS) -> Column:
    """1 when the value reaches ``minimum``, else 0; null gives 0."""
    return F.when(to_col(col) >= minimum, F.lit(1)).otherwise(F.lit(0))
