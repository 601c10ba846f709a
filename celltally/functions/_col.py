"""Accept a column name or a Column wherever an expression is expected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_col(value: ColumnOrName) -> Column:
    return value if isinstance(value, Column) else F.col(value)
