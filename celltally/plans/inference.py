"""Column type inference over whole columns.

Every column is text after null tokens; one aggregation pass counts, per
column and candidate type, the non-null values that do not fit. The
narrowest type with no misfit wins: bigint, then double, then boolean, else
string. Dates and decimal commas are not inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_BOOLEAN = r"^(?i:true|false)$"


def infer_types(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row per column: 1-based position, name (``names`` if given, else
    the column's own) and inferred type."""
    cols = df.columns
    labels = list(names) if names is not None else cols
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        present = v.isNotNull()
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~(v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias(f"l{i}"),
            F.count_if(present & ~v.rlike(_DECIMAL)).alias(f"d{i}"),
            F.count_if(present & ~v.rlike(_BOOLEAN)).alias(f"b{i}"),
        ]
    counts = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(labels[i]).alias("column_name"),
            F.when(F.col(f"n{i}") == 0, "string")
            .when(F.col(f"l{i}") == 0, "bigint")
            .when(F.col(f"d{i}") == 0, "double")
            .when(F.col(f"b{i}") == 0, "boolean")
            .otherwise("string")
            .alias("data_type"),
        )
        for i in range(len(cols))
    ]
    return counts.select(F.explode(F.array(*per_column)).alias("c")).select("c.*")
