"""Generic relational operators over DataFrames.

Each operator is a thin, declarative composition of DataFrame calls so that
Catalyst sees the whole plan: filters on raw columns reach the Parquet scan,
unused columns are pruned, and aggregations get a partial (map-side) stage
before their shuffle, which is what keeps a hot key from landing whole in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions._col import ColumnOrName, to_col

# Largest dimension, in rows, that is shipped whole to every task. The
# municipality and area-code dimensions are bounded by the number of
# municipalities (about 5,600); anything beyond this bound is joined with a
# shuffle instead, where adaptive execution can still split skewed keys.
MAX_BROADCAST_ROWS = 2_000_000


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def rename_reorder(df: DataFrame, mapping: Mapping[str, str], order: Sequence[str]) -> DataFrame:
    """Apply all renames at once (so ``a->b, b->c`` never chains), then fix
    the column order; every name in ``order`` must exist after renaming."""
    renamed = {mapping.get(c, c): c for c in df.columns if mapping.get(c, c) in order}
    missing = [c for c in order if c not in renamed]
    if missing:
        raise ValueError(f"missing columns after renaming: {missing}")
    return df.select(*[F.col(renamed[c]).alias(c) for c in order])


def project_exclude(
    df: DataFrame, exprs: Sequence[Column], dropped: Sequence[str]
) -> DataFrame:
    """Computed columns first, then every input column not in ``dropped``,
    in input order."""
    rest = [c for c in df.columns if c not in set(dropped)]
    return df.select(*exprs, *rest)


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Conjunction of exact matches on raw columns; null never matches.

    Comparing raw columns (not cleaned aliases) lets the predicates reach the
    Parquet reader as pushed filters.
    """
    predicate = None
    for name, value in conditions.items():
        term = F.col(name) == F.lit(value)
        predicate = term if predicate is None else predicate & term
    return df if predicate is None else df.filter(predicate)


def filter_not_null(df: DataFrame, col: ColumnOrName) -> DataFrame:
    """Drop rows where the column is null; empty strings stay."""
    return df.filter(to_col(col).isNotNull())


def filter_period_range(df: DataFrame, col: str, start: int, end: int | None = None) -> DataFrame:
    """Inclusive period window. With no ``end`` the window is open above,
    which equals bounding by the column's own maximum (every non-null value
    is at most the maximum) without a second pass over the input."""
    c = F.col(col)
    return df.filter(c >= start if end is None else c.between(start, end))


def join_scalar_bound(df: DataFrame, bound_source: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` does not exceed the maximum of ``col`` in
    ``bound_source``. The bound is a scalar subquery: Spark runs it once and
    feeds the single value into the filter, with no join."""
    bound = bound_source.select(F.max(col)).scalar()
    return df.filter(F.col(col) <= bound)


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Persist a dimension and broadcast it only if its row count is proven
    to be within ``max_rows``; otherwise leave it to a shuffled join.

    The count materialises the persisted copy, so the dimension is computed
    once for the check and the joins that follow. Lost cached blocks are
    recomputed from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = kept.count()
    return F.broadcast(kept) if rows <= max_rows else kept


def join_inner(fact: DataFrame, dim: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """Equi-join keeping matches only; null or unknown keys vanish."""
    return fact.join(dim, on, "inner")


def join_left(fact: DataFrame, dim: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """Equi-join keeping every fact row; a miss gives nulls."""
    return fact.join(dim, on, "left")


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values of ``col`` per group.

    Spark plans this as a dedup on ``keys + col`` followed by a count per
    group. The first shuffle is keyed by the counted value too, so one hot
    group is spread over many tasks; the second shuffle carries only partial
    counts.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(alias))


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    values: Mapping[str, str],
    measure: str,
) -> DataFrame:
    """Spread ``measure`` into one summed column per value of ``on``.

    ``values`` maps each value of ``on`` to its output column. A group with
    no row for a value gets null, not 0 (the sum has no else branch).
    Written as conditional aggregates, this needs one shuffle, against two
    for ``GroupedData.pivot``.
    """
    return df.groupBy(*keys).agg(
        *[F.sum(F.when(F.col(on) == v, F.col(measure))).alias(name) for v, name in values.items()]
    )


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    cells: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Long to wide: for each ``(value, measure, alias)`` cell, the maximum
    of ``measure`` over the group's rows whose ``on`` equals ``value``.

    Each cell is its own maximum, so two cells of one value may come from
    different rows. NaN ranks above every number.
    """
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col(on) == v, F.col(m))).alias(a) for v, m, a in cells]
    )


def global_max(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row holding the largest non-null value; null on empty input."""
    return df.agg(F.max(col).alias(alias or f"max_{col}"))


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row with the number of rows, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``row_number`` over the group followed by ``rn = 1`` is planned with a
    group limit before and after the shuffle, so each task sends at most one
    row per key and a hot key costs no more than a cold one.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending presentation order, nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def with_position(df: DataFrame, keys: Sequence[str], alias: str = "pos") -> DataFrame:
    """Number rows 1..n in ascending ``keys`` order (nulls last), as a column.

    The sort is a range-partitioned shuffle; its output is checkpointed to the
    session's checkpoint folder so that partition contents are fixed. Each
    row then gets ``offset of its partition + index within it``; the offsets
    come from per-partition counts, a table with one row per partition. No
    step gathers the rows in one task.
    """
    ordered = sort_by(df, keys).checkpoint(eager=True)
    numbered = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_rowid", F.monotonically_increasing_id()
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    in_part = F.col("_rowid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + in_part + 1).alias(alias), *[F.col(c) for c in df.columns])
    )
