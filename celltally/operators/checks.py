"""Data-quality checks.

A check is a relation of offending rows (empty means pass) or, for a suite,
one failure count per declared rule. Counts for all rules on one model are
taken in a single aggregation pass over that model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions import coalesce_default

NOT_NULL = "not_null"
UNIQUE = "unique"
LATEST_PERIOD = "latest_period"

SUITE_SCHEMA = "model string, column_name string, check_name string, failures bigint"


@dataclass(frozen=True)
class Rule:
    """One declared check: ``check_name`` on ``model.column_name``; for the
    latest-period rule, ``compared_with`` names the model it is compared with."""

    model: str
    column_name: str
    check_name: str
    compared_with: str | None = None


def check_not_null(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and null column among ``cols``: the column's
    name, then the row's ``keep`` columns. A row null in two checked columns
    appears twice. One scan, whatever the number of columns."""
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda name: name.isNotNull()
    )
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return df.filter(any_null).select(F.explode(failed).alias("column_name"), *keep)


def check_unique(df: DataFrame, col: str, alias: str = "n") -> DataFrame:
    """Each non-null value found in two or more rows, with its row count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(alias))
        .filter(F.col(alias) > 1)
    )


def latest_period_pair(model: DataFrame, source: DataFrame, col: str) -> DataFrame:
    """One row holding the maximum of ``col`` in each input (null when it has
    none). Both maxima are scalar subqueries; nothing is joined."""
    spark = model.sparkSession
    return spark.range(1).select(
        model.select(F.max(col)).scalar().alias("model_max"),
        source.select(F.max(col)).scalar().alias("source_max"),
    )


def check_latest_period(model: DataFrame, source: DataFrame, col: str) -> DataFrame:
    """One row ``(model_max, source_max)`` when the two latest periods differ
    in either direction, a missing maximum counting as -1; else no rows."""
    return latest_period_pair(model, source, col).filter(
        coalesce_default("model_max", -1) != coalesce_default("source_max", -1)
    )


def check_required_columns(spark: SparkSession, header: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Required names absent from a header, one row each."""
    present = set(header)
    return spark.createDataFrame(
        [(name,) for name in required if name not in present], "missing_column string"
    )


def not_null_failures(df: DataFrame, model: str, cols: Sequence[str]) -> DataFrame:
    """Null count of each column, as suite rows, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
                    for c in cols
                ]
            )
        ).alias("r")
    ).select(
        F.lit(model).alias("model"),
        F.col("r.column_name"),
        F.lit(NOT_NULL).alias("check_name"),
        F.col("r.failures"),
    )


def unique_failures(df: DataFrame, model: str, col: str) -> DataFrame:
    """Number of distinct non-null values found in more than one row."""
    return check_unique(df, col).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(col).alias("column_name"),
        F.lit(UNIQUE).alias("check_name"),
        F.col("failures").cast("bigint"),
    )


def latest_period_failures(model_df: DataFrame, source_df: DataFrame, model: str, col: str) -> DataFrame:
    """1 when the latest periods differ (missing counting as -1), else 0."""
    return latest_period_pair(model_df, source_df, col).select(
        F.lit(model).alias("model"),
        F.lit(col).alias("column_name"),
        F.lit(LATEST_PERIOD).alias("check_name"),
        F.when(
            coalesce_default("model_max", -1) != coalesce_default("source_max", -1), F.lit(1)
        ).otherwise(F.lit(0)).cast("bigint").alias("failures"),
    )


def rules_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failure counts of ``rules`` over ``models``, one row per rule.

    Not-null rules on one model share one aggregation; every rule is
    evaluated whatever the others give.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[str]] = {}
    for rule in rules:
        if rule.check_name == NOT_NULL:
            by_model.setdefault(rule.model, []).append(rule.column_name)
    for model, cols in by_model.items():
        parts.append(not_null_failures(models[model], model, cols))
    for rule in rules:
        if rule.check_name == UNIQUE:
            parts.append(unique_failures(models[rule.model], rule.model, rule.column_name))
        elif rule.check_name == LATEST_PERIOD:
            parts.append(
                latest_period_failures(
                    models[rule.model], models[rule.compared_with], rule.model, rule.column_name
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
