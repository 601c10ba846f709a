"""Header lines of many files as rows: clean, unique column names and what they lack.

A header is a row with an array of raw names in ``header``, so the names of any number of
files are worked out in the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.names import name_cleaner


def with_unique_names(headers: DataFrame) -> DataFrame:
    """``headers`` with ``names``: the clean names in their order, repeats numbered from ``_2`` on.

    The rule is that of ``functions.dedupe_names``: a number whose name already stands to the
    left is passed over, and repeated empty names count as ``col``.
    """
    clean = name_cleaner()

    def clean_all(names):
        return [clean(name) for name in names or []]

    def add(done: Column, name: Column) -> Column:
        base = F.when(name == "", "col").otherwise(name)
        numbered = F.transform(F.sequence(F.lit(2), F.size(done) + 2), lambda n: F.concat(base, F.lit("_"), n.cast("string")))
        free = F.element_at(F.filter(numbered, lambda x: ~F.array_contains(done, x)), 1)
        return F.concat(done, F.array(F.when(F.array_contains(done, name), free).otherwise(name)))

    cleaned = headers.withColumn("names", F.udf(clean_all, "array<string>", useArrow=True)("header"))
    return cleaned.withColumn("names", F.aggregate("names", F.array().cast("array<string>"), add))


def _words(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def present_names(headers: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The wanted names that any header has, in wanted order: position (from 1) and column_name."""
    each = with_unique_names(headers).select(F.explode(F.array_intersect(_words(wanted), "names")).alias("name"))
    found = each.agg(F.collect_set("name").alias("found"))
    kept = F.filter(_words(wanted), lambda name: F.array_contains("found", name))
    return found.select(F.posexplode(kept).alias("at", "column_name")).select((F.col("at") + 1).alias("position"), "column_name")


def missing_names(headers: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row with ``missing``: the required names, in order, that some header lacks; all of them without any header."""
    each = with_unique_names(headers).select(F.explode_outer(F.array_except(_words(required), "names")).alias("name"))
    lacking = each.agg(F.count(F.lit(1)).alias("rows"), F.collect_set("name").alias("lacking"))
    missing = F.filter(_words(required), lambda name: (F.col("rows") == 0) | F.array_contains("lacking", name))
    return lacking.select(missing.alias("missing"))
