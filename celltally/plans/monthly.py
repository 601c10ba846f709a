"""The published indicators as a table partitioned by month, kept up to date delivery by delivery.

The published rows alone can't take late corrections: a month combines all records ever delivered for
it, and each published count is the least of several largest ones. So the largest values are kept
too, in a second table by month. They can be merged in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.operators.relational import filter_period_range
from celltally.plans import marts, staging
from celltally.plans.warehouse import INDICATORS_BY_CITY
from celltally.sources import storage
from celltally.sources.sinks import qualified, replace_parts

LARGEST_VALUES = "indicator_values_by_month"
MONTH = "mesdatper"


def load_months(
    records: DataFrame, municipalities: DataFrame, area_codes: DataFrame, location: str, anew: bool = False
) -> list[int]:
    """Add a delivery of raw indicator records to the table ``indicators_by_city``; returns the months it has records of.

    Only these months are written again. With ``anew`` the delivery replaces everything stored before. A delivery
    that failed half-way, or was loaded already, can be loaded again. Months that are not touched keep the
    municipalities and area codes they were written with. Records need a year and a month.
    """
    spark = records.sparkSession
    wide = staging.pivot_indicators(records).checkpoint()
    months = sorted(r[0] for r in wide.select(MONTH).distinct().collect())
    stored = qualified(spark.catalog.currentDatabase(), LARGEST_VALUES)
    if not anew and spark.catalog.tableExists(stored):
        before = spark.table(stored).where(F.col(MONTH).isin(months))
        cells = [c for c in wide.columns if c not in staging.INDICATOR_KEYS]
        wide = wide.unionByName(before).groupBy(*staging.INDICATOR_KEYS).agg(*[F.max(c).alias(c) for c in cells])
    values = replace_parts(wide, LARGEST_VALUES, MONTH, storage.join(location, LARGEST_VALUES), anew=anew)
    touched = staging.stage_wide_indicators(values.where(F.col(MONTH).isin(months)))
    mart = marts.indicators_by_city(touched, municipalities, area_codes)
    replace_parts(mart, INDICATORS_BY_CITY, MONTH, storage.join(location, INDICATORS_BY_CITY), anew=anew)
    return months


def published_months(table: DataFrame, start: int = marts.FIRST_PUBLISHED_PERIOD) -> DataFrame:
    """Rows of every month from ``start`` on."""
    return filter_period_range(table, MONTH, start).groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"))
