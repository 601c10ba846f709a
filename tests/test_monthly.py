"""Indicators kept by month, compared with building them from all records at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from celltally.plans import marts, monthly, staging


def files(df):
    found = {}
    for month, name in df.select("mesdatper", F.input_file_name()).collect():
        found.setdefault(month, set()).add(name)
    return found


@pytest.fixture
def load(spark, golden, tmp_path):
    dimensions = staging.stage_municipalities(golden.municipalities), staging.stage_area_codes(golden.area_codes)

    def load(records, **options):
        return monthly.load_months(records, *dimensions, str(tmp_path), **options)

    load.expected = lambda records: sorted(map(repr, marts.indicators_by_city(staging.stage_indicators(records), *dimensions).collect()))
    yield load
    for name in (monthly.INDICATORS_BY_CITY, monthly.LARGEST_VALUES):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_late_records_are_combined_with_stored_ones(spark, golden, load):
    records = golden.indicators
    late = (F.col("mes") == 7) & F.col("indicador").isin("ind4", "IND5") | (F.col("mes") == 9)
    assert load(records.where(~late), anew=True) == [202406, 202407, 202408]
    table = spark.table(monthly.INDICATORS_BY_CITY)
    before = files(table)
    for _ in range(2):
        assert load(records.where(late)) == [202407, 202409]
        table = spark.table(monthly.INDICATORS_BY_CITY)
        order = marts.indicators_by_city(staging.stage_indicators(records), staging.stage_municipalities(golden.municipalities),
                                         staging.stage_area_codes(golden.area_codes)).columns
        assert sorted(map(repr, table.select(order).collect())) == load.expected(records)
    after = files(table)
    assert after[202408] == before[202408] and not after[202407] & before[202407]


def test_a_failed_load_keeps_the_stored_months(spark, golden, load):
    load(golden.indicators, anew=True)
    before = sorted(map(repr, spark.table(monthly.INDICATORS_BY_CITY).collect()))
    with pytest.raises(Exception):
        load(golden.indicators.withColumn("codigo_ibge", F.lit(2**40)))
    assert sorted(map(repr, spark.table(monthly.INDICATORS_BY_CITY).collect())) == before


def test_other_months_are_not_read(spark, golden, load, capsys):
    load(golden.indicators, anew=True)
    spark.table(monthly.INDICATORS_BY_CITY).where("mesdatper >= 202408").explain("formatted")
    assert "PartitionFilters: [isnotnull(mesdatper" in capsys.readouterr().out


def test_an_empty_delivery_changes_nothing(spark, golden, load):
    load(golden.indicators, anew=True)
    assert load(golden.indicators.limit(0)) == []
    assert spark.table(monthly.INDICATORS_BY_CITY).count() == len(load.expected(golden.indicators))
