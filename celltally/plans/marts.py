"""Marts: station counts by geography and the published indicators.

Station marts share one narrow base: the distinct ``(municipality, operator,
generation, station number)`` tuples of stations with a generation. It is
computed with a single shuffle keyed by all four columns - so the hottest
municipality is spread by station number - and every mart aggregates it
further with partial aggregation before each shuffle. Dimensions (about 5,600
municipalities) are joined by broadcast behind a row-count check.

Semantics kept from the source models:

* national counts are sums of per-municipality distinct counts, so a station
  listed under two municipalities counts twice nationally and once in a
  state group that holds both;
* a generation absent from a group is null, while a generation whose station
  numbers are all null counts 0;
* the state mart is also keyed by area code, null included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions import CAPITAL_CODES, flag_in_list
from celltally.operators.relational import (
    broadcast_if_bounded,
    filter_not_null,
    filter_period_range,
    sort_by,
)

GENERATIONS = {"2G": "tcn_2g", "3G": "tcn_3g", "4G": "tcn_4g", "5G": "tcn_5g"}
TCN = list(GENERATIONS.values())
FIRST_PUBLISHED_PERIOD = 202407

NATIONAL_ORDER = ["prestadora"]
STATE_ORDER = ["uf", "cod_uf", "prestadora"]
CITY_ORDER = ["uf", "cod_uf", "cod_ibge", "prestadora"]
INDICATORS_ORDER = ["mesdatper", "uf", "cod_ibge", "prestadora"]


def station_rows(stations: DataFrame) -> DataFrame:
    """Station tuples of staged stations that have a generation (an empty
    generation is kept), repeats included."""
    return filter_not_null(stations, "geracao").select("codigo_ibge", "prestadora", "geracao", "numero_estacao")


def station_base(stations: DataFrame) -> DataFrame:
    """Distinct station tuples."""
    return station_rows(stations).distinct()


def _generation_counts() -> list[Column]:
    """Per generation: null when the group has no row of it, else the number
    of distinct non-null station numbers (rows are already distinct)."""
    return [
        F.when(
            F.max((F.col("geracao") == g).cast("int")) == 1,
            F.count(F.when(F.col("geracao") == g, F.col("numero_estacao"))),
        ).alias(name)
        for g, name in GENERATIONS.items()
    ]


def counts_by_municipality(base: DataFrame) -> DataFrame:
    """Per municipality code and operator, distinct stations per generation."""
    return base.groupBy("codigo_ibge", "prestadora").agg(*_generation_counts())


def distinct_municipalities(municipalities: DataFrame) -> DataFrame:
    """Distinct dimension rows: a code listed twice with identical values is
    one geography; listed with different values it is two."""
    return municipalities.select("cod_ibge", "municipio", "cod_uf", "uf").distinct()


def stations_national_from(base: DataFrame, municipalities: DataFrame) -> DataFrame:
    per_city = counts_by_municipality(base)
    geo = broadcast_if_bounded(distinct_municipalities(municipalities).select("cod_ibge"))
    joined = per_city.join(geo, per_city["codigo_ibge"] == geo["cod_ibge"], "inner")
    out = joined.groupBy("prestadora").agg(*[F.sum(c).alias(c) for c in TCN])
    return sort_by(out, NATIONAL_ORDER)


def stations_by_state_from(base: DataFrame, municipalities: DataFrame, area_codes: DataFrame) -> DataFrame:
    geo = broadcast_if_bounded(distinct_municipalities(municipalities))
    areas = broadcast_if_bounded(area_codes.select(F.col("cod_ibge").alias("area_ibge"), "cn"))
    joined = base.join(geo, base["codigo_ibge"] == geo["cod_ibge"], "inner").join(
        areas, F.col("cod_ibge") == F.col("area_ibge"), "left"
    )
    keys = ["uf", "cod_uf", "cod_area", "prestadora"]
    spread = joined.select(
        "uf", "cod_uf", F.col("cn").alias("cod_area"), "prestadora", "geracao", "numero_estacao"
    ).distinct()
    out = spread.groupBy(*keys).agg(*_generation_counts())
    return sort_by(out, STATE_ORDER)


def stations_by_city_from(base: DataFrame, municipalities: DataFrame, area_codes: DataFrame) -> DataFrame:
    per_city = counts_by_municipality(base)
    geo = broadcast_if_bounded(distinct_municipalities(municipalities))
    areas = broadcast_if_bounded(area_codes.select(F.col("cod_ibge").alias("area_ibge"), "cn"))
    joined = per_city.join(geo, per_city["codigo_ibge"] == geo["cod_ibge"], "inner").join(
        areas, F.col("cod_ibge") == F.col("area_ibge"), "left"
    )
    out = joined.select(
        "uf",
        "cod_uf",
        F.col("cn").alias("cod_area"),
        "cod_ibge",
        F.col("municipio").alias("cidade"),
        flag_in_list("cod_ibge", CAPITAL_CODES).alias("capital"),
        "prestadora",
        *TCN,
    )
    return sort_by(out, CITY_ORDER)


def stations_national(stations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Distinct stations per operator and generation, summed over
    municipalities. The area code does not split municipality groups (one
    current code per municipality), so the national mart does not read it."""
    return stations_national_from(station_base(stations), municipalities)


def stations_by_state(stations: DataFrame, municipalities: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Distinct stations per state, area code, operator and generation. Repeats
    are removed once, after the geography is known."""
    return stations_by_state_from(station_rows(stations), municipalities, area_codes)


def stations_by_city(stations: DataFrame, municipalities: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Distinct stations per municipality, operator and generation, with the
    municipality's geography, current area code and state-capital flag."""
    return stations_by_city_from(station_base(stations), municipalities, area_codes)


def indicators_by_city(
    indicators: DataFrame,
    municipalities: DataFrame,
    area_codes: DataFrame,
    start: int = FIRST_PUBLISHED_PERIOD,
) -> DataFrame:
    """Wide indicators from ``start`` on, with the dimension's geography and
    the current area code (the same code for every historical period).

    The upper bound of the published window is the input's own latest period,
    which removes nothing, so only the lower bound is applied. A municipality
    code listed twice in the dimension yields one row per dimension row.
    """
    recent = filter_period_range(indicators, "mesdatper", start)
    geo = broadcast_if_bounded(municipalities.select("cod_ibge", "municipio", "cod_uf", "uf"))
    areas = broadcast_if_bounded(area_codes.select(F.col("cod_ibge").alias("area_ibge"), "cn"))
    joined = (
        recent.drop("uf", "municipio")
        .join(geo, F.col("codigo_ibge") == F.col("cod_ibge"), "inner")
        .join(areas, F.col("cod_ibge") == F.col("area_ibge"), "left")
    )
    return joined.select(
        "mesdatper", "ano", "mes", "servico", "prestadora", "cn", "cod_ibge", "uf", "cod_uf",
        F.col("municipio").alias("cidade"),
        *[f"ind{n}" for n in range(1, 9)],
        "numero_medidas", "numero_coletores", "validade_estatistica",
    )
