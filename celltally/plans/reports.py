"""Reports across the models: coverage, competition, roll-out and dropped records.

Facts are reduced to one row per municipality, operator and month or generation
before they meet the municipality dimension, so what is joined stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions import period_key, upper_label
from celltally.operators.clusters import with_cluster
from celltally.operators.relational import filter_not_null
from celltally.operators.spatial import nearest_of_other_owner
from celltally.plans import marts, staging

STATE = ["cod_uf", "uf"]

PUBLISHED = "published"
QUARANTINED = ["no_generation", "no_period", "no_municipality", "unknown_municipality"]


def dated_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Staged indicators of the records that name their year and month."""
    return staging.stage_indicators(raw_indicators.where("ano is not null and mes is not null"))


def _state_codes(municipalities: DataFrame) -> DataFrame:
    """Each municipality code once per state that lists it."""
    return filter_not_null(municipalities, "cod_ibge").select(*STATE, "cod_ibge").distinct()


def indicator_coverage(indicators: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Share of each state's municipalities with a valid sample, per month and
    operator. An operator without any valid one has 0."""
    codes = _state_codes(municipalities)
    listed = codes.groupBy(*STATE).agg(F.count("*").alias("municipios"))
    valid = F.max(F.coalesce(F.col("validade_estatistica"), F.lit(0)))
    measured = indicators.groupBy("mesdatper", "prestadora", "codigo_ibge").agg(valid.alias("valid"))
    reached = (
        measured.join(codes, F.col("codigo_ibge") == F.col("cod_ibge"))
        .groupBy(*STATE, "mesdatper", "prestadora")
        .agg(F.sum("valid").cast("bigint").alias("municipios_validos"))
    )
    same = reached["cod_uf"].eqNullSafe(listed["cod_uf"]) & reached["uf"].eqNullSafe(listed["uf"])
    return reached.join(listed, same).select(
        reached["cod_uf"], reached["uf"], "mesdatper", "prestadora", "municipios", "municipios_validos",
        (F.col("municipios_validos") / F.col("municipios")).alias("cobertura"),
    )


def indicators_by_state(indicators: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Median of each indicator over a state's municipalities with a valid sample,
    per month and operator; every municipality counts once with its largest value."""
    names = staging.INDICATOR_VALUES
    largest = [F.max(F.when(~F.isnan(c), F.col(c))).alias(c) for c in names]
    valid = indicators.where("validade_estatistica = 1").groupBy("mesdatper", "prestadora", "codigo_ibge").agg(*largest)
    return (
        valid.join(_state_codes(municipalities), F.col("codigo_ibge") == F.col("cod_ibge"))
        .groupBy(*STATE, "mesdatper", "prestadora")
        .agg(F.count("*").alias("municipios"), *[F.median(c).alias(c) for c in names])
    )


def operators_by_city(stations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Operators present in every municipality per generation and in all four
    together; 0 where there is none."""
    names = {g: f"operadoras_{g.lower()}" for g in marts.GENERATIONS}
    there = stations.where(F.col("geracao").isin(*names) & F.col("prestadora").isNotNull() & F.col("numero_estacao").isNotNull())
    by_operator = there.groupBy("codigo_ibge", "prestadora").agg(
        *[F.max((F.col("geracao") == g).cast("int")).alias(name) for g, name in names.items()]
    )
    counts = by_operator.groupBy("codigo_ibge").agg(
        *[F.sum(name).alias(name) for name in names.values()], F.count("*").alias("operadoras")
    )
    places = marts.distinct_municipalities(filter_not_null(municipalities, "cod_ibge"))
    return places.join(counts, F.col("cod_ibge") == F.col("codigo_ibge"), "left").select(
        "cod_uf", "uf", "cod_ibge", "municipio",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*names.values(), "operadoras")],
    )


def network_and_quality(stations: DataFrame, indicators: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Station counts of each municipality and operator beside its indicators of the
    latest month with a valid sample. Pairs known from one side only are kept."""
    keys = ["cod_ibge", "prestadora"]
    network = marts.counts_by_municipality(marts.station_base(stations)).withColumnRenamed("codigo_ibge", "cod_ibge")
    names = staging.INDICATOR_VALUES
    monthly = (
        indicators.where("validade_estatistica = 1")
        .groupBy(F.col("codigo_ibge").alias("cod_ibge"), "prestadora", "mesdatper")
        .agg(*[F.max(c).alias(c) for c in names])
    )
    latest = monthly.groupBy(*keys).agg(F.max_by(F.struct("mesdatper", *names), "mesdatper").alias("latest"))
    pairs = network.join(latest.select(*keys, "latest.*"), keys, "full")
    known = filter_not_null(municipalities, "cod_ibge").select("cod_ibge").distinct()
    return filter_not_null(pairs, "prestadora").join(known, "cod_ibge", "left_semi").select(
        *keys, *marts.TCN, "mesdatper", *names
    )


def _utc_date(df: DataFrame, name: str) -> Column:
    """The date of a time as it is stored, whatever the session's time zone."""
    if df.schema[name].dataType.simpleString() == "timestamp_ntz":
        return F.to_date(name)
    return F.date_from_unix_date(F.floor(F.unix_seconds(name) / 86_400).cast("int"))


def station_licensing_by_month(stations: DataFrame) -> DataFrame:
    """Stations first licensed in each month per operator and generation, with the
    running total. A station counts once, in its earliest month."""
    dated = stations.where("geracao is not null and numero_estacao is not null and data_licenciamento is not null")
    first = dated.groupBy("prestadora", "geracao", "numero_estacao").agg(F.min("data_licenciamento").alias("first"))
    day = _utc_date(first, "first")
    monthly = first.groupBy(period_key(F.year(day), F.month(day)).alias("mesdatper"), "prestadora", "geracao").agg(
        F.count("*").alias("estacoes")
    )
    so_far = Window.partitionBy("prestadora", "geracao").orderBy("mesdatper")
    return monthly.withColumn("estacoes_acumuladas", F.sum("estacoes").over(so_far))


def _with_reason(records: DataFrame, sheet: DataFrame, reasons: dict[str, Column]) -> DataFrame:
    """``records`` with the ``reason`` why each is dropped: the first that applies,
    those of its municipality last."""
    known = sheet.select(F.col("codigo_municipio_completo").alias("_known")).where("_known is not null").distinct()
    reasons = {**reasons, "no_municipality": F.col("codigo_ibge").isNull(), "unknown_municipality": F.col("_known").isNull()}
    first = F.coalesce(*[F.when(applies, F.lit(name)) for name, applies in reasons.items()], F.lit(PUBLISHED))
    return records.join(known, F.col("codigo_ibge") == F.col("_known"), "left").withColumn("reason", first).drop("_known")


def station_reasons(raw_stations: DataFrame, sheet: DataFrame) -> DataFrame:
    return _with_reason(raw_stations, sheet, {"no_generation": F.col("geracao").isNull()})


def indicator_reasons(raw_indicators: DataFrame, sheet: DataFrame) -> DataFrame:
    in_scope = F.col("servico").eqNullSafe(staging.MOBILE_SERVICE) & F.col("tipo").eqNullSafe(staging.QUALITY_TYPE)
    return _with_reason(raw_indicators, sheet, {
        "out_of_scope": ~in_scope,
        "no_period": F.col("ano").isNull() | F.col("mes").isNull(),
        "before_start": F.col("ano") * 100 + F.col("mes") < marts.FIRST_PUBLISHED_PERIOD,
    })


STATION_REASONS = ["no_generation", "no_municipality", "unknown_municipality", PUBLISHED]
INDICATOR_REASONS = ["out_of_scope", "no_period", "before_start", "no_municipality", "unknown_municipality", PUBLISHED]


def count_reasons(records: DataFrame, source: str, reasons: list[str]) -> DataFrame:
    """Records per reason, those without any included."""
    counts = records.groupBy("reason").agg(F.count("*").alias("records"))
    every = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, reasons))).alias("reason"))
    return every.join(counts, "reason", "left").select(
        F.lit(source).alias("source"), "reason", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def nearest_rival_station(raw_stations: DataFrame) -> DataFrame:
    """Every site (operator, station number, position) with the nearest site of another operator and its distance in
    metres, to find towers that could be shared. Records without a full site or with an impossible position don't count."""
    sites = raw_stations.select(upper_label("empresa_estacao").alias("prestadora"), "numero_estacao", "latitude", "longitude")
    sites = sites.where("prestadora is not null and numero_estacao is not null and latitude between -90 and 90 and longitude between -180 and 180").distinct()
    # Both ends of the date line are one place, and so is a pole at every longitude.
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    sites = sites.withColumns({"owner": F.col("prestadora"), "lat": F.col("latitude"), "lon": longitude})
    places = sites.groupBy("owner", "lat", "lon").agg(F.min("numero_estacao").alias("number"))
    return sites.join(nearest_of_other_owner(places), ["owner", "lat", "lon"], "left").select(
        "prestadora", "numero_estacao", "latitude", "longitude", F.col("rival.owner").alias("rival_prestadora"),
        F.col("rival.number").alias("rival_estacao"), F.col("rival.metres").alias("distancia_m"),
    )


def physical_sites(deliveries: DataFrame, metres: float = 50.0) -> DataFrame:
    """Sites of the latest delivery: stations at most ``metres`` from each other, or connected through others, stand on one.
    Each has the position of its southernmost row (the westernmost of several), its stations and its operators."""
    latest = deliveries.where(F.col("entrega") == deliveries.select(F.max("entrega")).scalar())
    placed = latest.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")],  # -0.0 is 0.0
        "numero_estacao", upper_label("empresa_estacao").alias("prestadora"),
    )
    sites = with_cluster(placed, metres, "site").groupBy("site").agg(
        F.min(F.struct("latitude", "longitude")).alias("place"),
        F.count_distinct("numero_estacao").alias("estacoes"), F.count_distinct("prestadora").alias("operadoras"),
    )
    return sites.select("place.*", "estacoes", "operadoras")
