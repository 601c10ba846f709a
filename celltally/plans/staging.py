"""Staging models: typed, cleaned views over the four raw tables.

Each model is a lazy ``DataFrame -> DataFrame`` function; nothing is computed
until a mart or a check reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import (
    cast_int,
    cast_text,
    flag_threshold,
    least_of,
    parse_date_dmy,
    parse_decimal_comma,
    period_key,
    replace_text,
    trim_text,
    try_cast_int,
    upper_label,
)
from celltally.operators.relational import (
    filter_equals,
    latest_per_key,
    pivot_max,
    project_exclude,
)

MOBILE_SERVICE = "Telefonia Móvel"
MOBILE_SERVICE_CODE = "SMP"
QUALITY_TYPE = "Indicador IQS"
IN_FORCE = "SIM"

INDICATOR_KEYS = ["mesdatper", "ano", "mes", "servico", "prestadora", "codigo_ibge", "uf", "municipio"]
INDICATOR_VALUES = [f"ind{n}" for n in range(1, 9)]
# Indicators whose sample sizes decide statistical validity.
SAMPLED_INDICATORS = (4, 5, 6, 7)


def stage_municipalities(raw: DataFrame) -> DataFrame:
    """Municipality dimension, one row per sheet row: codes as int (strict),
    names trimmed of outer Unicode spaces. Repeats are kept."""
    return raw.select(
        cast_int("codigo_municipio_completo").alias("cod_ibge"),
        trim_text("nome_municipio").alias("municipio"),
        cast_int("cod_uf").alias("cod_uf"),
        trim_text("uf").alias("uf"),
    )


def area_code_rows(raw: DataFrame) -> DataFrame:
    """Area-code history typed for ranking: code, area code and start date."""
    return raw.select(
        "co_municipio_ibge",
        "cn",
        parse_date_dmy("dt_inicio_vigencia_cn").alias("start_date"),
    )


def latest_area_assignment(raw: DataFrame) -> DataFrame:
    """Most recent assignment per municipality whatever its in-force flag:
    latest start date (undated rows last), then the higher area code (null
    last)."""
    return latest_per_key(
        area_code_rows(raw),
        ["co_municipio_ibge"],
        [F.col("start_date").desc_nulls_last(), F.col("cn").desc_nulls_last()],
    ).select(F.col("co_municipio_ibge").alias("cod_ibge"), "cn", "start_date")


def stage_area_codes(raw: DataFrame) -> DataFrame:
    """Current area code per municipality among in-force rows.

    Rows not in force are dropped before ranking, so a newer row that is not
    in force never wins. The end date is ignored: this is the current code,
    not an as-of one.
    """
    in_force = raw.filter(upper_label("vigente") == IN_FORCE).select(
        cast_int("co_municipio_ibge").alias("cod_ibge"),
        cast_int("cn").alias("cn"),
        parse_date_dmy("dt_inicio_vigencia_cn").alias("start_date"),
    )
    return latest_per_key(
        in_force,
        ["cod_ibge"],
        [F.col("start_date").desc_nulls_last(), F.col("cn").desc_nulls_last()],
    ).select("cod_ibge", "cn")


def stage_stations(raw: DataFrame) -> DataFrame:
    """Station rows cleaned in place: municipality code as int, operator and
    generation trimmed and upper-cased, station number as decimal text; every
    other raw column passes through in its original order."""
    return project_exclude(
        raw,
        [
            cast_int("codigo_ibge").alias("codigo_ibge"),
            upper_label("empresa_estacao").alias("prestadora"),
            cast_text("numero_estacao").alias("numero_estacao"),
            upper_label("geracao").alias("geracao"),
        ],
        ["codigo_ibge", "empresa_estacao", "numero_estacao", "geracao"],
    )


def mobile_quality_rows(raw: DataFrame) -> DataFrame:
    """Raw indicator rows of the mobile service and the quality-indicator
    type, compared on the raw text so the filter reaches the Parquet scan."""
    return filter_equals(raw, {"servico": MOBILE_SERVICE, "tipo": QUALITY_TYPE})


def clean_indicator_rows(raw: DataFrame) -> DataFrame:
    """Filtered indicator rows with typed, trimmed columns and their period."""
    ano = cast_int("ano")
    mes = cast_int("mes")
    return mobile_quality_rows(raw).select(
        period_key(ano, mes).alias("mesdatper"),
        ano.alias("ano"),
        mes.alias("mes"),
        replace_text(trim_text("servico"), MOBILE_SERVICE, MOBILE_SERVICE_CODE).alias("servico"),
        upper_label("prestadora").alias("prestadora"),
        cast_int("codigo_ibge").alias("codigo_ibge"),
        trim_text("uf").alias("uf"),
        trim_text("municipio").alias("municipio"),
        upper_label("indicador").alias("indicador"),
        parse_decimal_comma("resultado").alias("resultado"),
        try_cast_int("numero_de_medidas").alias("numero_de_medidas"),
        try_cast_int("numero_de_coletores").alias("numero_de_coletores"),
    )


def pivot_indicators(raw: DataFrame) -> DataFrame:
    """One wide row per period, operator and municipality (as published):
    the maximum value of each of IND1-IND8, and the maximum measurement and
    collector counts of IND4-IND7, each maximum taken on its own."""
    cells = [(f"IND{n}", "resultado", f"ind{n}") for n in range(1, 9)]
    cells += [(f"IND{n}", "numero_de_medidas", f"ind{n}_medidas") for n in SAMPLED_INDICATORS]
    cells += [(f"IND{n}", "numero_de_coletores", f"ind{n}_coletores") for n in SAMPLED_INDICATORS]
    return pivot_max(clean_indicator_rows(raw), INDICATOR_KEYS, "indicador", cells)


def with_sample_sizes(wide: DataFrame) -> DataFrame:
    """Add the smallest measurement and collector counts among IND4-IND7
    (nulls skipped) to wide indicator rows."""
    return wide.withColumn(
        "numero_medidas", least_of(*[f"ind{n}_medidas" for n in SAMPLED_INDICATORS])
    ).withColumn(
        "numero_coletores", least_of(*[f"ind{n}_coletores" for n in SAMPLED_INDICATORS])
    )


def stage_indicators(raw: DataFrame) -> DataFrame:
    """Wide monthly quality indicators with sample sizes and the validity
    flag (1 when the smallest IND4-IND7 measurement count reaches 109)."""
    return stage_wide_indicators(pivot_indicators(raw))


def stage_wide_indicators(wide: DataFrame) -> DataFrame:
    """The staged indicators of rows that are wide already."""
    return with_sample_sizes(wide).select(
        *INDICATOR_KEYS,
        *INDICATOR_VALUES,
        "numero_medidas",
        "numero_coletores",
        flag_threshold("numero_medidas").alias("validade_estatistica"),
    )
