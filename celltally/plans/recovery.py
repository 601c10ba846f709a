"""Municipality codes for records that lack one or carry an unknown one."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.operators.relational import broadcast_if_bounded

GROUP = ["codigo_ibge", "uf", "municipio"]


def _plain_text() -> Callable[[str | None], str | None]:
    """A function that can be sent to tasks without this package."""

    def plain(value: str | None) -> str | None:
        """Without marks on letters, case and outer white space; null when nothing is left."""
        if value is None:
            return None
        letters = unicodedata.normalize("NFD", value.casefold())
        return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).strip() or None

    return plain


def _first_two(code: str) -> Column:
    return F.substring(F.col(code).cast("string"), 1, 2)


def lost_records(records: DataFrame, sheet: DataFrame) -> DataFrame:
    """How many records have a code that the municipality sheet doesn't list, per code, state and municipality as written."""
    known = sheet.select(F.col("codigo_municipio_completo").alias("codigo_ibge")).where("codigo_ibge is not null").distinct()
    return records.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("records")).join(known, "codigo_ibge", "left_anti")


def recovered_codes(lost: DataFrame, sheet: DataFrame, raw_area_codes: DataFrame) -> DataFrame:
    """``lost`` with ``codigo_recuperado``: the only code that the sheet lists under the municipality's name in its
    state, null when there is none or several. The area-code history tells which first two digits
    belong to a state. Only distinct texts are compared, not records."""
    plain = F.udf(_plain_text(), "string", useArrow=True)
    named = sheet.select(F.col("codigo_municipio_completo").alias("code"), "nome_municipio").where("code is not null").distinct()
    named = named.select("code", _first_two("code").alias("digits"), plain("nome_municipio").alias("name")).where("name is not null")
    states = raw_area_codes.select(_first_two("co_municipio_ibge").alias("digits"), "uf_cn").distinct()
    states = states.select("digits", plain("uf_cn").alias("state")).where("state is not null").distinct()
    only = F.when(F.min("code") == F.max("code"), F.min("code")).alias("codigo_recuperado")
    fitting = named.join(states, "digits").groupBy("name", "state").agg(only)
    texts = lost.withColumns({"name": plain("municipio"), "state": plain("uf")})
    return texts.join(fitting, ["name", "state"], "left").select(*lost.columns, "codigo_recuperado")


def with_recovered_codes(records: DataFrame, recovered: DataFrame) -> DataFrame:
    """``records`` with the recovered codes filled in, all else unchanged."""
    codes = recovered.where("codigo_recuperado is not null").select(
        F.struct(*GROUP).alias("_lost"), F.col("codigo_recuperado").alias("_code")
    )
    # A state or municipality without text has no recovered code, so only the code may be null here.
    same = (
        records["codigo_ibge"].eqNullSafe(F.col("_lost.codigo_ibge"))
        & (records["uf"] == F.col("_lost.uf")) & (records["municipio"] == F.col("_lost.municipio"))
    )
    filled = F.coalesce("_code", records["codigo_ibge"]).alias("codigo_ibge")
    return records.join(broadcast_if_bounded(codes), same, "left").select(
        *[filled if c == "codigo_ibge" else records[c] for c in records.columns]
    )
