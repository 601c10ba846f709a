"""What changed over time: stations between deliveries, and area codes between months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions import cast_int, parse_date_dmy, upper_label
from celltally.operators.relational import filter_period_range
from celltally.plans import marts, staging

#: Columns of a station in which a change is reported, in the order of the report.
WATCHED = ["prestadora", "codigo_ibge", "faixa_mhz", "latitude", "longitude"]
#: Station rows whose values one task compares.
ROWS_TOGETHER = 200_000


def station_changes(deliveries: DataFrame) -> DataFrame:
    """Stations (number and generation) added, removed or changed from each delivery (``entrega``) to the next.

    A station may have several rows in a delivery: a column has changed when its set of values has, null being a value.
    Every value of a delivery counts +1 there and -1 in the next one, so those found in both cancel
    out. No station's rows are gathered, however many there are.
    """
    follows = deliveries.select("entrega").distinct().select(
        "entrega",
        F.lead("entrega").over(Window.orderBy("entrega")).alias("next"),
        (F.row_number().over(Window.orderBy("entrega")) == 1).alias("first"),
    )
    stations = deliveries.select(
        "entrega", "numero_estacao", upper_label("geracao").alias("geracao"), upper_label("empresa_estacao").alias("prestadora"),
        "codigo_ibge", "faixa_mhz", *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")],  # -0.0 is 0.0
    ).where("numero_estacao is not null and geracao is not null")
    # Each row becomes several values, so tasks are kept small, however large the files are.
    tasks = max(1, -(-deliveries.count() // ROWS_TOGETHER))
    stations = stations.withColumn("row", F.monotonically_increasing_id()).repartition(tasks, "row")
    station = ["numero_estacao", "geracao"]
    # The station itself is a value of no column.
    values = [F.struct(F.lit("").alias("column"), F.lit(None).cast("string").alias("value"))]
    values += [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in WATCHED]
    held = stations.select("entrega", *station, F.inline(F.array(*values))).distinct()
    sides = F.array(
        F.struct(F.when(~F.col("first"), F.col("entrega")).alias("at"), F.lit(1).alias("side")),
        F.struct(F.col("next").alias("at"), F.lit(-1).alias("side")),
    )
    differing = (
        held.join(follows, "entrega").select(*station, "column", "value", F.inline(sides)).where("at is not null")
        .groupBy("at", *station, "column", "value").agg(F.sum("side").alias("side")).where("side <> 0")
    )
    changes = differing.groupBy("at", *station).agg(
        F.max(F.when(F.col("column") == "", F.col("side"))).alias("side"),
        F.concat_ws(",", *[F.max(F.when(F.col("column") == c, c)) for c in WATCHED]).alias("columns"),
    )
    return changes.select(
        F.col("at").alias("entrega"), *station,
        F.when(F.col("side") > 0, "added").when(F.col("side") < 0, "removed").otherwise("changed").alias("mudanca"),
        F.when(F.col("side").isNull(), F.col("columns")).alias("colunas"),
    )


def area_code_by_month(raw_indicators: DataFrame, municipalities: DataFrame, raw_area_codes: DataFrame) -> DataFrame:
    """The area code in force on the first day of every month that a municipality has published indicators for, beside
    its current one. An assignment holds from its start date until the day before its end date, whether or not it is
    marked as in force today. The latest start wins, then the higher code. Months other than 1 to 12 have no code."""
    dated = staging.clean_indicator_rows(raw_indicators.where("ano is not null and mes is not null"))
    # Dates have four-digit years, so a later year is after all of them.
    first_day = F.when(F.col("mes").between(1, 12), F.make_date(F.least("ano", F.lit(10_000)), "mes", F.lit(1)))
    months = (
        filter_period_range(dated, "mesdatper", marts.FIRST_PUBLISHED_PERIOD)
        .groupBy("mesdatper", F.col("codigo_ibge").alias("cod_ibge")).agg(F.max(first_day).alias("day"))
        .join(municipalities.select("cod_ibge").distinct(), "cod_ibge", "left_semi")
    )
    assigned = raw_area_codes.select(
        cast_int("co_municipio_ibge").alias("cod_ibge"), cast_int("cn").alias("cn"),
        parse_date_dmy("dt_inicio_vigencia_cn").alias("start"), parse_date_dmy("dt_fim_vigencia_cn").alias("end"),
    ).where("start is not null").distinct()
    held = months.join(assigned, "cod_ibge").where("start <= day and (end is null or day < end)")
    then = held.groupBy("mesdatper", "cod_ibge").agg(F.max(F.struct("start", "cn"))["cn"].alias("cn_na_epoca"))
    now = staging.stage_area_codes(raw_area_codes).withColumnRenamed("cn", "cn_atual")
    return months.join(then, ["mesdatper", "cod_ibge"], "left").join(now, "cod_ibge", "left").select(
        "mesdatper", "cod_ibge", "cn_na_epoca", "cn_atual"
    )
