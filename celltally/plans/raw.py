"""Access to the raw tables a warehouse is built from.

Raw tables live as Parquet under one folder, one ``<name>.parquet`` each
(a file or a folder of part files). Reading goes through ``spark.read`` so
filters and column selections of the models reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MUNICIPALITIES = "municipality_sheet"
AREA_CODES = "area_code_history"
STATIONS = "station_records"
INDICATORS = "indicator_records"
ARCHIVES = "source_archives"
DELIVERIES = "station_deliveries"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of the models, by role."""

    municipalities: DataFrame
    area_codes: DataFrame
    stations: DataFrame
    indicators: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RawTables:
        return cls(
            municipalities=read_raw(spark, folder, MUNICIPALITIES),
            area_codes=read_raw(spark, folder, AREA_CODES),
            stations=read_raw(spark, folder, STATIONS),
            indicators=read_raw(spark, folder, INDICATORS),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str]) -> RawTables:
        """Raw tables from catalog names keyed by role (``municipalities``,
        ``area_codes``, ``stations``, ``indicators``)."""
        return cls(**{role: spark.table(table) for role, table in names.items()})
