"""Reports over the hand-built tables, with results worked out by hand."""

from __future__ import annotations

import datetime

from celltally import jobs
from celltally.plans import reports, staging

X = None
SP, RJ = (35, "São Paulo"), (33, "Rio de Janeiro")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_coverage_counts_all_municipalities_of_a_state(spark, folder):
    assert rows(jobs.indicator_coverage(spark, folder)) == {
        (*SP, 202406, "ALFA", 3, 0, 0.0), (*SP, 202407, "ALFA", 3, 1, 1 / 3), (*RJ, 202408, "BETA", 2, 0, 0.0),
    }


def test_state_medians_use_valid_samples(spark, folder):
    assert rows(jobs.indicators_by_state(spark, folder)) == {(*SP, 202407, "ALFA", 1, 98.5, X, X, 91.5, 80.0, X, X, X)}


def test_operators_of_every_municipality(spark, folder):
    assert rows(jobs.operators_by_city(spark, folder)) == {
        (*SP, 3550308, "São Paulo", 0, 0, 1, 1, 1), (*SP, 3518800, "Guarulhos", 0, 0, 1, 0, 1),
        (*SP, 3509502, "Campinas", 0, 1, 0, 0, 1), (*RJ, 3304557, "Rio de Janeiro", 1, 0, 0, 0, 1),
        (*RJ, 3303302, "Niterói", 0, 0, 1, 0, 1),
    }


def test_network_beside_quality(spark, folder):
    none = (X,) * 9
    assert rows(jobs.network_and_quality(spark, folder)) == {
        (3550308, "ALFA", X, X, 2, 1, 202407, 98.5, X, X, 91.5, 80.0, X, X, X), (3518800, "ALFA", X, X, 1, X, *none),
        (3509502, "ALFA", X, 1, X, X, *none), (3304557, "BETA", 1, X, X, X, *none), (3304557, "GAMA", X, X, X, X, *none),
        (3303302, "BETA", X, X, 1, X, *none),
    }


def test_every_record_has_one_reason(spark, folder):
    found = {(r.source, r.reason): r.records for r in jobs.audit_dropped_records(spark, folder).collect()}
    assert len(found) == 10 and {k: n for k, n in found.items() if n} == {
        ("station_records", "no_generation"): 1, ("station_records", "unknown_municipality"): 1,
        ("station_records", "published"): 9, ("indicator_records", "out_of_scope"): 2,
        ("indicator_records", "before_start"): 1, ("indicator_records", "unknown_municipality"): 1,
        ("indicator_records", "published"): 6,
    }
    assert {r.numero_estacao for r in spark.table("quarantine_station_records").collect()} == {5, 8}


def test_station_counts_in_its_first_month(spark):
    def day(y, m, d):
        return datetime.datetime(y, m, d, tzinfo=datetime.timezone.utc)

    raw = spark.createDataFrame(
        [(1, " alfa", 1, "4g", day(2020, 2, 1)), (2, "ALFA", 1, "4G", day(2020, 1, 31)), (1, "ALFA", 2, "4G", day(2020, 3, 1)),
         (1, "ALFA", 3, "4G", X), (1, X, 4, "", day(2020, 3, 1))],
        "codigo_ibge bigint, empresa_estacao string, numero_estacao bigint, geracao string, data_licenciamento timestamp",
    )
    assert rows(reports.station_licensing_by_month(staging.stage_stations(raw))) == {
        (202001, "ALFA", "4G", 1, 1), (202003, "ALFA", "4G", 1, 2), (202003, X, "", 1, 1),
    }
