"""Models on the hand-built tables of ``tests.golden``."""

from __future__ import annotations

import pytest

from celltally.plans import marts, staging
from tests.compare import as_bag

from tests.golden import X


@pytest.fixture(scope="module")
def staged(golden):
    raw = golden
    return (
        staging.stage_stations(raw.stations),
        staging.stage_municipalities(raw.municipalities),
        staging.stage_area_codes(raw.area_codes),
    )


def bag(df):
    return as_bag(tuple(r) for r in df.collect())


def test_staging_row_counts(golden):
    raw = golden
    assert staging.stage_municipalities(raw.municipalities).count() == 5
    assert staging.stage_stations(raw.stations).count() == 11
    assert staging.stage_indicators(raw.indicators).count() == 5
    names = {r.municipio for r in staging.stage_municipalities(raw.municipalities).collect()}
    assert "Campinas" in names


def test_area_codes_current(staged):
    assert bag(staged[2]) == as_bag([(3304557, 21), (3509502, 19), (3518800, 11), (3550308, 11)])


def test_stations_national(staged):
    st, mu, _ = staged
    assert bag(marts.stations_national(st, mu)) == as_bag(
        [("ALFA", X, 1, 3, 1), ("BETA", 1, X, 1, X), ("GAMA", X, X, X, X)]
    )


def test_stations_by_state(staged):
    assert bag(marts.stations_by_state(*staged)) == as_bag(
        [
            ("Rio de Janeiro", 33, 21, "BETA", 1, X, X, X),
            ("Rio de Janeiro", 33, X, "BETA", X, X, 1, X),
            ("Rio de Janeiro", 33, 21, "GAMA", X, X, X, X),
            ("São Paulo", 35, 11, "ALFA", X, X, 2, 1),
            ("São Paulo", 35, 19, "ALFA", X, 1, X, X),
        ]
    )


def test_stations_by_city(staged):
    assert bag(marts.stations_by_city(*staged)) == as_bag(
        [
            ("Rio de Janeiro", 33, X, 3303302, "Niterói", "NÃO", "BETA", X, X, 1, X),
            ("Rio de Janeiro", 33, 21, 3304557, "Rio de Janeiro", "SIM", "BETA", 1, X, X, X),
            ("Rio de Janeiro", 33, 21, 3304557, "Rio de Janeiro", "SIM", "GAMA", X, X, X, X),
            ("São Paulo", 35, 19, 3509502, "Campinas", "NÃO", "ALFA", X, 1, X, X),
            ("São Paulo", 35, 11, 3518800, "Guarulhos", "NÃO", "ALFA", X, X, 1, X),
            ("São Paulo", 35, 11, 3550308, "São Paulo", "SIM", "ALFA", X, X, 2, 1),
        ]
    )


def test_indicators_by_city(golden, staged):
    raw = golden
    _, mu, ar = staged
    out = marts.indicators_by_city(staging.stage_indicators(raw.indicators), mu, ar)
    assert bag(out) == as_bag(
        [
            (202407, 2024, 7, "SMP", "ALFA", 11, 3550308, "São Paulo", 35, "São Paulo",
             98.5, X, X, 91.5, 80.0, X, X, X, 109, 15, 1),
            (202408, 2024, 8, "SMP", "BETA", X, 3303302, "Rio de Janeiro", 33, "Niterói",
             X, X, X, X, X, X, X, 7.25, X, X, 0),
            (202408, 2024, 8, "SMP", "BETA", 21, 3304557, "Rio de Janeiro", 33, "Rio de Janeiro",
             X, X, X, X, X, X, X, X, 108, 3, 0),
        ]
    )


def test_presentation_order(staged):
    rows = marts.stations_by_city(*staged).collect()
    keys = [(r.uf, r.cod_uf, r.cod_ibge, r.prestadora) for r in rows]
    assert keys == sorted(keys)
