"""Laws between the station marts on generated station tables.

Generated rows cover null and empty generations, generations outside
2G-5G, null station numbers, numbers shared across municipalities, operator
spelling variants and municipality codes listed twice in the dimension.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from celltally.plans import marts, staging
from tests.compare import as_bag

CODES = [3550308, 3518800, 3304557, 9999999, None]
OPERATORS = ["ALFA", " alfa ", "Beta", None]
GENERATIONS = ["2G", "3g", " 4G", "5G", "6G", "", None]

station_rows = st.lists(
    st.tuples(
        st.sampled_from(CODES),
        st.sampled_from(OPERATORS),
        st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
        st.sampled_from(GENERATIONS),
    ),
    min_size=1,
    max_size=25,
)

MUNICIPALITIES = [
    (3550308, "São Paulo", 35, "São Paulo"),
    (3518800, "Guarulhos", 35, "São Paulo"),
    (3518800, "GUARULHOS", 35, "São Paulo"),  # listed twice, spelled differently
    (3304557, "Rio de Janeiro", 33, "Rio de Janeiro"),
]
AREAS = [(3550308, 11, "SIM", "1/1/2010"), (3518800, 11, "SIM", "1/1/2010")]

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, rows):
    stations = spark.createDataFrame(
        rows, "codigo_ibge bigint, empresa_estacao string, numero_estacao bigint, geracao string"
    )
    muni = spark.createDataFrame(
        MUNICIPALITIES, "codigo_municipio_completo bigint, nome_municipio string, cod_uf bigint, uf string"
    )
    areas = spark.createDataFrame(
        AREAS, "co_municipio_ibge bigint, cn bigint, vigente string, dt_inicio_vigencia_cn string"
    )
    return (
        staging.stage_stations(stations),
        staging.stage_municipalities(muni),
        staging.stage_area_codes(areas),
    )


def totals(rows, key_index, value_indexes):
    out = {}
    for r in rows:
        acc = out.setdefault(r[key_index], [None] * len(value_indexes))
        for i, vi in enumerate(value_indexes):
            if r[vi] is not None:
                acc[i] = (acc[i] or 0) + r[vi]
    return out


@SETTINGS
@given(rows=station_rows)
def test_national_is_sum_of_city_and_bounds_state(spark, rows):
    st_, mu, ar = frames(spark, rows)
    national = {r[0]: list(r[1:]) for r in marts.stations_national(st_, mu).collect()}
    city = totals(marts.stations_by_city(st_, mu, ar).collect(), 6, [7, 8, 9, 10])
    state = totals(marts.stations_by_state(st_, mu, ar).collect(), 3, [4, 5, 6, 7])
    assert national == city
    for operator, values in state.items():
        for s, n in zip(values, national[operator]):
            assert (s or 0) <= (n or 0)


@SETTINGS
@given(rows=station_rows)
def test_repeated_and_reordered_rows_change_nothing(spark, rows):
    once = frames(spark, rows)
    twice = frames(spark, list(reversed(rows)) + rows)
    for build in (marts.stations_by_city, marts.stations_by_state):
        assert as_bag(build(*once).collect()) == as_bag(build(*twice).collect())
    assert as_bag(marts.stations_national(*once[:2]).collect()) == as_bag(marts.stations_national(*twice[:2]).collect())


@SETTINGS
@given(rows=station_rows)
def test_counts_match_brute_force(spark, rows):
    st_, mu, ar = frames(spark, rows)
    staged = st_.collect()
    expected = {}
    for r in staged:
        if r.geracao is None or r.codigo_ibge not in {m[0] for m in MUNICIPALITIES}:
            continue
        key = (r.prestadora, r.geracao)
        for m in {(m[0], m[1].strip()) for m in MUNICIPALITIES if m[0] == r.codigo_ibge}:
            expected.setdefault(key, {}).setdefault(m, set())
            if r.numero_estacao is not None:
                expected[key][m].add(r.numero_estacao)
    national = {r.prestadora: r for r in marts.stations_national(st_, mu).collect()}
    for (operator, generation), per_city in expected.items():
        column = {"2G": "tcn_2g", "3G": "tcn_3g", "4G": "tcn_4g", "5G": "tcn_5g"}.get(generation)
        if column:
            assert national[operator][column] == sum(len(s) for s in per_city.values())
