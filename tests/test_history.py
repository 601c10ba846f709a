"""Changes over time and recovered codes, on rows made up for the tests with results worked out by hand."""

from __future__ import annotations

from celltally.plans import history, recovery, staging

X = None
DELIVERY = "entrega bigint, numero_estacao bigint, empresa_estacao string, geracao string, codigo_ibge bigint, faixa_mhz string, latitude double, longitude double"


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_station_changes(spark):
    same = ("700", 1.0, 2.0)
    data = [
        (1, 1, "alfa", "4g", 5, *same), (3, 1, " ALFA ", "4G ", 5, *same), (3, 1, "Alfa", "4G", 5, *same),
        (1, 2, "alfa", "4G", 5, *same), (7, 2, "alfa", "4G", 5, *same),  # leaves and returns
        (1, 3, "alfa", "5G", 5, "700", 0.0, X), (3, 3, "beta", "5G", 5, "700", -0.0, 2.0), (7, 3, "beta", "5G", 5, "700", 0.0, 2.0),
        (7, 3, "beta", "5G", X, "700", 0.0, 2.0),  # null is one more value
        (7, 1, "alfa", "4G", 5, *same), (3, X, "alfa", "4G", 5, *same), (3, 9, "alfa", X, 5, *same),
    ]
    deliveries = spark.createDataFrame(data + data[:3], DELIVERY)
    assert rows(history.station_changes(deliveries)) == {
        (3, 2, "4G", "removed", X), (7, 2, "4G", "added", X), (3, 3, "5G", "changed", "prestadora,longitude"),
        (7, 3, "5G", "changed", "codigo_ibge"),
    }
    assert rows(history.station_changes(deliveries.where("entrega = 1"))) == set()


def test_a_delivery_without_usable_stations_still_counts(spark):
    data = [(1, 1, "a", "4G", 5, "7", 1.0, 2.0), (2, X, "a", "4G", 5, "7", 1.0, 2.0), (3, 1, "a", "4G", 5, "7", 1.0, 2.0)]
    assert rows(history.station_changes(spark.createDataFrame(data, DELIVERY))) == {(2, 1, "4G", "removed", X), (3, 1, "4G", "added", X)}


def test_area_codes_as_they_were(spark):
    sheet = spark.createDataFrame([(c, "m", 35, "SP") for c in (1, 1, 2, 3)],
                                  "codigo_municipio_completo bigint, nome_municipio string, cod_uf bigint, uf string")
    codes = spark.createDataFrame([
        (1, 11, "01/01/2010", "01/09/2024", "NÃO"), (1, 12, "01/09/2024", X, "SIM"), (1, 19, "x", X, "SIM"),
        (2, 21, "02/08/2024", "x", "SIM"), (2, X, "02/08/2024", X, "SIM"), (3, 31, "01/01/2010", "01/08/2024", "NÃO"),
    ], "co_municipio_ibge bigint, cn bigint, dt_inicio_vigencia_cn string, dt_fim_vigencia_cn string, vigente string")
    months = [(2024, 8, 1), (2024, 9, 1), (2024, 13, 1), (2024, 8, 2), (2024, 9, 2), (2024, 8, 3), (2024, 6, 1), (2024, 8, 4), (X, 8, 1)]
    indicators = spark.createDataFrame(
        [(a, m, c, "ALFA", "SP", "m", staging.MOBILE_SERVICE, staging.QUALITY_TYPE, "IND1", "1", "1", "1") for a, m, c in months * 2],
        "ano bigint, mes bigint, codigo_ibge bigint, prestadora string, uf string, municipio string, servico string, tipo string, "
        "indicador string, resultado string, numero_de_medidas string, numero_de_coletores string",
    )
    assert rows(history.area_code_by_month(indicators, staging.stage_municipalities(sheet), codes)) == {
        (202408, 1, 11, 12), (202409, 1, 12, 12), (202413, 1, X, 12), (202408, 2, X, 21), (202409, 2, 21, 21), (202408, 3, X, X),
    }


def test_recovered_codes(spark):
    sheet = spark.createDataFrame([(3501, "São João"), (3501, "São João"), (3502, "Boa Vista"), (3503, "BOA VISTA"), (1401, "Boa Vista"), (X, "Lins")],
                                  "codigo_municipio_completo bigint, nome_municipio string")
    areas = spark.createDataFrame([(3599, "SP"), (3501, "SP"), (1401, "RR"), (1402, X)], "co_municipio_ibge bigint, uf_cn string")
    data = [(X, "sp", "\tSAO JOÃO "), (X, "sp", "\tSAO JOÃO "), (99, "SP", "Boa Vista"), (99, "RR", "Boa vista"), (3501, "RR", "Boa vista"),
            (X, "RR", "São João"), (X, X, X), (98, " ", "Lins")]
    records = spark.createDataFrame([(i, *r) for i, r in enumerate(data)], "id int, codigo_ibge bigint, uf string, municipio string")
    codes = recovery.recovered_codes(recovery.lost_records(records, sheet), sheet, areas)
    assert rows(codes) == {
        (X, "sp", "\tSAO JOÃO ", 2, 3501), (99, "SP", "Boa Vista", 1, X), (99, "RR", "Boa vista", 1, 1401),
        (X, "RR", "São João", 1, X), (X, X, X, 1, X), (98, " ", "Lins", 1, X),
    }
    filled = {r.id: tuple(r) for r in recovery.with_recovered_codes(records, codes).collect()}
    right = {0: 3501, 1: 3501, 3: 1401}
    assert filled == {i: (i, right.get(i, r[0]), *r[1:]) for i, r in enumerate(data)}


def test_changes_are_found_by_any_number_of_tasks(spark, monkeypatch):
    from celltally.plans import history

    monkeypatch.setattr(history, "ROWS_TOGETHER", 3)
    rows = [(m, n, "4G", "X", 1, "700" if (m, n) != (2, 5) else "850", 1.0, 2.0) for m in (1, 2) for n in range(20) if (m, n) != (2, 7)]
    names = "entrega bigint, numero_estacao bigint, geracao string, empresa_estacao string, codigo_ibge bigint, faixa_mhz string"
    deliveries = spark.createDataFrame(rows, names + ", latitude double, longitude double")
    found = {tuple(r) for r in history.station_changes(deliveries).collect()}
    assert found == {(2, 5, "4G", "changed", "faixa_mhz"), (2, 7, "4G", "removed", None)}
