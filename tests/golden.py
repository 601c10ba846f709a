"""Small hand-built raw tables whose model results were worked out by hand.

The rows exercise each rule: padding and case variants of one operator, a
station with two generations or in two municipalities, a generation outside
2G-5G, unknown municipalities, dates without padding or impossible, ties on
the start date, indicator duplicates resolved per measure, and rows outside
the mobile service or the published period. Names and codes are made up for
the tests.
"""

from __future__ import annotations

from celltally.plans.raw import RawTables

X = None  # a null field


def golden_raw(spark) -> RawTables:
    """The hand-built raw tables."""
    municipalities = spark.createDataFrame(
        [
            (3550308, "São Paulo", 35, "São Paulo"),
            (3518800, "Guarulhos", 35, "São Paulo"),
            (3509502, " Campinas ", 35, "São Paulo"),
            (3304557, "Rio de Janeiro", 33, "Rio de Janeiro"),
            (3303302, "Niterói", 33, "Rio de Janeiro"),
        ],
        "codigo_municipio_completo bigint, nome_municipio string, cod_uf bigint, uf string",
    )
    areas = spark.createDataFrame(
        [
            (3550308, 11, "Sim", "01/01/2010"),
            (3550308, 12, "Não", "01/01/2020"),  # newer but not in force
            (3518800, 11, " sim ", "1/2/2015"),  # unpadded date wins
            (3518800, 13, "SIM", "31/12/2014"),
            (3509502, 18, "SIM", "01/01/2010"),
            (3509502, 19, "SIM", "01/01/2010"),  # tie: higher code wins
            (3304557, 21, "SIM", "01/01/2000"),
            (3304557, 22, "SIM", "31/02/2020"),  # impossible date ranks last
            (3303302, 21, "NÃO", "01/01/2000"),  # left with no area code
        ],
        "co_municipio_ibge bigint, cn bigint, vigente string, dt_inicio_vigencia_cn string",
    )
    stations = spark.createDataFrame(
        [
            (3550308, " alfa ", 1, "4g"),
            (3550308, "ALFA", 1, "4G"),
            (3550308, "ALFA", 1, "5G"),
            (3550308, "ALFA", 2, "4G"),
            (3518800, "ALFA", 2, "4G"),
            (3509502, "ALFA", 3, "3G"),
            (3304557, "BETA", 4, "2G"),
            (3304557, "BETA", 5, X),
            (3303302, "BETA", 6, "4G"),
            (3304557, "GAMA", 7, "6G"),
            (9999999, "ALFA", 8, "4G"),
        ],
        "codigo_ibge bigint, empresa_estacao string, numero_estacao bigint, geracao string",
    )
    mobile, iqs = "Telefonia Móvel", "Indicador IQS"
    indicators = spark.createDataFrame(
        [
            (2024, 7, 3550308, "alfa", "XX", "m", mobile, iqs, "IND1", "98,5", "5", "1"),
            (2024, 7, 3550308, "ALFA", "XX", "m", mobile, iqs, "ind4", "90,0", "200", "12"),
            (2024, 7, 3550308, "ALFA", "XX", "m", mobile, iqs, "IND4", "91,5", "100", "15"),
            (2024, 7, 3550308, "ALFA", "XX", "m", mobile, iqs, "IND5", "80", "109", "20"),
            (2024, 8, 3304557, "BETA", "XX", "m", mobile, iqs, "IND6", "1.234,5", "108", "3"),
            (2024, 8, 3303302, "BETA", "XX", "m", mobile, iqs, "IND8", "7,25", X, X),
            (2024, 6, 3550308, "ALFA", "XX", "m", mobile, iqs, "IND1", "97", X, X),
            (2024, 9, 9999999, "ALFA", "XX", "m", mobile, iqs, "IND2", "50", X, X),
            (2024, 8, 3550308, "ALFA", "XX", "m", " " + mobile, iqs, "IND1", "1", X, X),
            (2024, 8, 3550308, "ALFA", "XX", "m", mobile, "Outro", "IND1", "2", X, X),
        ],
        "ano bigint, mes bigint, codigo_ibge bigint, prestadora string, uf string, municipio string, "
        "servico string, tipo string, indicador string, resultado string, numero_de_medidas string, "
        "numero_de_coletores string",
    )
    return RawTables(municipalities, areas, stations, indicators)
