"""Runnable jobs over archives and tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from celltally import jobs
from celltally.plans import raw as tables
from celltally.sources import archives as arc
from tests.test_sources import SHEET, ods_bytes, zip_bytes

INDICATORS = (
    "﻿Ano;Mês;Código IBGE;Prestadora;Serviço;Tipo;Indicador;Resultado\r\n"
    "2024;7;3550308;ALFA;Telefonia Móvel;Indicador IQS;IND1;98,5\r\n"
    "2024;8;3550308;NÃO IDENTIFICADA;Telefonia Móvel;Indicador IQS;IND1;97\r\n"
)
STATIONS = "﻿Código IBGE;Empresa Estação;Número Estação;Geração\r\n3550308;ALFA;007;4G\r\n3518800;BETA;8;5G\r\n3518800;,;9;#N/A\r\n"
AREAS = (
    "﻿CO_MUNICIPIO_IBGE;CN;Outra;VIGENTE;Vigente?;DT_INICIO_VIGENCIA_CN\r\n"
    "3550308;11;x;SIM;S;01/01/2010\r\n3518800;;x;SIM;S;\r\n"
)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    files = [
        ("landing/indicadores/i.zip", [("leia.txt", b"x"), ("i.csv", INDICATORS.encode())]),
        ("landing/estacoes/e.zip", [("E.CSV", STATIONS.encode()), ("resumo.csv", b"a\r\n")]),
        ("landing/areas/a.zip", [("outro.csv", b"a;b\r\n"), ("PGCN/Codigos_Nacionais_PGCN.csv", AREAS.encode())]),
        ("landing/municipios/DTB_2023.zip", [(arc.MUNICIPALITY_MEMBER, ods_bytes(SHEET))]),
    ]
    rows = [(path, datetime.datetime(2026, 1, 1), len(z), bytearray(z)) for path, z in ((p, zip_bytes(m)) for p, m in files)]
    listing = spark.createDataFrame([*rows, rows[0]], "path string, modified_at timestamp, length bigint, content binary")
    listing.write.parquet(tables.table_path(folder, tables.ARCHIVES))
    return folder


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_header_names_are_cleaned(spark, landed):
    found = [tuple(r)[1:] for r in jobs.normalize_names(spark, landed).collect() if r.member.endswith("PGCN.csv")]
    names = ["co_municipio_ibge", "cn", "outra", "vigente", "vigente", "dt_inicio_vigencia_cn"]
    raw = AREAS.splitlines()[0].lstrip("﻿").split(";")
    assert sorted(found) == sorted(("PGCN/Codigos_Nacionais_PGCN.csv", i + 1, r, n) for i, (r, n) in enumerate(zip(raw, names)))


def test_area_columns_that_exist_are_kept_in_order(spark, landed):
    assert collected(jobs.select_existing(spark, landed)) == [(1, "co_municipio_ibge"), (2, "cn"), (3, "dt_inicio_vigencia_cn"), (4, "vigente")]
    assert collected(jobs.check_not_empty(spark, landed)) == [(2, 4, True)]


def test_sheet_columns_are_renamed_at_once(spark, landed):
    assert collected(jobs.rename_reorder(spark, landed)) == [
        (1, "codigo_municipio_completo", "codigo_municipio_completo"), (2, "nome_municipio", "nome_municipio"), (3, "cod_uf", "uf"), (4, "uf", "nome_uf"),
    ]
    assert collected(jobs.check_required_columns(spark, landed)) == []


def test_area_codes_are_loaded(spark, landed):
    table = jobs.ingest_area_codes(spark, landed)
    assert table.columns == ["co_municipio_ibge", "cn", "dt_inicio_vigencia_cn", "vigente"]
    assert collected(table) == [(3518800, None, None, "SIM"), (3550308, 11, "01/01/2010", "SIM")]


def test_all_sources_are_loaded_and_built(spark, landed):
    assert collected(jobs.collect_sources(spark, landed)) == [("areas_locais", 2), ("estacoes_smp", 3), ("ibge_municipios", 3), ("indicadores_rqual", 2)]
    assert [(r.numero_estacao, r.empresa_estacao, r.geracao) for r in spark.table("raw.estacoes_smp").orderBy("numero_estacao").collect()] == [
        (7, "ALFA", "4G"), (8, "BETA", "5G"), (9, None, None),
    ]
    built = {(r.model, r.column_name, r.check_name): r.status for r in jobs.collect_and_build(spark, landed).collect()}
    assert len(built) == 23
    # One sheet row has no code, one station no operator, one indicator no operator and one municipality no area code.
    failed = {k for k, v in built.items() if v == "fail"}
    assert {("stage_municipalities", "cod_ibge", "not_null"), ("stage_stations", "prestadora", "not_null"),
            ("stage_indicators", "prestadora", "not_null"), ("stage_area_codes", "cn", "not_null")} <= failed
    assert all(v == "skipped" for (m, _, _), v in built.items() if not m.startswith("stage_"))


def test_staged_station_columns(spark, folder):
    found = [tuple(r) for r in jobs.project_exclude(spark, folder).orderBy("position").collect()]
    assert found == [(1, "codigo_ibge", "codigo_ibge"), (2, "prestadora", "empresa_estacao"), (3, "numero_estacao", "numero_estacao"), (4, "geracao", "geracao")]


def test_station_marts_are_published(spark, folder):
    assert collected(jobs.publish_station_marts(spark, folder)) == [("stations_by_city", 6), ("stations_by_state", 5), ("stations_national", 3)]


def test_area_code_table_is_replaced(spark, folder):
    for _ in range(2):
        assert jobs.table_replace_area_codes(spark, folder).count() == 9
    assert spark.table("raw.areas_locais").count() == 9


def test_city_mart_positions(spark, folder):
    found = [(r.pos, r.cidade, r.cod_area, r.prestadora, r.tcn_2g, r.tcn_3g, r.tcn_4g, r.tcn_5g) for r in jobs.sort_by(spark, folder).orderBy("pos").collect()]
    assert found == [
        (1, "Niterói", None, "BETA", None, None, 1, None),
        (2, "Rio de Janeiro", 21, "BETA", 1, None, None, None),
        (3, "Rio de Janeiro", 21, "GAMA", None, None, None, None),
        (4, "Campinas", 19, "ALFA", None, 1, None, None),
        (5, "Guarulhos", 11, "ALFA", None, None, 1, None),
        (6, "São Paulo", 11, "ALFA", None, None, 2, 1),
    ]
