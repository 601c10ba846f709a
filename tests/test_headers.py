"""Header lines as rows, against the plain rule for one header and worked-out results."""

from __future__ import annotations

import pytest

from celltally import jobs
from celltally.operators import headers
from celltally.plans import raw as tables
from celltally.sources import archives as arc
from tests.test_sources import ods_bytes, row, s_cell, zip_bytes

HEADERS = [["Área", "area", "AREA!", "%", "#", "?"], ["A", "a", "", "", "A 2", "a"], ["UF", "Nome_UF"], []]


def frame(spark, rows):
    return spark.createDataFrame([(str(i), h) for i, h in enumerate(rows)], "path string, header array<string>")


def test_present_and_missing_names(spark):
    some = frame(spark, HEADERS[:2])
    assert [tuple(r) for r in headers.present_names(some, ["a_3", "b", "area", "a"]).collect()] == [(1, "a_3"), (2, "area"), (3, "a")]
    assert headers.missing_names(some, ["a", "area"]).first().missing == ["a", "area"]
    assert headers.missing_names(frame(spark, HEADERS[2:3]), ["uf", "nome_uf"]).first().missing == []
    none = frame(spark, [])
    assert headers.present_names(none, ["a"]).count() == 0
    assert headers.missing_names(none, ["b", "a"]).first().missing == ["b", "a"]


def test_a_sheet_without_a_required_column_is_refused(spark, tmp_path):
    rows_xml = row(s_cell("Banner"), repeat=6) + row(s_cell("UF"), s_cell("Nome_UF"), s_cell("Nome Município"))
    sheet = zip_bytes([(arc.MUNICIPALITY_MEMBER, ods_bytes(rows_xml))])
    rows = [("landing/municipios/DTB_2023.zip", None, len(sheet), bytearray(sheet))]
    listing = spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")
    listing.write.parquet(tables.table_path(str(tmp_path), tables.ARCHIVES))
    missing = jobs.check_required_columns(spark, str(tmp_path)).collect()
    assert [r.missing_column for r in missing] == ["codigo_municipio_completo"]
    with pytest.raises(Exception, match="lacks columns codigo_municipio_completo"):
        jobs.rename_reorder(spark, str(tmp_path)).collect()
