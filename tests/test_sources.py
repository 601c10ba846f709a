"""Archives, delimited members, spreadsheets and sinks on made-up files.

Every archive here is built in memory by the test; names and values are
invented.
"""

from __future__ import annotations

import io
import os
import zipfile
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from celltally.sources import archives as arc
from celltally.sources.sinks import materialize, parquet_sink, table_replace, write_if_absent


def zip_bytes(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def archive_frame(spark, rows):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")


CSV = "﻿Código IBGE;Empresa Estação;Número Estação;Geração;Endereço\r\n".encode() + (
    '3550308;" ALFA ";007;4G;"Rua A; 10"\r\n'
    "3550308;#N/A;7;NÃO IDENTIFICADA;,\r\n"
    '3304557;BETA;12;;"Av ""B"""\r\n'
).encode()


def test_member_choice_first_matching_in_archive_order(spark):
    archives = archive_frame(
        spark,
        [
            ("landing/estacoes/a.zip", zip_bytes([("readme.txt", b"x"), ("B.CSV", b"h\n"), ("a.csv", b"h\n")])),
            ("landing/estacoes/a.zip", zip_bytes([("readme.txt", b"x"), ("B.CSV", b"h\n"), ("a.csv", b"h\n")])),
        ],
    )
    assert [tuple(r) for r in arc.zip_member_select(archives).collect()] == [("landing/estacoes/a.zip", "B.CSV")]


def test_member_choice_fails_without_match(spark):
    archives = archive_frame(spark, [("landing/indicadores/x.zip", zip_bytes([("readme.txt", b"x")]))])
    with pytest.raises(Exception):
        arc.zip_member_select(archives).collect()


def test_extract_is_confined_and_checksummed(spark, tmp_path):
    payload = b"a;b\r\n1;2\r\n"
    archives = archive_frame(spark, [("landing/estacoes/z.zip", zip_bytes([("../../evil.csv", payload)]))])
    selected = spark.createDataFrame([("landing/estacoes/z.zip", "../../evil.csv")], "path string, member string")
    dest = str(tmp_path / "dest")
    row = arc.zip_member_extract(archives, selected, dest).collect()[0]
    assert os.path.dirname(row.file_path) == dest
    assert row.bytes == len(payload) and row.crc32 == zlib.crc32(payload)
    assert open(row.file_path, "rb").read() == payload
    assert list(row.header) == ["a", "b"]


def test_extract_keeps_existing_unless_refresh(spark, tmp_path):
    dest = str(tmp_path / "dest")
    selected = spark.createDataFrame([("landing/estacoes/z.zip", "m.csv")], "path string, member string")
    first = archive_frame(spark, [("landing/estacoes/z.zip", zip_bytes([("m.csv", b"old\n")]))])
    second = archive_frame(spark, [("landing/estacoes/z.zip", zip_bytes([("m.csv", b"newer\n")]))])
    path = arc.zip_member_extract(first, selected, dest).collect()[0].file_path
    arc.zip_member_extract(second, selected, dest).collect()
    assert open(path, "rb").read() == b"old\n"
    arc.zip_member_extract(second, selected, dest, refresh=True).collect()
    assert open(path, "rb").read() == b"newer\n"


def ods_bytes(rows_xml: str) -> bytes:
    content = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<office:document-content xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
        'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
        'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0">'
        f'<office:body><office:spreadsheet><table:table table:name="S">{rows_xml}</table:table>'
        '<table:table table:name="Other"><table:table-row><table:table-cell office:value-type="string">'
        "<text:p>ignored</text:p></table:table-cell></table:table-row></table:table>"
        "</office:spreadsheet></office:body></office:document-content>"
    )
    return zip_bytes([("mimetype", b"application/vnd.oasis.opendocument.spreadsheet"), ("content.xml", content.encode())])


def s_cell(text):
    return f'<table:table-cell office:value-type="string"><text:p>{text}</text:p></table:table-cell>'


def n_cell(value, repeat=1):
    rep = f' table:number-columns-repeated="{repeat}"' if repeat > 1 else ""
    return f'<table:table-cell office:value-type="float" office:value="{value}"{rep}><text:p>{value}</text:p></table:table-cell>'


def row(*cells, repeat=1):
    rep = f' table:number-rows-repeated="{repeat}"' if repeat > 1 else ""
    return f"<table:table-row{rep}>{''.join(cells)}</table:table-row>"


EMPTY = '<table:table-cell table:number-columns-repeated="5"/>'
SHEET = (
    row(s_cell("Banner")) + row(EMPTY, repeat=4) + row(s_cell("Notes"))
    + row(s_cell("UF"), s_cell("Nome_UF"), s_cell("Código Município Completo"), s_cell("Nome_Município"))
    + row(n_cell(35, repeat=1), s_cell("Estado A"), n_cell(3550308), s_cell("<text:tab/>Cidade<text:s text:c=\"2\"/>X"))
    + row(n_cell(35), s_cell("Estado A"), n_cell(3518800), '<table:table-cell/>')
    + row('<table:table-cell table:number-columns-repeated="3"/>', s_cell("Fonte: nota"))
    + row(EMPTY, repeat=1048000)
)


def test_write_if_absent_and_half_written_outputs(spark, tmp_path):
    path = str(tmp_path / "out")
    small = spark.range(3)
    big = spark.range(10)
    assert write_if_absent(small, path) is True
    assert write_if_absent(big, path) is False
    assert spark.read.parquet(path).count() == 3
    assert write_if_absent(big, path, refresh=True) is True
    assert spark.read.parquet(path).count() == 10
    os.remove(os.path.join(path, "_SUCCESS"))
    assert write_if_absent(small, path) is True
    assert spark.read.parquet(path).count() == 3


def test_parquet_sink_zstd_and_row_groups(spark, tmp_path):
    path = str(tmp_path / "p")
    parquet_sink(spark.range(250_000).coalesce(1).withColumn("s", F.lit("x")), path)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    meta = pq.ParquetFile(os.path.join(path, files[0])).metadata
    assert all(meta.row_group(i).num_rows <= 100_000 for i in range(meta.num_row_groups))
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_a_failed_replacement_keeps_the_old_rows(spark, tmp_path):
    place = str(tmp_path / "t")
    table_replace(spark.range(3), "kept", place, database="raw")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stop"):
        table_replace(broken, "kept", place, database="raw")
    assert spark.table("raw.kept").count() == 3
    # A frame that reads the table may replace it, also with other columns.
    table_replace(spark.table("raw.kept").where("id > 0"), "kept", place, database="raw")
    assert sorted(r.id for r in spark.table("raw.kept").collect()) == [1, 2]
    assert table_replace(spark.table("raw.kept").selectExpr("id", "'x' AS more"), "kept", place, database="raw").columns == ["id", "more"]


def test_a_name_can_change_between_table_and_view(spark, tmp_path):
    for kind, rows in (("view", 1), ("table", 2), ("table", 3), ("view", 4), ("view", 5)):
        materialize(spark.range(rows), "changing", kind, str(tmp_path / "c"))
        assert spark.newSession().table("changing").count() == rows


def test_an_output_without_rows_is_written_again(spark, tmp_path):
    path = str(tmp_path / "out")
    assert write_if_absent(spark.range(0), path) is True
    assert write_if_absent(spark.range(2), path) is True
    assert write_if_absent(spark.range(9), path) is False
    assert spark.read.parquet(path).count() == 2


def test_sinks_count_the_rows_they_write(spark, tmp_path):
    assert [parquet_sink(spark.range(n), str(tmp_path / str(n))) for n in (0, 7)] == [0, 7]


def test_contents_of_archives_come_one_at_a_time():
    import pyarrow as pa

    from celltally.sources.archives import text_columns_and_contents

    batch = pa.RecordBatch.from_pydict({"path": ["a", "b"], "content": [b"12345", None]})
    columns, contents = text_columns_and_contents(batch)
    assert columns == {"path": ["a", "b"]} and not isinstance(contents, list)
    assert next(contents).to_pybytes() == b"12345" and next(contents) is None
