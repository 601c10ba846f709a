"""OpenDocument spreadsheets (``.ods``) inside ZIP archives.

A workbook is parsed by one task: the sheet XML is streamed with
``iterparse`` so memory stays flat, repeated rows and cells are expanded,
and only rows holding a value are emitted (a sheet's empty tail often claims
a million repeated rows). Each emitted row carries its 1-based row number in
the sheet and, per cell, its value type, display text and typed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.sources.archives import _archive_columns, text_columns_and_contents

SHEET_SCHEMA = (
    "path string, member string, row_no int, "
    "kinds array<string>, texts array<string>, values array<string>"
)


def ods_rows(archives: DataFrame, members: DataFrame) -> DataFrame:
    """Non-empty rows of the first sheet of each ``(path, member)`` workbook."""
    rows = members.select("path", "member").distinct().join(
        archives.select(*_archive_columns(archives)), "path"
    )

    def parse(batches):
        import io
        import zipfile
        import xml.etree.ElementTree as ET

        import pyarrow as pa

        office = "urn:oasis:names:tc:opendocument:xmlns:office:1.0"
        table = "urn:oasis:names:tc:opendocument:xmlns:table:1.0"
        text = "urn:oasis:names:tc:opendocument:xmlns:text:1.0"
        t_table, t_row, t_cell = f"{{{table}}}table", f"{{{table}}}table-row", f"{{{table}}}table-cell"
        t_covered = f"{{{table}}}covered-table-cell"
        rows_rep, cols_rep = f"{{{table}}}number-rows-repeated", f"{{{table}}}number-columns-repeated"
        value_type, value_attr = f"{{{office}}}value-type", f"{{{office}}}value"
        t_p, t_s, t_tab, t_break = f"{{{text}}}p", f"{{{text}}}s", f"{{{text}}}tab", f"{{{text}}}line-break"
        t_count = f"{{{text}}}c"

        def open_source(path, content):
            if content is not None:
                return pa.BufferReader(content)
            if path.startswith("file:"):
                local = path[5:]
                while local.startswith("//"):
                    local = local[1:]
                return open(local, "rb")
            if "://" in path:
                from pyarrow import fs as pafs

                filesystem, inner = pafs.FileSystem.from_uri(path)
                return filesystem.open_input_file(inner)
            return open(path, "rb")

        def paragraph_text(p):
            parts = [p.text or ""]
            for child in p:
                if child.tag == t_s:
                    parts.append(" " * int(child.get(t_count, "1")))
                elif child.tag == t_tab:
                    parts.append("\t")
                elif child.tag == t_break:
                    parts.append("\n")
                else:
                    parts.append(paragraph_text(child))
                parts.append(child.tail or "")
            return "".join(parts)

        def cell_of(cell):
            kind = cell.get(value_type)
            paragraphs = [paragraph_text(p) for p in cell.findall(t_p)]
            shown = "\n".join(paragraphs) if paragraphs else None
            if kind is None and not shown:
                return None
            value = cell.get(value_attr) if kind in ("float", "percentage", "currency") else shown
            return (kind or "string", shown, value)

        schema = pa.schema(
            [
                ("path", pa.string()),
                ("member", pa.string()),
                ("row_no", pa.int32()),
                ("kinds", pa.list_(pa.string())),
                ("texts", pa.list_(pa.string())),
                ("values", pa.list_(pa.string())),
            ]
        )

        for batch in batches:
            cols, contents = text_columns_and_contents(batch)
            for path, member, content in zip(cols["path"], cols["member"], contents):
                out = {name: [] for name in schema.names}
                with open_source(path, content) as fh, zipfile.ZipFile(fh) as outer:
                    workbook = zipfile.ZipFile(io.BytesIO(outer.read(member)))
                with workbook, workbook.open("content.xml") as xml:
                    row_no = 0
                    depth = 0
                    for event, elem in ET.iterparse(xml, events=("start", "end")):
                        if elem.tag == t_table:
                            if event == "start":
                                depth += 1
                            elif depth == 1:
                                break  # first sheet only
                            continue
                        if elem.tag != t_row or event != "end" or depth != 1:
                            continue
                        repeat = int(elem.get(rows_rep, "1"))
                        cells, pending = [], 0
                        for cell in elem:
                            if cell.tag not in (t_cell, t_covered):
                                continue
                            times = int(cell.get(cols_rep, "1"))
                            parsed = cell_of(cell)
                            if parsed is None:
                                pending += times
                                continue
                            cells.extend([None] * pending)
                            pending = 0
                            cells.extend([parsed] * times)
                        if cells:
                            for k in range(repeat):
                                out["path"].append(path)
                                out["member"].append(member)
                                out["row_no"].append(row_no + k + 1)
                                out["kinds"].append([c[0] if c else None for c in cells])
                                out["texts"].append([c[1] if c else None for c in cells])
                                out["values"].append([c[2] if c else None for c in cells])
                        row_no += repeat
                        elem.clear()
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return rows.mapInArrow(parse, SHEET_SCHEMA).dropDuplicates(["path", "member", "row_no"])


def cell(index: int) -> tuple[Column, Column, Column]:
    """(kind, text, value) of the 0-based cell ``index`` of a sheet row."""
    return tuple(F.get(F.col(name), index) for name in ("kinds", "texts", "values"))


NUMERIC_KINDS = ("float", "percentage", "currency")


def cell_as_long(index: int) -> Column:
    """A numeric cell's value as bigint; a text cell holding an integer too;
    anything else null."""
    kind, shown, value = cell(index)
    return F.when(kind.isin(*NUMERIC_KINDS), value.try_cast("decimal(38,0)").try_cast("bigint")).otherwise(
        F.trim(shown).try_cast("bigint")
    )


def cell_as_text(index: int) -> Column:
    """A text cell's text unchanged; a numeric cell's value as written."""
    kind, shown, value = cell(index)
    return F.when(kind.isin(*NUMERIC_KINDS), value).otherwise(shown)
