"""ZIP archives in a landing area: listing, member choice and unpacking.

An archive DataFrame has the shape ``spark.read.format("binaryFile")``
gives: a ``path`` column and, optionally, ``content``. When ``content`` is
present the bytes travel with the row; when it is absent (select only
``path`` from a binaryFile listing and Spark never reads the bytes) each task
opens the archive itself from shared storage and streams from it, which is
what scales to archives of many gigabytes.

ZIP files do not split, so work on one archive is one task; many archives
run in parallel. Unpacked members are plain files that Spark's readers then
split across tasks. Contents leave Arrow's
memory one at a time, so a task needs little more than its archives.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.operators.relational import broadcast_if_bounded

LISTING_SCHEMA = "path string, position int, member string, bytes bigint"
MANIFEST_SCHEMA = (
    "path string, member string, file_path string, bytes bigint, crc32 bigint, header array<string>"
)


@dataclass(frozen=True)
class SourceKind:
    """One kind of source archive: the landing folder it arrives in, the
    member to read from each archive (by case-insensitive suffix), and the raw
    table it loads."""

    name: str
    folder: str
    suffix: str
    table: str


INDICATORS = SourceKind("indicators", "landing/indicadores/", ".csv", "indicadores_rqual")
STATIONS = SourceKind("stations", "landing/estacoes/", ".csv", "estacoes_smp")
AREA_CODES = SourceKind("area_codes", "landing/areas/", "CODIGOS_NACIONAIS_PGCN.CSV", "areas_locais")
MUNICIPALITIES = SourceKind(
    "municipalities", "landing/municipios/", "RELATORIO_DTB_BRASIL_MUNICIPIO.ods", "ibge_municipios"
)
# The municipality sheet is read from one fixed member path.
MUNICIPALITY_MEMBER = "DTB_2023/RELATORIO_DTB_BRASIL_MUNICIPIO.ods"

KINDS: tuple[SourceKind, ...] = (INDICATORS, STATIONS, AREA_CODES, MUNICIPALITIES)


def in_folder(path: Column | str, folder: str) -> Column:
    """True when the path lies under a folder of that relative name."""
    c = F.col(path) if isinstance(path, str) else path
    return c.startswith(folder) | c.contains("/" + folder)


def of_kind(archives: DataFrame, kind: SourceKind) -> DataFrame:
    return archives.filter(in_folder("path", kind.folder))


def _archive_columns(archives: DataFrame) -> list[str]:
    return ["path", "content"] if "content" in archives.columns else ["path"]


def text_columns_and_contents(batch: pa.RecordBatch) -> tuple[dict[str, list], Iterator[pa.Buffer | None]]:
    """The columns of a batch of archives but ``content``, and that one archive after another, so that only one is copied at a time."""
    names = batch.schema.names
    cols = batch.select([n for n in names if n != "content"]).to_pydict()
    if "content" not in names:
        return cols, iter([None] * batch.num_rows)
    return cols, (value.as_buffer() for value in batch.column(names.index("content")))


def list_members(archives: DataFrame) -> DataFrame:
    """One row per file member of every archive, with its 1-based position in
    the archive's directory order; directory entries are not members. A path
    listed twice yields its members once."""

    def listing(batches):
        import zipfile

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

        schema = pa.schema(
            [("path", pa.string()), ("position", pa.int32()), ("member", pa.string()), ("bytes", pa.int64())]
        )
        for batch in batches:
            cols, contents = text_columns_and_contents(batch)
            out = {"path": [], "position": [], "member": [], "bytes": []}
            for path, content in zip(cols["path"], contents):
                with open_source(path, content) as fh, zipfile.ZipFile(fh) as zf:
                    position = 0
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        position += 1
                        out["path"].append(path)
                        out["position"].append(position)
                        out["member"].append(info.filename)
                        out["bytes"].append(info.file_size)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return archives.select(*_archive_columns(archives)).mapInArrow(listing, LISTING_SCHEMA).distinct()


def select_member(archives: DataFrame, listing: DataFrame, suffix_by_path: Column) -> DataFrame:
    """Per archive, the first member (in archive order) whose name ends with
    the archive's suffix, case ignored. An archive with no such member fails
    the job."""
    matches = F.lower(F.col("member")).endswith(F.lower(suffix_by_path))
    paths = archives.select("path").distinct()
    first = (
        listing.filter(matches)
        .groupBy("path")
        .agg(F.min_by("member", "position").alias("member"))
    )
    joined = paths.join(first, "path", "left")
    return joined.select(
        "path",
        F.when(F.col("member").isNotNull(), F.col("member"))
        .otherwise(F.raise_error(F.concat(F.lit("no member with the wanted suffix in "), F.col("path"))))
        .cast("string")
        .alias("member"),
    )


def suffix_for_kinds(kinds: tuple[SourceKind, ...] = KINDS) -> Column:
    """The member suffix of each path's kind, by landing folder."""
    expr = None
    for kind in kinds:
        cond = in_folder("path", kind.folder)
        expr = F.when(cond, F.lit(kind.suffix)) if expr is None else expr.when(cond, F.lit(kind.suffix))
    return expr


def zip_member_select(archives: DataFrame, kinds: tuple[SourceKind, ...] = KINDS) -> DataFrame:
    """The member to read from every archive of a known kind."""
    known = None
    for kind in kinds:
        cond = in_folder("path", kind.folder)
        known = cond if known is None else known | cond
    archives = archives.filter(known)
    return select_member(archives, list_members(archives), suffix_for_kinds(kinds))


def zip_member_extract(
    archives: DataFrame, selected: DataFrame, dest: str, refresh: bool = False, header_delimiter: str = ";"
) -> DataFrame:
    """Unpack each selected ``(path, member)`` into ``dest`` and return a
    manifest: where each member was written, its size and CRC-32, and its
    first line split as a delimited header.

    The file name is a hash of path and member plus the member's sanitised
    base name, so no member name can escape ``dest``. Writes go to a
    temporary name and are renamed into place, so a retried or speculative
    task, or a copy of the same archive, leaves one complete file. An
    existing non-empty file is kept unless ``refresh`` is set.
    """
    source = archives.select(*_archive_columns(archives))
    # Copies of one archive extract to the same file; the atomic rename keeps
    # that safe, and the manifest is deduplicated (a few small rows) instead
    # of shuffling archive bytes to drop the copies first.
    # The choice of members is small and goes to where the archives are read.
    rows = source.join(broadcast_if_bounded(selected.select("path", "member").distinct()), "path").select("path", "member", *source.columns[1:])
    dest = dest.rstrip("/")

    def extract(batches):
        import csv
        import hashlib
        import os
        import posixpath
        import re
        import uuid
        import zipfile
        import zlib

        def split(path):
            if path.startswith("file:"):
                local = path[5:]
                while local.startswith("//"):
                    local = local[1:]
                return None, local
            if "://" in path:
                from pyarrow import fs as pafs

                return pafs.FileSystem.from_uri(path)
            return None, path

        def open_in(path):
            filesystem, inner = split(path)
            return open(inner, "rb") if filesystem is None else filesystem.open_input_file(inner)

        def open_out(path):
            filesystem, inner = split(path)
            if filesystem is None:
                os.makedirs(os.path.dirname(inner), exist_ok=True)
                return open(inner, "wb")
            filesystem.create_dir(posixpath.dirname(inner), recursive=True)
            return filesystem.open_output_stream(inner)

        def size_of(path):
            filesystem, inner = split(path)
            if filesystem is None:
                return os.path.getsize(inner) if os.path.isfile(inner) else None
            from pyarrow import fs as pafs

            info = filesystem.get_file_info(inner)
            return info.size if info.type == pafs.FileType.File else None

        def move(src, dst):
            filesystem, inner_src = split(src)
            _, inner_dst = split(dst)
            if filesystem is None:
                os.replace(inner_src, inner_dst)
            else:
                filesystem.move(inner_src, inner_dst)

        def target_for(path, member):
            digest = hashlib.sha1(f"{path}\n{member}".encode()).hexdigest()[:20]
            base = re.sub(r"[^A-Za-z0-9._-]+", "_", member.replace("\\", "/").rsplit("/", 1)[-1])
            return f"{dest}/{digest}-{base[-120:] or 'member'}"

        def header_of(first_line):
            text = first_line.decode("utf-8-sig", errors="replace").rstrip("\r\n")
            return next(csv.reader([text], delimiter=header_delimiter, quotechar='"'), [])

        schema = pa.schema(
            [
                ("path", pa.string()),
                ("member", pa.string()),
                ("file_path", pa.string()),
                ("bytes", pa.int64()),
                ("crc32", pa.int64()),
                ("header", pa.list_(pa.string())),
            ]
        )
        chunk = 1 << 20
        for batch in batches:
            cols, contents = text_columns_and_contents(batch)
            out = {name: [] for name in schema.names}
            for path, member, content in zip(cols["path"], cols["member"], contents):
                target = target_for(path, member)
                crc, total, first = 0, 0, b""
                existing = size_of(target)
                if existing and not refresh:
                    with open_in(target) as fh:
                        while block := fh.read(chunk):
                            if total == 0:
                                first = block.split(b"\n", 1)[0]
                            crc = zlib.crc32(block, crc)
                            total += len(block)
                else:
                    source = pa.BufferReader(content) if content is not None else open_in(path)
                    temp = f"{target}.{uuid.uuid4().hex}.part"
                    with source, zipfile.ZipFile(source) as zf, zf.open(member) as src, open_out(temp) as dst:
                        while block := src.read(chunk):
                            if total == 0:
                                first = block.split(b"\n", 1)[0]
                            crc = zlib.crc32(block, crc)
                            total += len(block)
                            dst.write(block)
                    move(temp, target)
                out["path"].append(path)
                out["member"].append(member)
                out["file_path"].append(target)
                out["bytes"].append(total)
                out["crc32"].append(crc & 0xFFFFFFFF)
                out["header"].append(header_of(first))
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return rows.mapInArrow(extract, MANIFEST_SCHEMA).dropDuplicates(["path", "member"])


def members_by_kind(archives: DataFrame, kind: SourceKind) -> DataFrame:
    """``(path, member)`` to read for every archive of one kind."""
    archives = of_kind(archives, kind)
    return select_member(archives, list_members(archives), F.lit(kind.suffix))


def fixed_member(archives: DataFrame, kind: SourceKind, member: str) -> DataFrame:
    """``(path, member)`` for a member named exactly; an archive without it
    fails the job."""
    archives = of_kind(archives, kind)
    paths = archives.select("path").distinct()
    found = list_members(archives).filter(F.col("member") == member).select("path", "member").distinct()
    return paths.join(found, "path", "left").select(
        "path",
        F.when(F.col("member").isNotNull(), F.col("member"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{member} missing from "), F.col("path"))))
        .cast("string")
        .alias("member"),
    )


def manifest_rows(manifest: DataFrame) -> list[Mapping]:
    """The manifest as driver-side records: one small record per archive
    (paths and header names, never file contents). Collecting it pins the
    extraction to a single run, so files are unpacked once."""
    return [row.asDict() for row in manifest.collect()]


HEADER_SCHEMA = "path string, member string, header array<string>"


def member_headers(archives: DataFrame, members: DataFrame, delimiter: str = ";") -> DataFrame:
    """First line of each ``(path, member)``, split as a delimited header
    with quotes removed and the byte-order mark dropped. Only the first line
    is decompressed."""
    rows = members.select("path", "member").distinct().join(
        archives.select(*_archive_columns(archives)), "path"
    )

    def headers(batches):
        import csv
        import zipfile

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

        schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("header", pa.list_(pa.string()))])
        for batch in batches:
            cols, contents = text_columns_and_contents(batch)
            out = {"path": [], "member": [], "header": []}
            for path, member, content in zip(cols["path"], cols["member"], contents):
                with open_source(path, content) as fh, zipfile.ZipFile(fh) as zf, zf.open(member) as src:
                    first = src.readline()
                text = first.decode("utf-8-sig", errors="replace").rstrip("\r\n")
                out["path"].append(path)
                out["member"].append(member)
                out["header"].append(next(csv.reader([text], delimiter=delimiter, quotechar='"'), []))
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return rows.mapInArrow(headers, HEADER_SCHEMA).dropDuplicates(["path", "member"])
