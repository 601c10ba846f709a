"""Minimal file access for code running inside tasks.

Paths may be plain local paths, ``file:`` URIs, or any URI that
``pyarrow.fs`` understands (HDFS, S3, GCS, ...), so the same task code runs
on a laptop and against a cluster's shared storage.
"""

from __future__ import annotations

import os
import posixpath
from typing import BinaryIO


def _split(path: str):
    """(pyarrow filesystem or None for local, path on that filesystem)."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return None, rest
    if "://" in path:
        from pyarrow import fs as pafs

        filesystem, inner = pafs.FileSystem.from_uri(path)
        return filesystem, inner
    return None, path


def local_path(path: str) -> str | None:
    """The local path of ``path``, or None when it lives on another filesystem."""
    filesystem, inner = _split(path)
    return inner if filesystem is None else None


def open_input(path: str) -> BinaryIO:
    filesystem, inner = _split(path)
    if filesystem is None:
        return open(inner, "rb")
    return filesystem.open_input_file(inner)


def open_output(path: str) -> BinaryIO:
    filesystem, inner = _split(path)
    if filesystem is None:
        os.makedirs(os.path.dirname(inner) or ".", exist_ok=True)
        return open(inner, "wb")
    filesystem.create_dir(posixpath.dirname(inner), recursive=True)
    return filesystem.open_output_stream(inner)


def size(path: str) -> int | None:
    """Size in bytes, or None when the file does not exist."""
    filesystem, inner = _split(path)
    if filesystem is None:
        return os.path.getsize(inner) if os.path.isfile(inner) else None
    from pyarrow import fs as pafs

    info = filesystem.get_file_info(inner)
    return info.size if info.type == pafs.FileType.File else None


def exists(path: str) -> bool:
    filesystem, inner = _split(path)
    if filesystem is None:
        return os.path.exists(inner)
    from pyarrow import fs as pafs

    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def folders_in(folder: str) -> list[str]:
    """Paths of the folders directly in ``folder``, by name; none when it does not exist."""
    filesystem, inner = _split(folder)
    if filesystem is None:
        names = [e.name for e in os.scandir(inner) if e.is_dir()] if os.path.isdir(inner) else []
    else:
        from pyarrow import fs as pafs

        infos = filesystem.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
        names = [posixpath.basename(i.path) for i in infos if i.type == pafs.FileType.Directory]
    return [join(folder, name) for name in sorted(names)]


def has_data_files(folder: str) -> bool:
    """True when the folder holds at least one non-empty, non-marker file."""
    filesystem, inner = _split(folder)
    if filesystem is None:
        if not os.path.isdir(inner):
            return False
        for root, _dirs, files in os.walk(inner):
            for name in files:
                if not name.startswith(("_", ".")) and os.path.getsize(os.path.join(root, name)) > 0:
                    return True
        return False
    from pyarrow import fs as pafs

    for info in filesystem.get_file_info(pafs.FileSelector(inner, recursive=True, allow_not_found=True)):
        base = posixpath.basename(info.path)
        if info.type == pafs.FileType.File and not base.startswith(("_", ".")) and info.size:
            return True
    return False


def replace(src: str, dst: str) -> None:
    """Atomically move ``src`` over ``dst`` (same filesystem)."""
    filesystem, inner_src = _split(src)
    _, inner_dst = _split(dst)
    if filesystem is None:
        os.replace(inner_src, inner_dst)
    else:
        filesystem.move(inner_src, inner_dst)


def join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])
