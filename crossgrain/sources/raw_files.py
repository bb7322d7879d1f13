"""Byte-level file access from within Spark tasks.

Spark's readers skip empty files and names starting with ``_`` or ``.``, and infer a codec from
the extension. These helpers treat all file names alike. Text is split only at line endings
(LF, CRLF or CR).
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with the tasks so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINE_END = re.compile(rb"\r\n?|\n")
_PROBE_BYTES = 4096


def resolve_filesystem(folder_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to a PyArrow file system and path."""
    scheme, authority, *_ = urlsplit(folder_uri)
    path = folder_uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


def list_files(folder_uri: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's relative path, size in bytes and mtime (epoch microseconds)."""
    file_system, path = resolve_filesystem(folder_uri)
    for info in file_system.get_file_info(fs.FileSelector(path, recursive=True)):
        if info.is_file:
            yield info.path[len(path) + 1 :], info.size, info.mtime_ns // 1000


def read_lines(file: pa.NativeFile, size: int, start: int, stop: int) -> bytes:
    """Read the full lines that begin in the byte range ``[start, stop)``, with line endings."""
    aligned_start = _find_line_start(file, size, start)
    aligned_stop = _find_line_start(file, size, stop)
    return file.read_at(aligned_stop - aligned_start, aligned_start)


def count_line_ends(text: bytes) -> int:
    """Count the line endings in a block returned by ``read_lines``."""
    return text.count(b"\n") + text.count(b"\r") - text.count(b"\r\n")


def _find_line_start(file: pa.NativeFile, size: int, offset: int) -> int:
    """Return the first line start at or after ``offset``, or ``size`` if there is none."""
    if not 0 < offset < size:
        return min(offset, size)
    for position in range(offset - 1, size, _PROBE_BYTES):
        # Read one extra byte in case a CRLF spans the probe boundary.
        line_end = _LINE_END.search(file.read_at(_PROBE_BYTES + 1, position))
        if line_end and line_end.start() < _PROBE_BYTES:
            return min(size, position + line_end.end())
    return size
