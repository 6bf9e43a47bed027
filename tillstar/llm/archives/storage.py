"""Files that tasks read and write themselves, on any file system that Arrow can open."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name, and give the file its own only once it is complete.

    A task that is lost or run twice thus never leaves a partial file under a name that is in use.
    """
    file_system, path = _resolve_filesystem(location)
    folder, name = posixpath.split(path)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(draft, None, _BUFFER_BYTES) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(draft)
        raise
    file_system.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's view of a qualified Hadoop path, which is a URI without escapes."""
    scheme, rest = location.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
