"""Arrow file I/O for Spark tasks. Files are addressed by `Folder.uri` and must be accessible to all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks leave no partial file at `uri`."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, memory-mapping it if it is on a locally mounted filesystem."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def is_file(uri: str) -> bool:
    """Return whether a file exists at `uri`. This includes empty files, which Spark's readers skip."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).is_file


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
