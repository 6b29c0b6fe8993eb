"""Binary files in the folder that all machines share, opened from within tasks.

A task writes under a name of its own, so a repeated or lost attempt never touches another's file. A file counts once a
row naming it is in a stored table; readers follow that table and never list folders.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def located(uri: str) -> tuple[FileSystem, str]:
    """The file system and path behind a URI (``hdfs://``, ``s3://``, ``file:``) or an absolute path."""
    if uri.startswith("file:/"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file with a unique name in ``folder``: its URI and the open stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """An existing file, for reading at any position."""
    system, path = located(uri)
    return system.open_input_file(path)
