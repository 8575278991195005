"""Files of the shared storage, opened in tasks by the URIs that Spark uses."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``file:``, ``hdfs:``, ``s3:`` and similar URIs or of a plain path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A binary stream to a file that appears under its name when complete.

    A task that runs again writes the same bytes under a name of its own first,
    so readers never see half a file.
    """
    system, folder = locate(folder)
    system.create_dir(folder, recursive=True)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(hidden, compression=None, buffer_size=1 << 20) as out:
        yield out
    system.move(hidden, f"{folder}/{name}")


def list_files(folder: str, suffix: str) -> list[str]:
    """Paths of the complete files below a folder, in the order of their names."""
    system, path = locate(folder)
    found = system.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
    return sorted(f.path for f in found if f.path.endswith(suffix) and not f.base_name.startswith("."))
