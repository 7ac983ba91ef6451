"""Files in the shared work folder, read and written by tasks on any executor."""

from __future__ import annotations

import uuid

from pyarrow import fs


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a URI names (local paths, file, hdfs, s3 or s3a, gs)."""
    return fs.FileSystem.from_uri("s3://" + uri[6:] if uri.startswith("s3a://") else uri)


def new_file(folder: str, stem: str, suffix: str):
    """An open new file in ``folder`` and its URI. Retried tasks get a name of their own."""
    system, path = store(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return system.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def read_range(uri: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset`` on."""
    system, path = store(uri)
    with system.open_input_file(path) as file:
        return file.read_at(length, offset)
