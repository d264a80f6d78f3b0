"""Files that tasks write and read themselves, in a folder that all machines share."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    for hadoop_scheme in ("s3a://", "s3n://"):
        if path.startswith(hadoop_scheme):
            path = "s3://" + path.removeprefix(hadoop_scheme)
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file of a unique name in folder. Each attempt of a task gets its own,
    so a repeated or lost attempt never damages the file that counts."""
    system, inner = _located(folder)
    system.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{inner}/{name}", compression=None)


def open_file(path: str) -> NativeFile:
    """An existing file, for reading at any offset."""
    system, inner = _located(path)
    return system.open_input_file(inner)
