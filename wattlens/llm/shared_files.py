"""Binary files that tasks write to, and read from, a folder all machines share."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or of a plain local path."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def make_folder(uri: str) -> None:
    system, path = resolve(uri)
    system.create_dir(path, recursive=True)


def open_for_write(uri: str) -> pa.NativeFile:
    system, path = resolve(uri)
    return system.open_output_stream(path, compression=None)


def read_buffer(uri: str) -> pa.Buffer:
    """The file's bytes: memory-mapped in a mounted folder, else read whole."""
    system, path = resolve(uri)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with system.open_input_file(path) as f:
        return f.read_buffer()


def read_array(uri: str, dtype: str) -> np.ndarray:
    return np.frombuffer(read_buffer(uri), dtype)


def write_json(uri: str, value: object) -> None:
    with open_for_write(uri) as f:
        f.write(json.dumps(value).encode())


def read_json(uri: str) -> object:
    return json.loads(read_buffer(uri).to_pybytes())
