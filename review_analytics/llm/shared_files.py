"""Files of the jobs' own formats in the folder that all machines share."""

from __future__ import annotations

import mmap
import os
import re
import tempfile

import numpy as np
from pyarrow import fs


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", uri))


def create(uri: str):
    """A new file to write bytes to; its folders are made as needed."""
    system, path = _place(uri)
    system.create_dir(os.path.dirname(path))
    return system.open_output_stream(path)


def read(uri: str) -> bytes:
    system, path = _place(uri)
    with system.open_input_stream(path) as file:
        return file.read()


def _mapped(file, dtype) -> np.ndarray:
    size = os.fstat(file.fileno()).st_size
    # a map that keeps no descriptor: a process may map far more files than it may hold open
    return np.frombuffer(mmap.mmap(file.fileno(), size, access=mmap.ACCESS_READ, trackfd=False), dtype) if size else np.zeros(0, dtype)


def memory_map(uri: str, dtype) -> np.ndarray:
    """The file as an array that stays on disk; it is not held open.

    A shared folder that is mounted is mapped in place.  From any other store the file is copied to
    this machine first; the copy has no name any more once it is mapped, so nothing is left behind.
    """
    system, path = _place(uri)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return _mapped(file, dtype)
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as file:
        while part := file.read(1 << 24):
            copy.write(part)
        copy.flush()
        return _mapped(copy, dtype)
