"""Files that tasks write next to each other in the cluster's shared folder.

Each task attempt writes a file of its own name and reports it in its result,
so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, suffix: str):
    """A new file in ``folder`` (a path or URI): its path and an output stream."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str):
    """The file at ``path``, memory-mapped where it is local."""
    files, name = fs.FileSystem.from_uri(path)
    if isinstance(files, fs.LocalFileSystem):
        files = fs.LocalFileSystem(use_mmap=True)
    return files.open_input_file(name)
