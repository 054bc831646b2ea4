"""Binary files in the shared store, written and read by tasks.

Spark's own writers have no format for framed binary records, so tasks open files
through ``pyarrow.fs``, which takes the same URIs (``file:``, ``hdfs:``, ``s3:``,
``gs:``). Names are unique per attempt: the table of written files that Spark
commits afterwards names only the files of successful attempts, and leftovers of
lost executors are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def open_new(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """(URI, stream) of a new file in a folder, which is created when absent."""
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_stored(uri: str, seekable: bool = False) -> NativeFile:
    """A stored file, for sequential reading or with ``seek``."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path) if seekable else system.open_input_stream(path, compression=None)


def shared_uri(path: str) -> str:
    """A folder as a URI; a plain path is a local one."""
    return path if ":/" in path else f"file://{path}"
