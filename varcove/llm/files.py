"""Binary files written and read by tasks, in any file system that a URI names."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; without a scheme, a local path."""
    if not re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", uri):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri))


def new_file(folder: str, suffix: str) -> str:
    """An unused name in ``folder``, so that a repeated task never writes over another's file."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def create(uri: str):
    """A stream that writes a new file; missing folders are made."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A file to read from any position."""
    system, path = locate(uri)
    return system.open_input_file(path)
