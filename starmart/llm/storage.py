"""Whole files in the shared folder, opened from tasks through their URI."""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as ``file:/a/b``, ``hdfs://host/a`` or ``s3://bucket/a``."""
    if not urlparse(uri).scheme:
        return fs.LocalFileSystem(), uri
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def create(uri: str):
    """A new file open for writing; its folder is made if it is missing."""
    system, path = locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_stream(uri: str):
    system, path = locate(uri)
    return system.open_input_stream(path, compression=None)


def open_random(uri: str):
    system, path = locate(uri)
    return system.open_input_file(path)
