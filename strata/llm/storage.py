"""Files that tasks read and write themselves, on local disks or any store Arrow can open."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder; local files are read through memory maps."""
    files, path = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return (pafs.LocalFileSystem(use_mmap=True) if files.type_name == "local" else files), path
