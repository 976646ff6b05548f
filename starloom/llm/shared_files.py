"""Plain files in a folder that all executors share, opened inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_folder(uri: str) -> fs.FileSystem:
    """File system of a folder given as a URI or an absolute path, rooted there; the folder is made if missing.

    Spark's name for an S3 folder, ``s3a://``, is taken too.
    """
    system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri)
    system.create_dir(path, recursive=True)
    return fs.SubTreeFileSystem(path, system)
