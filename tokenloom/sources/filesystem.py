"""Uniform file access to local, HDFS and object storage, from both the driver and the executors."""

from __future__ import annotations

import functools
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_KNOWN_SCHEMES = {
    "file",
    "hdfs",
    "viewfs",
    "s3",
    "gs",
    "abfs",
    "abfss",
    *_ARROW_SCHEMES,
}
_OBJECT_STORES = {"s3", "gcs"}

# Keep references to failed uploads: closing or garbage-collecting one would commit a partial file.
_abandoned_uploads: list[pa.NativeFile] = []


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Fully qualify a path so that Spark and Arrow resolve it to the same location on every node."""
    path = os.fspath(path)
    uri = _URI.fullmatch(path)
    if uri is None:
        root = _get_default_filesystem(spark)
        path = (
            os.path.abspath(path)
            if root.startswith("file:")
            else posixpath.join(root, path.lstrip("/"))
        )
    return path.rstrip("/")


@functools.lru_cache(maxsize=4)
def _get_default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


@functools.cache
def _mount(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return arrow_fs, root.rstrip("/")


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    uri = _URI.fullmatch(path)
    if uri is None:
        return _mount("file", "")[0], path
    arrow_fs, root = _mount(uri["scheme"], uri["authority"] or "")
    return arrow_fs, root + (uri["path"] or "")


def is_supported_path(path: str) -> bool:
    """Return whether this module supports a qualified path's file system. Spark's readers may support others."""
    uri = _URI.fullmatch(path)
    return uri is None or uri["scheme"] in _KNOWN_SCHEMES


def is_remote(path: str) -> bool:
    """Return whether a path is accessed through a client rather than a mount, making every read a round trip."""
    return _resolve(path)[0].type_name != "local"


def describe(path: str) -> fs.FileInfo | None:
    """Return a path's type, size and modification time, or ``None`` if it does not exist."""
    arrow_fs, fs_path = _resolve(path)
    info = arrow_fs.get_file_info(fs_path)
    return None if info.type == fs.FileType.NotFound else info


def children(folder: str) -> list[fs.FileInfo]:
    """List a folder's direct children. The result is empty if the folder does not exist."""
    arrow_fs, fs_path = _resolve(folder)
    return arrow_fs.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def list_file_sizes(folder: str) -> dict[str, int]:
    """Recursively list file sizes, keyed by relative path. The result is empty if the folder does not exist."""
    arrow_fs, fs_path = _resolve(folder)
    entries = arrow_fs.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=True)
    )
    return {
        posixpath.relpath(entry.path, fs_path): entry.size
        for entry in entries
        if entry.is_file
    }


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it, along with its contents, on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    arrow_fs, fs_path = _resolve(folder)
    arrow_fs.create_dir(fs_path)
    try:
        yield folder
    finally:
        with suppress(
            OSError
        ):  # After a failure, tasks may still be writing to the folder.
            arrow_fs.delete_dir(fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, fs_path = _resolve(path)
    return arrow_fs.open_input_file(fs_path)


def move(source: str, target: str) -> None:
    """Rename a file within one file system, creating the target's parent folder if needed."""
    arrow_fs, fs_path = _resolve(target)
    arrow_fs.create_dir(posixpath.dirname(fs_path))
    arrow_fs.move(_resolve(source)[1], fs_path)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that it is visible at ``path`` only once it is complete.

    Each attempt writes its own hidden temporary file, so retried and speculative tasks cannot interleave writes.
    On object stores a rename is a copy, so the file is uploaded directly and stays invisible until the upload is
    closed. A failed upload is left open for the bucket's lifecycle rule on incomplete uploads to clean up.
    """
    arrow_fs, fs_path = _resolve(path)
    if arrow_fs.type_name in _OBJECT_STORES:
        upload = arrow_fs.open_output_stream(fs_path, compression=None)
        try:
            yield upload
        except BaseException:
            _abandoned_uploads.append(upload)
            raise
        upload.close()
        return
    folder = posixpath.dirname(fs_path)
    arrow_fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    stream = arrow_fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        arrow_fs.delete_file(temp_path)
        raise
    arrow_fs.move(temp_path, fs_path)


def write_bytes(path: str, content: bytes) -> None:
    """Write a small file atomically."""
    with publish(path) as stream:
        stream.write(content)


def read_text(path: str) -> str | None:
    """Read a small file as UTF-8 text, or return ``None`` if there is no such file."""
    info = describe(path)
    if info is None or not info.is_file:
        return None
    with open_file(path) as file:
        return file.read().decode(errors="replace")


def write_json(path: str, value: Any) -> None:
    """Write a small JSON file atomically."""
    write_bytes(path, json.dumps(value, indent=2).encode())


def read_json(path: str) -> Any:
    """Parse a small JSON file, or return ``None`` if there is no such file."""
    text = read_text(path)
    return None if text is None else json.loads(text)
