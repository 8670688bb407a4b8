"""Helpers for data files that tasks read and write directly, in formats that have no Spark connector.

Each task attempt writes to unique file names and returns them as rows. Spark commits those rows as the folder's
manifest, so files from failed or duplicate attempts are never listed, and nothing needs to be deleted or renamed.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hexgrowth.sources.files import Folder

_MANIFEST_DIR = "manifest"


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder, so that tasks resolve it the same way as the session."""
    return Folder(spark, folder).uri()


def new_file_stem() -> str:
    return f"shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"


def commit_manifest(manifest_df: DataFrame, folder: str) -> None:
    """Run the write tasks and commit their manifest. Raises before any task starts if a manifest already exists."""
    manifest_df.write.parquet(f"{folder}/{_MANIFEST_DIR}", mode="errorifexists")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{_MANIFEST_DIR}")


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a local or mounted file system."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
