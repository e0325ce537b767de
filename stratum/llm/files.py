"""Files that tasks write and read below the cluster's shared folder."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs as pafs
from pyspark.sql import SparkSession

from stratum._shipping import ship_with_tasks
from stratum.session import new_work_path

ship_with_tasks(__name__)


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one, with its scheme, so that every task reads it alike."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(new_work_path(spark, name))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return store.makeQualified(path).toString()


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system a qualified path belongs to, and the path within it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name no other task or attempt uses; only names that a finished task reports are ever read."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def map_array(uri: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, fetched whole elsewhere."""
    store, path = open_store(uri)
    size = store.get_file_info(path).size
    if size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(size), dtype=dtype)
