"""Helpers for metadata files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains anything other than hidden and metadata entries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatus(hadoop_path)
    return any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in entries
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named temporary directory that is deleted on close.

    It is also deleted on application exit unless ``outlasts_failure`` is set.
    """

    def __init__(
        self, spark: SparkSession, parent: str, outlasts_failure: bool = False
    ):
        self.path = f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        if not outlasts_failure:
            self._system.deleteOnExit(self._location)

    def close(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read a JSON record, returning an empty dict if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a data file is added, removed or rewritten.

    Hashes the names, sizes and modification times of the files under ``path`` without opening them.
    """
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return listing_df.agg(F.concat_ws(":", F.count("*"), digest)).first()[0]
