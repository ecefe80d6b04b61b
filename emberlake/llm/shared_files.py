"""Files that tasks write and read by themselves, on storage that all executors share."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def full_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system: without a scheme, it lies on the cluster's default one, as for Spark's readers.

    Call it before tasks start, so that all of them write to the same place.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def storage(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder or file given by its full URI, and its path there."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
