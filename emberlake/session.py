"""Session helpers: UTC semantics and a shared working folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session render and truncate timestamps in UTC.

    All logical days in the lake are UTC days; the operators themselves do not
    depend on the session zone, but collected timestamps and ``to_date`` do.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set to shared storage and is used as is. Only when it is
    unset in a local session, such as in tests, is a fresh local folder created
    and registered as the checkpoint directory; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"spark.checkpoint.dir must name storage that all executors of {master} share")
        configured = tempfile.mkdtemp(prefix="emberlake-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path segments of a Hadoop URI or a local path with ``/``."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def local_path(uri: str) -> str | None:
    """The local filesystem path of ``uri`` when it is one, else ``None``."""
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        return None
    return os.path.abspath(uri)
