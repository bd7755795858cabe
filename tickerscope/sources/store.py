"""Where jobs keep their stored tables.

Outputs and intermediate tables go under the shared folder the session names in
``spark.checkpoint.dir``; every executor and a restarted driver can read them, so
a written table both cuts a long lineage and survives lost executors.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROOT_NAME = "tickerscope"


def workspace(spark: SparkSession) -> str:
    """The shared folder for stored tables, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return f"{root.rstrip('/')}/{_ROOT_NAME}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the workspace."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` in ascending order; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def version(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of all files under ``paths``, at any depth.

    It changes whenever a table there is replaced or gets another file. Spark lists the
    files, so many of them cost one small job, not a call for each.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(repr(files.agg(F.count("*"), F.sum(one)).first()).encode()).hexdigest()[:16]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    The read-back plan starts at the stored files, so later stages neither
    recompute the upstream plan nor depend on its lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
