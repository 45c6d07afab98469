"""Where jobs write: versioned snapshots and keyed tables under the cluster's shared folder.

Every written table lives under the folder named by ``spark.checkpoint.dir``
(a shared file system on a cluster). A version is written to a fresh folder and
becomes visible only once its ``_SUCCESS`` marker exists, so readers never see
half a snapshot. Nothing here deletes a path it did not create in the same run.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; jobs never fall back to a local temp folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def table_root(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/tickwise/{name}"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of root that hold a complete (committed) write, oldest first."""
    p, fs = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    return sorted(names)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    p, fs = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version_name() -> str:
    """Sortable, unique version folder name."""
    return f"v{time.strftime('%Y%m%d%H%M%S', time.gmtime())}{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, *, partition_cols: tuple[str, ...] = (),
                  cluster_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()) -> str:
    """Write df as a new committed version under root and return its path.

    cluster_by hash-partitions the files on those columns (one symbol's rows sit
    in one file group), sort_by orders rows inside each file.
    """
    path = f"{root}/{new_version_name()}"
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def stable_key(*parts: object) -> str:
    """Short deterministic key of parameter values."""
    text = "|".join(repr(p) for p in parts)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and time of change (``modified``) of every file of a table; contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", F.col("modificationTime").alias("modified")))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of an input snapshot: file paths, sizes and modification times, summed up by Spark."""
    parts = []
    for path in sorted(paths):
        found = landed_files(spark, path).agg(
            F.count("*"), F.sum(F.xxhash64("path", "length", "modified").cast("decimal(38,0)"))).first() \
            if path_exists(spark, path) else None
        parts.append((path, found and (found[0], str(found[1]))))
    return stable_key(*parts)
