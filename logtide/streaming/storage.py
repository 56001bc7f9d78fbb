"""Storage conventions shared by the streaming jobs.

Micro-batches write into folders named after their batch id and overwrite
them, so a replayed batch (after a crash between write and checkpoint
commit) rewrites exactly the same files. Versioned tables are published by
a small pointer file naming the newest version folder; old versions are kept.
All file system access goes through Hadoop's FileSystem API, so the same
code works on local disks and on shared cluster storage.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path``."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes of the data files in the folder ``path``."""
    fs, p = _fs(spark, path)
    return [s.getLen() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting), e.g. a version pointer."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_version(spark: SparkSession, root: str, version: int, info: dict | None = None) -> None:
    """Point ``root/_LATEST`` at ``root/v=<version>``."""
    write_text(spark, f"{root}/_LATEST", json.dumps({"version": version, **(info or {})}))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The published version of a versioned table, or None."""
    text = read_text(spark, root + "/_LATEST")
    return None if text is None else int(json.loads(text)["version"])


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The published version of a versioned table."""
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_version(spark: SparkSession, df: DataFrame, root: str, info: dict | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and publish it.

    Returns the written version read back, so later steps start from the
    stored files rather than recomputing ``df``. Earlier versions stay, and
    readers of ``_LATEST`` switch only after the new version is complete.
    """
    version = (latest_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(version_path(root, version))
    publish_version(spark, root, version, info)
    return spark.read.parquet(version_path(root, version))
