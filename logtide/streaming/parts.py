"""Stored tables kept in parts, of which a change rewrites only those it touches.

A version of such a table is a list of folders, one per part. A new version
writes the parts that change below its own folder and takes all others from
where they are, so their files are neither read nor copied. Readers see the
new version once it is published, and earlier versions stay readable.

Parts follow the hash of a key, so that a merge touches the parts of its keys,
or the value of a column, so that all rows with one value go at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.streaming.storage import latest_version, list_folders, publish_version, read_text, version_path, write_text

BUCKETS = 32
PART = "__part"


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The part of a row in a table kept by the hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def value_of(name: str) -> str:
    """The value that a part holds, from its name."""
    return unquote(name)


def parts_of(spark: SparkSession, root: str, version: int) -> dict[str, int]:
    """The parts of a version, named as in their folders, each with the version that wrote it."""
    return json.loads(read_text(spark, f"{root}/_parts/{version}.json"))


def published(spark: SparkSession, root: str) -> list[str]:
    """The parts of the published version."""
    return list(parts_of(spark, root, latest_version(spark, root)))


def write_parts(df: DataFrame, root: str, version: int, by: Column | str, base: int | None = None,
                replaced: Collection[str] = ()) -> None:
    """Write ``df`` as parts of a new version of the table at ``root``, without publishing it.

    They take the place of the same parts of the version ``base``. The parts
    named in ``replaced`` go as well, also where ``df`` has no rows for them.
    """
    spark = df.sparkSession
    held = {} if base is None else {k: v for k, v in parts_of(spark, root, base).items() if k not in replaced}
    df.withColumn(PART, F.col(by) if isinstance(by, str) else by).write.mode("overwrite").partitionBy(PART).parquet(version_path(root, version))
    written = [name.partition("=")[2] for name in list_folders(spark, version_path(root, version))]
    write_text(spark, f"{root}/_parts/{version}.json", json.dumps(held | dict.fromkeys(written, version)))


def drop_parts(spark: SparkSession, root: str, dropped: Callable[[str], bool]) -> int:
    """Publish a version without the parts of some values; nothing is read or written but the list of parts."""
    base = latest_version(spark, root)
    kept = {k: v for k, v in parts_of(spark, root, base).items() if not dropped(value_of(k))}
    write_text(spark, f"{root}/_parts/{base + 1}.json", json.dumps(kept))
    publish_version(spark, root, base + 1, {"previous": base})
    return base + 1


def read_parts(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None,
               only: Collection[str] | None = None) -> DataFrame:
    """The table's rows as of a version (the published one by default), or those of some parts only."""
    parts = parts_of(spark, root, latest_version(spark, root) if version is None else version)
    paths = [f"{version_path(root, v)}/{PART}={name}" for name, v in parts.items() if only is None or name in only]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

