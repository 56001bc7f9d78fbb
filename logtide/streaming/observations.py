"""The stored observations table: kept in parts by approach and day, reset and tidied in place.

Both kinds of upkeep publish a new version of the table. Readers see the old or
the new one, and parts that need nothing keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.reports import OBS_VALUE_COLUMNS
from logtide.schemas import BENCHMARK_EVENTS
from logtide.streaming import parts
from logtide.streaming.storage import file_sizes, latest_version, publish_version, version_path

SMALL_BYTES = 32 << 20


def part_of() -> Column:
    """The part of an observation: its approach and the day it was observed."""
    return F.concat(F.col("approach"), F.lit("/"), F.to_date("observed_at").cast("string"))


def store(obs: DataFrame, root: str) -> None:
    """Store observations as a new table, unless ``root`` has one already."""
    if latest_version(obs.sparkSession, root) is None:
        parts.write_parts(obs, root, 0, part_of())
        publish_version(obs.sparkSession, root, 0)


def read(spark: SparkSession, root: str) -> DataFrame:
    """The table as last published."""
    return parts.read_parts(spark, root, BENCHMARK_EVENTS)


def reset(spark: SparkSession, root: str, approach: str | None) -> None:
    """Clear one approach's observations, or all for None; only the list of parts changes."""
    parts.drop_parts(spark, root, lambda part: approach is None or part.rpartition("/")[0] == approach)


def _with_copies(obs: DataFrame) -> set[str]:
    """Parts that may hold an observation twice, found by a hash of its values; copies share their part."""
    values = [F.col(c) + 0.0 if c == "latency_ms" else F.col(c) for c in OBS_VALUE_COLUMNS]  # -0.0 equals 0.0
    hashed = obs.groupBy(part_of().alias("part"), F.xxhash64(*values).alias("hash")).agg(F.count("*").alias("n"))
    return {r["part"] for r in hashed.where("n > 1").select("part").distinct().collect()}


def compact(spark: SparkSession, root: str, small_bytes: int = SMALL_BYTES) -> list[str]:
    """Remove copies of observations and merge small files; returns the parts that were rewritten.

    Of rows that are equal but for their id, the one with the smallest id stays.
    A part is rewritten if it has copies, or more than one file under
    ``small_bytes``. Large parts are written by several tasks.
    """
    version = latest_version(spark, root)
    copied = _with_copies(read(spark, root))
    touched = []
    for name, written in parts.parts_of(spark, root, version).items():
        sizes = file_sizes(spark, f"{version_path(root, written)}/{parts.PART}={name}")
        if parts.value_of(name) in copied or sum(size < small_bytes for size in sizes) > 1:
            touched.append(name)
    if touched:
        rows = parts.read_parts(spark, root, BENCHMARK_EVENTS, version, touched)
        kept = rows.groupBy(*OBS_VALUE_COLUMNS).agg(F.min("id").alias("id")).select(*rows.columns).withColumn(parts.PART, part_of())
        parts.write_parts(kept.hint("rebalance", F.col(parts.PART)), root, version + 1, parts.PART, version, touched)
        publish_version(spark, root, version + 1, {"previous": version})
    return sorted(map(parts.value_of, touched))
