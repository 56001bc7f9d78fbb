"""Shuffle a corpus into shards for training, however large it is.

Two passes, both in SQL functions. The first scatters the records by seeded
hashes over buckets that fit in a task's memory. The second puts each bucket
into random order (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes
it to its shard's folder. A shard, read bucket after bucket, is then in random
order as a whole.

A record's shard depends on its id and the number of shards only. Each shard
draws a hash for the id, and the largest draw wins. One more shard therefore
wins some records from all others, and no record moves between those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.llm.common import utf8
from logtide.session import work_dir

SEED = 42
BUCKET_BYTES = 16 << 20
MOST_BROADCAST = 100_000  # buckets, of about 20 bytes each


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard of an id; ids of any integer type and their text count as equal, and null is an id."""
    draw = lambda k: F.struct(F.xxhash64(F.lit(seed), key.cast("string"), k), k.alias("shard"))
    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), draw))["shard"]


def write_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", folder: str | None = None,
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all records in random order to the folders ``shard=0``, ``shard=1``, ... and return them.

    Returns (record, shard, slot): the whole input row, its shard, and its
    place there, counted from 0 without gaps. The input's columns stay inside
    ``record``, so none can clash. A null text is empty. Rows may repeat; those
    that agree in both id and text share a bucket, and must fit in memory
    together. An empty table gives no rows. ``folder`` is by default a new one
    below the shared checkpoint folder.
    """
    folder = folder or work_dir(docs.sparkSession, "shards")
    size = docs.agg(F.sum(F.octet_length(utf8(text)) + 1)).first()[0] or 0
    buckets = int(1 + size // (shards * bucket_bytes))  # of each shard
    spread = F.xxhash64(F.lit(seed + 1), F.col(key).cast("string"), F.col(text))
    scattered = docs.select(F.struct("*").alias("record"), spread.alias("spread"), (
        shard_of(F.col(key), shards, seed) * buckets + F.pmod(spread, F.lit(buckets))).cast("int").alias("bucket"))
    # Each bucket is a partition. Sorting it first makes the shuffle give the same order in every run.
    held = scattered.repartitionById(shards * buckets, "bucket").sortWithinPartitions("spread").groupBy("bucket")
    mixed = held.agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
    mixed.select(F.floor(F.col("bucket") / buckets).cast("int").alias("shard"), "bucket", F.posexplode("records").alias("place", "record")).write.mode(
        "error").partitionBy("shard").parquet(f"{folder}/records")

    schema = T.StructType().add("record", docs.schema).add("bucket", "integer").add("place", "integer").add("shard", "integer")
    written = docs.sparkSession.read.schema(schema).parquet(f"{folder}/records")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    if shards * buckets <= MOST_BROADCAST:  # so that the records are not shuffled again
        starts = F.broadcast(starts)
    return written.join(starts, ["shard", "bucket"]).select("record", "shard", (F.col("start") + F.col("place")).alias("slot"))
