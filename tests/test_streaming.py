"""Streams equal their batch form for any micro-batch split, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtide.operators import  standing, wal2json
from logtide.sources import read_table, table_path
from logtide.streaming import stateful

OBS = ["run_id", "approach", "source_event_id", "source_commit_ts", "observed_at", "latency_ms", "payload_bytes",
       "operation", "notes"]


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def land(spark, df, order_col, parts, root):
    """Write a table as several files in order of an expression, as a landing job would."""
    rows = df.withColumn("__r", F.row_number().over(Window.orderBy(F.expr(order_col), *df.columns[:2])))
    n = rows.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        rows.where((F.col("__r") > lo) & (F.col("__r") <= hi)).drop("__r").coalesce(1).write.parquet(f"{root}/part{i:03d}")
    return [f"{root}/part{i:03d}" for i in range(parts)]


def stream_dir(paths, into):
    os.makedirs(into, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(into, f"{os.path.basename(p)}-{f}"))


# Orders in which the log arrives: by position backwards, and mixed up.
ORDERS = {"backwards": "-seq", "mixed": "xxhash64(seq, observed_at)"}


RESULT = ["query_id", "order_id", "seq", "ordinal", "kind", "before", "after", "commit_ts"]


@pytest.mark.parametrize("order", ["observed_at", *ORDERS])
def test_standing_queries_stream_equals_batch(spark, sf, order):
    work = tempfile.mkdtemp(prefix="standing-")
    log = read_table(spark, sf, "wal2json_log")
    landed = f"{work}/landed"
    stream_dir(land(spark, log, ORDERS.get(order, order), 3, f"{work}/parts"), landed)
    for q in standing.RUNTIME_REGISTRY:
        stateful.register_query(spark, f"{work}/registry", q)
    got = stateful.run_standing_queries(spark, landed, f"{work}/registry", f"{work}/results", f"{work}/ckpt",
                                        max_files_per_trigger=1)
    want = standing.result_changes(wal2json.decode_changes(log), standing.RUNTIME_REGISTRY)
    assert got.count() == want.count()
    assert got.select(*RESULT).exceptAll(want.select(*RESULT)).count() == 0


def test_query_added_between_batches_sees_only_later_ones(spark, sf):
    work = tempfile.mkdtemp(prefix="standing-added-")
    log = read_table(spark, sf, "wal2json_log")
    parts = land(spark, log, ORDERS["mixed"], 3, f"{work}/parts")
    first, added = standing.StandingQuery("all", "true"), standing.StandingQuery("added", "true")
    for q, landed in ((first, parts[:1]), (added, parts[1:])):
        stateful.register_query(spark, f"{work}/registry", q)
        stream_dir(landed, f"{work}/landed")
        got = stateful.run_standing_queries(spark, f"{work}/landed", f"{work}/registry", f"{work}/results", f"{work}/ckpt",
                                            max_files_per_trigger=1)
    seen = spark.read.parquet(*parts[1:]).join(spark.read.parquet(parts[0]), ["stream_id", "seq"], "left_anti")
    want = standing.result_changes(wal2json.decode_changes(log), [first]).unionByName(
        standing.result_changes(wal2json.decode_changes(seen), [added]))
    assert got.count() == want.count()
    assert got.select(*RESULT).exceptAll(want.select(*RESULT)).count() == 0
