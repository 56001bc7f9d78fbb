"""Copies of published tables against a plain replay, for several splits of the stream."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.sources import read_table
from logtide.streaming import replication
from tests.test_streaming import land, stream_dir

ORDERS, CUSTOMERS = "shopdb.public.orders", "shopdb.public.customers"


@pytest.fixture(scope="module")
def records(spark):
    """The landed records, and some made up for the test: odd ones, and one of a table with columns of its own."""
    stored = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "debezium_records")
    at = stored.agg(F.max("observed_at")).first()[0]
    env = lambda **kw: json.dumps(kw)
    made = [
        (ORDERS, "not json"), (ORDERS, env(op="c", after={"id": 901}) + " x"), (ORDERS, env(op="x", after={"id": 902})), (ORDERS, env(after={"id": 903})),
        (ORDERS, env(op="c", after=None)), (ORDERS, env(op="c", after={"id": "904"})), (ORDERS, env(op="d", before=None, after=None)), (ORDERS, None),
        (ORDERS, env(op="r", after={"id": 905, "new": {"a": [1, None]}})), (CUSTOMERS, env(payload={"op": "c", "after": {"id": 906}})),
        ("shopdb.public.unpublished", env(op="c", after={"id": 907})), ("other", env(op="c", after={"id": 908})),
    ]
    rows = [(None, None if v is None else v.encode(), topic, 0, 10**9 + i, at, 0, at) for i, (topic, v) in enumerate(made)]
    return stored.unionByName(spark.createDataFrame(rows, stored.schema)).cache()


def replay(records):
    state, refused = {}, 0
    for r in sorted({(r["topic"], r["offset"], r["partition"], r["value"] and bytes(r["value"])) for r in records}, key=lambda r: r[:3]):
        topic, offset, partition, value = r
        if value is None or topic not in (ORDERS, CUSTOMERS):
            continue
        try:
            envelope = json.loads(value)
            envelope = envelope.get("payload") or envelope
            op = envelope["op"]
            row = envelope["before"] if op == "d" else envelope["after"]
            assert op in "crud" and type(row["id"]) is int
        except (ValueError, KeyError, TypeError, AssertionError):
            refused += 1
            continue
        state[(*topic.split(".")[1:], row["id"])] = None if op == "d" else row
    return {k: v for k, v in state.items() if v is not None}, refused


@pytest.mark.parametrize("order", ["observed_at, offset", "xxhash64(offset)"])
def test_copies_equal_a_plain_replay(spark, records, order):
    work = tempfile.mkdtemp(prefix="replicas-")
    source = lambda name: read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name)
    order = f"struct({order})"
    parts = land(spark, records, order, 3, f"{work}/parts")
    for landed in (parts[:2], parts[2:]):  # the second run restarts from the checkpoint
        stream_dir(landed, f"{work}/landed")
        got = replication.replicate(spark, f"{work}/landed", source("publications"), source("publication_tables"), "orders_customers_pub",
                                    f"{work}/tables", f"{work}/ckpt", max_files_per_trigger=1)
    want, refused = replay(records.collect())
    rows = got.collect()
    assert {(r["schema_name"], r["table_name"], r["id"]): json.loads(r["row_json"]) for r in rows} == want and len(rows) == len(want) > 50
    assert json.loads(got.where("id = 905").first()["row_json"])["new"] == {"a": [1, None]}
    assert spark.read.parquet(f"{work}/ckpt/quarantine").select("topic", "offset", "partition").distinct().count() == refused >= 7
    assert replication.list_tables(spark, f"{work}/tables") == ["public.customers", "public.orders"]
    assert replication.read_copy(spark, f"{work}/tables", "public.customers").count() == sum(k[1] == "customers" for k in want)


def test_only_refused_records_keep_their_value(records):
    kept = replication.row_changes(records).groupBy(F.col("reason").isNotNull().alias("refused")).agg(F.count("value").alias("n"), F.count("*").alias("all"))
    found = {r["refused"]: (r["n"], r["all"]) for r in kept.collect()}
    assert found[False][0] == 0 < found[False][1] and found[True][0] == found[True][1] > 0
