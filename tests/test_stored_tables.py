"""Stored tables that are changed in place: which rows change, and which files do not."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.operators import wal2json
from logtide.plans import streams
from logtide.schemas import SHOP_ORDERS
from logtide.sources import read_table
from logtide.streaming import observations, parts, stateful
from logtide.streaming.storage import publish_version

AT = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def orders_table(spark, root, n=200, buckets=8):
    """A table of made-up orders kept in parts."""
    made = spark.range(n).select(
        "id", F.lit("c").alias("customer_id"), F.lit(5).cast("decimal(12,2)").alias("amount"), F.lit("USD").alias("currency"),
        F.lit("NEW").alias("status"), F.lit(AT).alias("created_at"), F.lit(AT).alias("updated_at"))
    parts.write_parts(made, root, 0, parts.bucket_of("id", buckets))
    publish_version(spark, root, 0)


def test_only_touched_parts_are_rewritten(spark):
    root = tempfile.mkdtemp(prefix="orders-")
    orders_table(spark, root, buckets=parts.BUCKETS)
    later = AT + dt.timedelta(hours=1)
    rows = [("a", 5, 0, 7, "PAID"), ("a", 9, 0, 7, "SHIPPED"), ("a", 9, 1, 7, "shipped"), ("b", 9, 0, 7, "CANCELLED"), ("a", 1, 0, 8, None),
            ("a", 2, 0, 9, "NEW"), ("a", 2, 1, 5000, "PAID"), ("a", 3, 0, None, "PAID"), ("a", 4, 0, 10, "PAID ")]
    requests = spark.createDataFrame(rows, "stream_id string, seq bigint, ordinal int, order_id bigint, status string")
    got = {r["id"]: r for r in stateful.update_statuses(spark, root, requests, later, f"{root}-bad").collect()}
    assert len(got) == 200
    changed = {i: r["status"] for i, r in got.items() if r["updated_at"] != got[0]["updated_at"]}
    assert changed == {7: "CANCELLED", 9: "NEW"}
    bad = spark.read.parquet(f"{root}-bad/v=1").collect()
    assert sorted((r["order_id"], r["reason"]) for r in bad) == [(7, "status_domain"), (8, "status_missing"), (10, "status_domain")]
    first, second = parts.parts_of(spark, root, 0), parts.parts_of(spark, root, 1)
    assert first.keys() == second.keys() and 1 <= sum(v == 1 for v in second.values()) <= 2 < len(second)
    again = stateful.update_statuses(spark, root, requests, later, f"{root}-bad")
    assert parts.parts_of(spark, root, 2) == second
    assert {r["id"]: r for r in again.collect()} == got


def test_parts_follow_any_value_and_can_be_dropped(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    rows = [(1, "a/b=c"), (2, ""), (3, None), (4, "é x%"), (5, "plain"), (6, "plain")]
    made = spark.createDataFrame([(i, None, None, None, s, None, None) for i, s in rows], SHOP_ORDERS)
    parts.write_parts(made, root, 0, "status")
    publish_version(spark, root, 0)
    read = lambda **kw: sorted((r["id"], r["status"]) for r in parts.read_parts(spark, root, SHOP_ORDERS, **kw).collect())
    assert read() == rows
    parts.drop_parts(spark, root, lambda value: value in ("a/b=c", "plain"))
    assert read() == rows[1:4] and read(version=0) == rows
    parts.drop_parts(spark, root, lambda value: True)
    assert read() == []


def test_reset_leaves_the_files_of_other_approaches(spark, sf):
    folder = tempfile.mkdtemp(prefix="observations-")
    everything = read_table(spark, sf, "benchmark_events")
    left = streams.reset_observations(spark, sf, "drasi", folder)
    files = set(left.inputFiles())
    assert sorted(map(str, left.collect())) == sorted(map(str, everything.where("approach <> 'drasi'").collect()))
    again = streams.reset_observations(spark, sf, "debezium", folder)
    assert {r[0] for r in again.select("approach").distinct().collect()} == {"wal2json"}
    assert set(again.inputFiles()) < files and all("/v=0/" in f for f in files)
    assert streams.reset_observations(spark, sf, None, folder).count() == 0


def test_scenario_stores_its_summary(spark, sf):
    folder = tempfile.mkdtemp(prefix="scenario-")
    got = streams.run_scenario(spark, sf, "wal2json", folder).collect()
    captured = wal2json.observations(read_table(spark, sf, "wal2json_log")).where("notes not like '%filtered%'")
    assert len(got) == 1 and got[0]["label"] == "wal2json" and got[0]["total_events"] == captured.count()
    assert spark.read.parquet(f"{folder}/summary").collect() == got
