"""Reaction routes of running standing queries: any split gives the batch result, and new routes leave old reactions alone."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.operators import standing, wal2json
from logtide.sources import read_table
from logtide.streaming import reactions, stateful
from tests.test_streaming import ORDERS, land, stream_dir


@pytest.fixture(scope="module")
def log(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "wal2json_log")


def run(spark, work, **kw):
    return reactions.run_reactions(spark, f"{work}/landed", f"{work}/queries", f"{work}/routes", f"{work}/results", f"{work}/ckpt",
                                   max_files_per_trigger=1, **kw)


@pytest.mark.parametrize("order", ["observed_at", ORDERS["mixed"]])
def test_routes_give_the_reactions_of_a_batch_run(spark, log, order):
    work = tempfile.mkdtemp(prefix="routes-")
    parts = land(spark, log, order, 3, f"{work}/parts")
    for q in standing.RUNTIME_REGISTRY:
        stateful.register_query(spark, f"{work}/queries", q)
    for r in standing.RUNTIME_ROUTES:
        reactions.register_route(spark, f"{work}/routes", r)
    for landed in (parts[:2], parts[2:]):  # the second run restarts from the checkpoint
        stream_dir(landed, f"{work}/landed")
        got = run(spark, work)
    want = standing.render_reactions(standing.result_changes(wal2json.decode_changes(log), standing.RUNTIME_REGISTRY))
    assert got.count() == want.count() > 100
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    body = got.where("query_id = 'rush-orders'").first()["body"]
    assert list(json.loads(body)) == ["event_id", "source_commit_ts", "operation", "query_id"] and ": " not in body
    assert list(json.loads(got.where("query_id = 'all-orders'").first()["body"])) == ["event_id", "source_commit_ts", "operation"]


def test_a_route_added_between_batches_changes_no_earlier_reaction(spark, log):
    work = tempfile.mkdtemp(prefix="routes-added-")
    parts = land(spark, log, "seq * if(seq % 5 = 0, 2, 1)", 4, f"{work}/parts")  # every fifth message is late
    stateful.register_query(spark, f"{work}/queries", standing.StandingQuery("routed", "true"))
    stateful.register_query(spark, f"{work}/queries", standing.StandingQuery("silent", "amount >= 200"))
    reactions.register_route(spark, f"{work}/routes", standing.Route("routed", "/a", operations=(("deleted", "GONE"), ("added", "NEW"))))
    stream_dir(parts[:2], f"{work}/landed")
    first = run(spark, work, base_url="http://sink/").collect()
    assert {(r["query_id"], r["url"]) for r in first} == {("routed", "http://sink/a")}
    assert stateful.read_result_changes(spark, f"{work}/results").where("query_id = 'silent'").count() > 0
    reached = wal2json.decode_changes(spark.read.parquet(*parts[:2])).agg(F.max("seq")).first()[0]
    reactions.register_route(spark, f"{work}/routes", standing.Route("silent", "/b"))
    assert reactions.list_routes(spark, f"{work}/routes").count() == 2
    stream_dir(parts[2:], f"{work}/landed")
    added = [r for r in run(spark, work, base_url="http://sink").collect() if r["query_id"] == "silent"]
    assert all(r["seq"] > reached and r["url"] == "http://sink/b" for r in added)
    results = stateful.read_result_changes(spark, f"{work}/results").where(
        (F.col("query_id") == "silent") & (F.col("seq") > reached) & F.col("kind").isin("added", "updated"))
    assert len(added) == results.count() > 10
    routed = {(r["seq"], r["ordinal"]): json.loads(r["body"]) for r in run(spark, work).collect() if r["query_id"] == "routed"}
    everything = standing.result_changes(wal2json.decode_changes(log), [standing.StandingQuery("routed", "true")]).where("kind <> 'updated'")
    want = {(r["seq"], r["ordinal"]): (str(r["order_id"]), "NEW" if r["kind"] == "added" else "GONE") for r in everything.collect()}
    assert {k: (r["event_id"], r["operation"]) for k, r in routed.items()} == want and "GONE" in {v[1] for v in want.values()}
