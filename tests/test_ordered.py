"""Chunked scans equal plain window functions, whatever the chunk width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtide.operators.ordered import neighbours, running
from logtide.operators.quantiles import approx_percentiles, exact_percentiles


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        value = None if rnd.random() < 0.2 else rnd.uniform(-50, 500)
        data.append((key, i * 3 + rnd.randint(0, 2), value))
    return spark.createDataFrame(data, "k string, pos bigint, v double")


@pytest.mark.parametrize("width", [1.0, 37.0, 1e9])
def test_running_matches_window(rows, width):
    got = running(rows, ["k"], ["pos"], sums={"s": F.coalesce(F.col("v"), F.lit(0.0))}, maxes={"m": F.col("v")},
                  lasts={"l": F.col("v")}, width=width)
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("k", "pos", F.sum(F.coalesce(F.col("v"), F.lit(0.0))).over(w).alias("s"),
                       F.max("v").over(w).alias("m"), F.last("v", True).over(w).alias("l"))
    a = {(r.k, r.pos): (round(r.s, 6), r.m, r.l) for r in got.collect()}
    b = {(r.k, r.pos): (round(r.s, 6), r.m, r.l) for r in want.collect()}
    assert a == b


@pytest.mark.parametrize("width", [1.0, 50.0])
def test_neighbours_match_lag_and_lead(rows, width):
    got = neighbours(rows, ["k"], ["pos"], ["v", "pos"], prev="p", nxt="n", width=width)
    w = Window.partitionBy("k").orderBy("pos")
    want = rows.select("k", "pos", F.lag("pos").over(w).alias("pp"), F.lead("pos").over(w).alias("np"))
    a = {(r.k, r.pos): (r.p.pos if r.p else None, r.n.pos if r.n else None) for r in got.collect()}
    b = {(r.k, r.pos): (r.pp, r.np) for r in want.collect()}
    assert a == b


def test_exact_and_approx_percentiles(rows):
    probs = (0.0, 0.5, 0.95, 0.99, 1.0)
    names = ["p0", "p50", "p95", "p99", "p100"]
    exact = {r.k: r for r in exact_percentiles(rows, ["k"], "v", probs, names).collect()}
    want = {r.k: r for r in rows.groupBy("k").agg(F.percentile("v", list(probs)).alias("p"), F.count("v").alias("n")).collect()}
    for k, r in exact.items():
        assert r.n == want[k].n
        for name, w in zip(names, want[k].p):
            assert abs(getattr(r, name) - w) < 1e-9
    approx = {r.k: r for r in approx_percentiles(rows, ["k"], "v", probs, names).collect()}
    for k, r in approx.items():
        for name in names:
            e = getattr(exact[k], name)
            assert abs(getattr(r, name) - e) <= max(0.01 * abs(e), 0.01)
