"""Comparing states of the orders table, against plain Python versions."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from logtide.operators import replicas
from logtide.plans import batch

DAY = lambda d: dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc)
VALUES = ["customer_id", "amount", "currency", "status", "created_at", "updated_at", "channel"]


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def by_id(df):
    return {r["id"]: {c: r[c] for c in VALUES} for r in df.collect()}


@pytest.mark.parametrize("days", [(4, 5), (1, 9), (5, 5), (6, 3)])
def test_net_changes_turn_the_old_state_into_the_new(spark, sf, days):
    old, new = (by_id(batch.orders_as_of(spark, sf, DAY(d))) for d in days)
    rows = batch.net_order_changes(spark, sf, *map(DAY, days)).collect()
    assert len({r["id"] for r in rows}) == len(rows) == sum(old.get(i) != new.get(i) for i in old.keys() | new.keys())
    for r in rows:
        before, after = old.get(r["id"]), new.get(r["id"])
        assert r["op"] == ("INSERT" if before is None else "DELETE" if after is None else "UPDATE")
        assert {c: r[c] for c in VALUES} == (after or dict.fromkeys(VALUES))
        assert r["changed"] == ([c for c in VALUES if before[c] != after[c]] if r["op"] == "UPDATE" else [])
    assert rows or days == (5, 5)


def replay(base, changes):
    """Apply changes one by one in log order; cells named in ``unchanged`` keep their value."""
    state = {i: dict(r) for i, r in base.items()}
    for r in sorted((r for r in changes if r["order_id"] is not None), key=lambda r: (r["seq"], r["ordinal"])):
        if r["op"] == "DELETE":
            state.pop(r["order_id"], None)
        else:
            before = state.get(r["order_id"], dict.fromkeys(VALUES))
            state[r["order_id"]] = {c: before[c] if c in r["unchanged"] else r[c] for c in VALUES}
    return state


def test_unchanged_cells_keep_the_value_from_before(spark):
    columns = "seq bigint, ordinal int, op string, order_id bigint, status string, unchanged array<string>"
    rows = [(1, 0, "INSERT", 1, "NEW", []), (2, 0, "UPDATE", 1, None, ["status", "amount"]), (3, 0, "UPDATE", 2, None, ["status"]),
            (4, 0, "UPDATE", 2, None, []), (5, 0, "UPDATE", 3, None, ["status"]), (6, 0, "DELETE", 4, None, []), (7, 0, "UPDATE", 4, None, ["status"]),
            (8, 0, "DELETE", 5, None, []), (9, 0, "UPDATE", 99, None, ["status"])]
    empty = {c: F.lit(None).cast("string") for c in VALUES if c != "status"}
    changes = spark.createDataFrame(rows, columns).withColumns(empty)
    base = spark.createDataFrame([(i, "PAID") for i in range(2, 7)], "id bigint, status string").withColumns(empty)
    assert by_id(replicas.apply_partial_changes(base, changes)) == replay(by_id(base), changes.collect())


def test_differences_between_made_up_tables(spark):
    schema = "id bigint, " + ", ".join(f"{c} string" for c in VALUES)
    row = lambda i, **kw: (i, *[kw.get(c, "x") for c in VALUES])
    a = spark.createDataFrame([row(1), row(2), row(3, status=None), row(4, amount="1")], schema)
    b = spark.createDataFrame([row(1), row(3, status=None), row(4, amount="2", channel=None)], schema)
    got = replicas.differences({"a": a, "b": b}).collect()
    assert sorted(map(tuple, got)) == [(2, True, False, []), (4, True, True, ["amount", "channel"])]


def test_head_to_head_latency(spark, sf):
    paired = batch.paired_latency(spark, sf).collect()
    for r in batch.head_to_head_latency(spark, sf).collect():
        diffs = [p[f"{r['approach_a']}_ms"] - p[f"{r['approach_b']}_ms"] for p in paired
                 if p[f"{r['approach_a']}_ms"] is not None and p[f"{r['approach_b']}_ms"] is not None]
        assert (r["changes"], r["ties"]) == (len(diffs), sum(abs(d) < 0.00001 for d in diffs)) and diffs
        assert (r["a_faster"], r["b_faster"]) == (sum(d <= -0.00001 for d in diffs), sum(d >= 0.00001 for d in diffs))
        assert r["avg_diff_ms"] == pytest.approx(statistics.fmean(diffs)) and r["median_diff_ms"] == pytest.approx(statistics.median(diffs))
    none = batch.reports.head_to_head(batch.paired_latency(spark, sf).limit(0)).collect()
    assert [tuple(r)[2:] for r in none] == [(0, 0, 0, 0, None, None)] * 3
