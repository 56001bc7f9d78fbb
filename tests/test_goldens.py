"""Golden values: the thirty sample observations and the order lifecycle."""

import datetime as dt

from pyspark.sql import functions as F

from logtide.operators import dashboard, standing
from logtide.schemas import BENCHMARK_EVENTS

UTC = dt.timezone.utc
# Illustrative demo latencies in ms (sample values, not measurements); the
# tests below check the summary figures these ten rows per approach give.
SAMPLE_LATENCIES = {
    "wal2json": [12.3, 9.1, 15.4, 11.0, 18.2, 14.7, 10.5, 22.1, 8.3, 35.0],
    "debezium": [42.5, 38.1, 55.3, 48.0, 62.4, 45.8, 35.2, 72.0, 28.9, 80.1],
    "drasi": [18.2, 15.0, 22.7, 17.4, 25.1, 20.6, 13.8, 30.3, 11.5, 40.2],
}


def sample_observations(spark):
    rows, i = [], 0
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    for approach, lats in SAMPLE_LATENCIES.items():
        for k, lat in enumerate(lats):
            i += 1
            payload = None if approach == "drasi" else (250 + k if approach == "wal2json" else 520 + k)
            at = t0 + dt.timedelta(minutes=k)
            rows.append((i, None, approach, str(i), at, at, lat, payload, "INSERT", "sample"))
    return spark.createDataFrame(rows, BENCHMARK_EVENTS)


def test_sample_payload_size(spark):
    sel = dashboard.selection(sample_observations(spark), as_of=dt.datetime(2026, 3, 2, 12, tzinfo=UTC))
    got = {r.display_approach: r.payload_bytes for r in dashboard.payload_size(sel).collect()}
    assert got == {"wal2json": 254.5, "debezium": 524.5}


def test_order_lifecycle(spark):
    rows = [
        (1, "INSERT", 1, "500.00", "NEW"), (2, "UPDATE", 1, "500.00", "PAID"), (3, "UPDATE", 1, "500.00", "SHIPPED"),
        (4, "UPDATE", 1, "500.00", "CANCELLED"), (5, "INSERT", 2, "499.99", "PAID"), (6, "INSERT", 3, "2000.00", "SHIPPED"),
        (7, "DELETE", 3, None, None), (8, "INSERT", 4, "200.00", "PAID"), (9, "INSERT", 5, "199.99", "PAID"),
    ]
    changes = spark.createDataFrame(
        [("s", seq, 0, op, oid, "c", amt, stat, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seq))
         for seq, op, oid, amt, stat in rows],
        "stream_id string, seq bigint, ordinal int, op string, order_id bigint, customer_id string, amount string, "
        "status string, updated_at timestamp",
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)")).withColumn("commit_ts", F.col("updated_at"))
    out = standing.result_changes(changes)
    got = {(r.query_id, r.seq): r.kind for r in out.collect()}
    assert got == {
        ("all-orders", 1): "added", ("all-orders", 2): "updated", ("all-orders", 3): "updated",
        ("all-orders", 4): "updated", ("all-orders", 5): "added", ("all-orders", 6): "added",
        ("all-orders", 7): "deleted", ("all-orders", 8): "added", ("all-orders", 9): "added",
        ("high-value-orders", 2): "added", ("high-value-orders", 3): "updated", ("high-value-orders", 4): "deleted",
        ("high-value-orders", 6): "added", ("high-value-orders", 7): "deleted",
        ("rush-orders", 2): "added", ("rush-orders", 3): "deleted", ("rush-orders", 5): "added",
        ("rush-orders", 8): "added",
        ("cancelled-orders", 4): "added",
    }
    results = {(r.query_id, r.order_id) for r in standing.query_results(out).collect()}
    assert {k for k in results if k[0] != "all-orders"} == {("rush-orders", 2), ("rush-orders", 4), ("cancelled-orders", 1)}
    # As the results stood after position 3: order 1 shipped, no longer a rush order.
    then = {(r.query_id, r.order_id) for r in standing.query_results(out, as_of_seq=3).collect()}
    assert {k for k in then if k[0] != "all-orders"} == {("high-value-orders", 1)}
    reactions = standing.render_reactions(out.where("query_id = 'high-value-orders'")).orderBy("seq").collect()
    ops = [__import__("json").loads(r.body)["operation"] for r in reactions]
    assert ops == ["INSERT", "UPDATE", "INSERT"]
    assert all(r.url == "http://reaction-sink:8090/filtered-events" for r in reactions)


def test_delivery_keeps_key_order_and_reports_every_reaction(spark, tmp_path):
    import json

    rows = []
    for seq in range(1, 61):
        oid = 1 if seq % 3 else 2 + seq % 7          # order 1 is a hot key
        rows.append(("s", seq, 0, "INSERT" if seq <= 8 else "UPDATE", oid, "c", f"{100 + seq}.00", "PAID",
                     dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seq)))
    changes = spark.createDataFrame(
        rows, "stream_id string, seq bigint, ordinal int, op string, order_id bigint, customer_id string, "
              "amount string, status string, updated_at timestamp",
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)")).withColumn("commit_ts", F.col("updated_at"))
    reactions = standing.render_reactions(standing.result_changes(changes))
    expected = reactions.count()
    folder = tmp_path / "sent"
    outcomes = standing.deliver_reactions(reactions, standing.FileSender(f"file:{folder}"), partitions=4).collect()
    assert len(outcomes) == expected and all(o.delivered for o in outcomes)
    sent = [json.loads(line) for f in sorted(folder.iterdir()) for line in f.read_text().splitlines()]
    assert len(sent) == expected
    # Within each file, a query's reactions for one order go out in log order.
    for f in folder.iterdir():
        last = {}
        for line in f.read_text().splitlines():
            body = json.loads(json.loads(line)["body"])
            key = (body.get("query_id"), body["event_id"])
            assert body["source_commit_ts"] >= last.get(key, ""), key
            last[key] = body["source_commit_ts"]
