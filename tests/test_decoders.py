"""Decoders on hand-written messages covering the formats' odd cases.

All messages below are made up for the tests.
"""

import datetime as dt
import json
import os
import struct

from logtide.operators import debezium, pgoutput, wal2json
from logtide.plans import batch
from logtide.schemas import DEBEZIUM_RECORDS, PGOUTPUT_FRAMES, WAL2JSON_LOG
from logtide.sources import read_table

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def u(value: dt.datetime | None) -> dt.datetime | None:
    """A collected instant as an aware UTC datetime (Spark returns local naive ones)."""
    if value is None or value.tzinfo is not None:
        return value
    return value.astimezone(UTC)


def test_wal2json_observations_and_changes(spark):
    good = json.dumps({"timestamp": "2026-04-29 00:00:00.123456+00", "change": [
        {"kind": "insert", "schema": "public", "table": "orders",
         "columnnames": ["id", "amount", "status"], "columnvalues": [1, 500.00, "PAID"]},
        {"kind": "delete", "schema": "public", "table": "orders",
         "oldkeys": {"keynames": ["id"], "keyvalues": [2]}}]})
    offset = json.dumps({"timestamp": "2026-04-29 01:00:00.123456+01", "change": [
        {"kind": "update", "schema": "public", "table": "orders",
         "columnnames": ["id", "status", "id"], "columnvalues": [3, "SHIPPED", 4, "extra"]}]})
    untimed = json.dumps({"change": [{"kind": "insert", "schema": "public", "table": "orders",
                                      "columnnames": ["id"], "columnvalues": [5]}]})
    empty = json.dumps({"timestamp": "2026-04-29 00:00:00+00", "change": []})
    cut = good[:40]
    rows = [
        ("s", 10, good, ts("2026-04-29 00:00:00.135456")),
        ("s", 10, good, ts("2026-04-29 00:00:05")),  # a redelivered copy, later
        ("s", 11, offset, ts("2026-04-29 00:00:00.100000")),
        ("s", 12, untimed, ts("2026-04-29 00:00:01")),
        ("s", 13, empty, ts("2026-04-29 00:00:01")),
        ("s", 14, cut, ts("2026-04-29 00:00:01")),
    ]
    log = spark.createDataFrame(rows, WAL2JSON_LOG)
    obs = {(r.source_event_id, r.operation): r for r in wal2json.observations(log).collect()}
    assert set(obs) == {("1", "insert"), ("unknown", "delete"), ("4", "update")}
    assert obs[("1", "insert")].latency_ms == 12.0
    assert obs[("unknown", "delete")].latency_ms == 12.0
    assert obs[("1", "insert")].payload_bytes == len(good.encode())
    # +01 offset: commit at 00:00:00.123456 UTC, observed before it.
    assert u(obs[("4", "update")].source_commit_ts) == ts("2026-04-29 00:00:00.123456")
    assert obs[("4", "update")].latency_ms < 0
    changes = {(r.seq, r.ordinal): r for r in wal2json.decode_changes(log).collect()}
    assert changes[(10, 1)].op == "DELETE" and changes[(10, 1)].order_id == 2
    assert str(changes[(10, 0)].amount) == "500.00"
    assert changes[(12, 0)].commit_ts is None and changes[(12, 0)].order_id == 5
    assert [r.reason for r in wal2json.rejects(log).collect()] == ["invalid_json"]
    # The variant that keeps untimed messages: their items stay with NULL latency.
    kept = {(r.source_event_id, r.operation): r for r in wal2json.observations(log, keep_untimed=True).collect()}
    assert set(kept) == set(obs) | {("5", "insert")}
    assert kept[("5", "insert")].latency_ms is None and kept[("5", "insert")].source_commit_ts is None


def test_debezium_envelopes(spark):
    wrapped = json.dumps({"schema": {"type": "struct"}, "payload": {
        "op": "c", "ts_ms": 1777420800150, "before": None,
        "after": {"id": 1, "amount": "AMNQ", "status": "PAID"},
        "source": {"ts_ms": 1777420800123, "schema": "public", "table": "orders"}}}).encode()
    bare_no_after = json.dumps({"op": "d", "ts_ms": 1777420800150, "before": {"id": 7}, "after": None,
                                "source": {"ts_ms": 1777420800123, "schema": "public", "table": "orders"}}).encode()
    null_source = json.dumps({"op": "u", "ts_ms": 5, "after": {"id": 0, "amount": "/zg="}, "source": None}).encode()
    t = ts("2026-04-29 00:00:00.200")
    rows = [
        (b'{"id":1}', wrapped, "shopdb.public.orders", 0, 1, t, 0, t),
        (b'{"id":7}', bare_no_after, "shopdb.public.orders", 0, 2, t, 0, t),
        (b'{"id":7}', None, "shopdb.public.orders", 0, 3, t, 0, t),
        (b'{"id":0}', null_source, "shopdb.public.orders", 1, 1, t, 0, t),
        (b'{"id":0}', b"{not json", "shopdb.public.orders", 1, 2, t, 0, t),
    ]
    recs = spark.createDataFrame(rows, DEBEZIUM_RECORDS)
    obs = {r.source_event_id: r for r in debezium.observations(recs).collect()}
    assert set(obs) == {"1", "1777420800150", "5"}
    assert u(obs["1"].source_commit_ts) == ts("2026-04-29 00:00:00.123")
    assert obs["1"].payload_bytes == len(wrapped)
    assert obs["5"].latency_ms is None
    changes = {r.seq: r for r in debezium.decode_changes(recs).where("stream_id = 'shopdb.public.orders:0'").collect()}
    assert str(changes[1].amount) == "500.00" and changes[1].op == "INSERT"
    assert changes[2].op == "DELETE" and changes[2].order_id == 7 and changes[2].amount is None
    neg = debezium.decode_changes(recs).where("seq = 1 AND stream_id LIKE '%:1'").first()
    assert str(neg.amount) == "-2.00"
    assert debezium.rejects(recs).count() == 1


def _begin(micros: int) -> bytes:
    return b"B" + struct.pack(">q", 0) + struct.pack(">q", micros) + struct.pack(">i", 7)


def _relation(rel_id: int, schema: str, table: str, cols: list[str]) -> bytes:
    out = b"R" + struct.pack(">I", rel_id) + schema.encode() + b"\0" + table.encode() + b"\0" + b"d"
    out += struct.pack(">h", len(cols))
    for i, c in enumerate(cols):
        out += bytes([1 if i == 0 else 0]) + c.encode() + b"\0" + struct.pack(">ii", 25, -1)
    return out


def _tuple(cells: list) -> bytes:
    out = struct.pack(">h", len(cells))
    for c in cells:
        if c is None:
            out += b"n"
        elif c == "<u>":
            out += b"u"
        else:
            data = c.encode()
            out += b"t" + struct.pack(">i", len(data)) + data
    return out


def test_pgoutput_frames(spark):
    commit = 0x0002F38CCC308240  # 2026-04-29 00:00:00.123456 in µs since 2000-01-01
    cols = ["id", "amount", "status"]
    frames = [
        (1, b"I" + struct.pack(">I", 9) + b"N" + _tuple(["1", "1.00", "NEW"])),  # before any Begin or Relation
        (2, _begin(commit)),
        (3, _relation(9, "public", "orders", cols)),
        (4, b"I" + struct.pack(">I", 9) + b"N" + _tuple(["10", "750.00", "PAID"])),
        (5, b"U" + struct.pack(">I", 9) + b"O" + _tuple(["10", "750.00", "PAID"]) + b"N" + _tuple(["10", "<u>", "SHIPPED"])),
        (6, b"D" + struct.pack(">I", 9) + b"K" + _tuple(["10", None, None])),
        (7, b"B" + b"\0" * 8),  # a short Begin: has no time, but starts a transaction
        (8, _relation(11, "other", "orders", cols)),
        (9, b"I" + struct.pack(">I", 11) + b"N" + _tuple(["12", "5.00", "PAID"])),
        (10, _relation(9, "public", "orders", cols + ["channel"])),
        (11, b"I" + struct.pack(">I", 9) + b"N" + _tuple(["13", "20.00", "NEW", "wëb"])),
    ]
    t = ts("2026-04-29 00:00:00.200000")
    raw = spark.createDataFrame([("cq", s, v, t) for s, v in frames] + [("cq", 4, frames[3][1], t)], PGOUTPUT_FRAMES)
    times = {r.seq: u(r.commit_ts) for r in pgoutput.commit_times(raw).collect()}
    assert times[1] is None and times[2] == ts("2026-04-29 00:00:00.123456") and times[8] == times[2]
    changes = {r.seq: r for r in pgoutput.decode_changes(raw).collect()}
    assert set(changes) == {4, 5, 6, 11}
    assert changes[5].unchanged == ["amount"] and changes[5].amount is None and changes[5].status == "SHIPPED"
    assert changes[6].op == "DELETE" and changes[6].order_id == 10
    assert [changes[s].ordinal for s in (4, 5, 6, 11)] == [0, 1, 2, 1]
    assert changes[11].channel == "wëb"
    obs = pgoutput.observations(raw).collect()
    notes = sorted((r.source_event_id, r.notes) for r in obs)
    assert notes == [("10", "drasi filtered [high-value-orders]"), ("10", "drasi sink webhook"),
                     ("10", "drasi sink webhook"), ("13", "drasi sink webhook")]
    rels = pgoutput.relations(raw).orderBy("seq").collect()
    assert [r.valid_to_seq for r in rels if r.rel_id == 9] == [10, None]
    assert sorted(r.reason for r in pgoutput.rejects(raw).collect()) == ["short_begin", "unknown_relation"]


def test_customer_changes_and_publication_filter(spark):
    def env(op, after=None, before=None, table="customers", source_ms=1777420800123, wrap=False):
        e = {"op": op, "ts_ms": 1777420800150, "before": before, "after": after,
             "source": {"ts_ms": source_ms, "schema": "public", "table": table} if source_ms else None}
        return json.dumps({"schema": {}, "payload": e} if wrap else e).encode()

    cust = {"id": 4, "external_customer_id": "ext-4", "email": " Mixed@Case.io ", "full_name": "Zoë  Ünïcode",
            "tier": "VIP", "created_at": "2026-04-29T00:00:00Z", "updated_at": "2026-04-29T00:00:01.5Z"}
    t = ts("2026-04-29 00:00:00.200")
    topic = "shopdb.public.customers"
    rows = [
        (None, env("r", cust), topic, 0, 1, t, 0, t),
        (None, env("r", cust), topic, 0, 1, ts("2026-04-29 00:00:09"), 0, ts("2026-04-29 00:00:09")),  # a later copy
        (None, env("u", {**cust, "tier": "STANDARD"}, wrap=True), topic, 0, 2, t, 0, t),
        (None, env("d", None, before={"id": 4}, source_ms=None), topic, 1, 1, t, 0, t),
        (None, None, topic, 1, 2, t, 0, t),                                                         # tombstone
        (None, env("c", {"id": 9, "status": "NEW"}, table="orders"), "shopdb.public.orders", 0, 1, t, 0, t),
        (None, env("c", {"id": 10}, table="Orders"), "shopdb.public.orders", 0, 2, t, 0, t),        # case differs
    ]
    recs = spark.createDataFrame(rows, DEBEZIUM_RECORDS)
    got = {(r.partition, r.offset): r for r in debezium.decode_customer_changes(recs).collect()}
    assert set(got) == {(0, 1), (0, 2), (1, 1)}
    assert got[(0, 1)].op == "INSERT" and got[(0, 1)].email == " Mixed@Case.io "
    assert got[(0, 1)].full_name == "Zoë  Ünïcode" and got[(0, 2)].tier == "STANDARD"
    assert u(got[(0, 1)].updated_at) == ts("2026-04-29 00:00:01.5")
    assert u(got[(0, 1)].commit_ts) == ts("2026-04-29 00:00:00.123")
    assert got[(1, 1)].op == "DELETE" and got[(1, 1)].customer_id == 4 and got[(1, 1)].email is None
    assert got[(1, 1)].commit_ts is None

    pubs = spark.createDataFrame([("orders_pub", False), ("orders_customers_pub", False), ("all_pub", True)],
                                 "pubname string, puballtables boolean")
    members = spark.createDataFrame(
        [("orders_pub", "public", "orders"), ("orders_customers_pub", "public", "orders"),
         ("orders_customers_pub", "public", "customers")],
        "pubname string, schemaname string, tablename string",
    )

    def kept(pub):
        return {(r.topic, r.partition, r.offset) for r in debezium.published_changes(recs, pubs, members, pub).collect()}

    assert kept("orders_pub") == {("shopdb.public.orders", 0, 1)}
    assert kept("orders_customers_pub") == {("shopdb.public.orders", 0, 1), (topic, 0, 1), (topic, 0, 2)}
    assert kept("all_pub") == kept("orders_customers_pub") | {("shopdb.public.orders", 0, 2)}


# Texts made up for the test: each with whether it is one JSON object.
TEXTS = [
    ('{"change":[]}', True), ('{"change":{}}', True), ('{"change":"x"}', True), ("{}", True), ('  {"xid":1}\n', True),
    ('{"change":null}', True), ('{"change":[5,{"kind":"insert"}]}', True), ('{"change":[]} junk', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a":1}] }', False), ("[]", False), ("[{}]", False), ("5", False), ("null", False),
    ('"a"', False), ("", False), ("{'a':1}", False), ('{"change":[{"kind":"ins', False),
]


def test_only_json_objects_are_valid_messages(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    spark.createDataFrame([("s", i, text, at) for i, (text, _) in enumerate(TEXTS)], "stream_id string, seq bigint, value string, observed_at timestamp").write.parquet(
        f"{tmp_path}/wal2json_log.parquet")
    assert batch.decode_wal2json_changes(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    refused = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {(r["seq"], r["value"], r["reason"]) for r in refused} == {(i, t, "invalid_json") for i, (t, good) in enumerate(TEXTS) if not good}
    records = spark.createDataFrame([("shopdb.public.orders", 0, i, text.encode(), at) for i, (text, _) in enumerate(TEXTS)],
                                    "topic string, partition int, offset bigint, value binary, observed_at timestamp")
    assert {r["offset"] for r in debezium.rejects(records).collect()} == {i for i, (_, good) in enumerate(TEXTS) if not good}


def test_customer_changes_match_plain_python(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    first: dict = {}
    for r in read_table(spark, sf, "wal2json_customer_log").collect():
        key = (r["stream_id"], r["seq"])
        if key not in first or r["observed_at"] < first[key]["observed_at"]:
            first[key] = r
    expected = {}
    for key, r in first.items():
        try:
            message = json.loads(r["value"])
        except ValueError:
            continue
        for ordinal, item in enumerate(message.get("change") or []):
            if (item.get("schema"), item.get("table")) == ("public", "customers"):
                row = dict(zip(item.get("columnnames", []), item.get("columnvalues", []))) if item["kind"] != "delete" else {}
                old = item.get("oldkeys") or {}
                row_id = dict(zip(old["keynames"], old["keyvalues"]))["id"] if item["kind"] == "delete" else row.get("id")
                expected[(*key, ordinal)] = (item["kind"].upper(), row_id, *(row.get(c) for c in ("external_customer_id", "email", "full_name", "tier")))
    rows = batch.decode_customer_wal2json(spark, sf).collect()
    got = {(r["stream_id"], r["seq"], r["ordinal"]): (r["op"], r["customer_id"], r["external_customer_id"], r["email"], r["full_name"], r["tier"])
           for r in rows if r["source"] == "wal2json"}
    assert got == expected and len(got) > 100
    frames = [r for r in rows if r["source"] == "pgoutput"]
    assert len({(r["stream_id"], r["seq"], r["ordinal"]) for r in frames}) == len(frames) > 10
    assert all(r["customer_id"] is not None for r in frames) and any(r["email"] for r in frames)
