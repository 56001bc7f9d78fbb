"""Table loading and log replay against plain Python versions of their rules.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from logtide.plans import batch
from logtide.streaming.storage import latest_version

AT = dt.datetime(2026, 3, 9)
T0 = dt.datetime(2026, 3, 1)
ORDER_SCHEMA = ("id bigint, customer_id string, amount decimal(12,2), currency string, status string, "
                "created_at timestamp, updated_at timestamp")
CHANGE_SCHEMA = ("stream_id string, seq bigint, ordinal int, op string, order_id bigint, customer_id string, "
                 "amount decimal(12,2), currency string, status string, created_at timestamp, updated_at timestamp, "
                 "channel string, commit_ts timestamp")
STATUSES = {"NEW", "PAID", "SHIPPED", "CANCELLED"}


def expected_load(raw):
    """Defaults, rules and the key check, as stated for the orders table."""
    rows = set()
    for r in raw:
        i, cust, amt, cur, st, ca, ua = r
        rows.add((i, cust, amt, "USD" if cur is None else cur, st, ca or AT, ua or AT))
    valid = [r for r in rows if r[1] is not None and r[2] is not None and r[2] > 0 and r[4] in STATUSES
             and len(r[3]) <= 3]
    by_id = {}
    for r in valid:
        by_id.setdefault(r[0], []).append(r)
    kept = [r for r in valid if r[0] is None or len(by_id[r[0]]) == 1]
    return sorted(((r[0],) + (r[1], r[2], r[3].ljust(3)) + r[4:] for r in kept), key=str)


RAW = [
    (1, "c1", Decimal("10.00"), None, "NEW", None, None),
    (1, "c1", Decimal("10.00"), None, "NEW", None, None),           # exact repeat counts once
    (2, "c2", Decimal("5.00"), "EUR", "PAID", T0, T0),
    (2, "c2", Decimal("6.00"), "EUR", "PAID", T0, T0),              # key conflict: both rejected
    (3, None, Decimal("5.00"), "USD", "NEW", T0, T0),               # no customer
    (4, "c4", Decimal("0.00"), "USD", "NEW", T0, T0),               # amount not positive
    (5, "c5", Decimal("7.00"), "USD", "paid", T0, T0),              # case matters
    (6, "c6", Decimal("7.00"), "USDX", "NEW", T0, T0),              # currency too long
    (7, "c7", Decimal("7.00"), "Y", "SHIPPED", T0, T0),             # padded to 3
    (None, "c8", Decimal("1.00"), "USD", "NEW", T0, T0),            # gets a new id
    (None, "c9", Decimal("2.00"), "USD", " NEW", T0, T0),           # spaces matter
    (None, "c10", Decimal("3.00"), None, "CANCELLED", T0, None),
]


def replay(base, changes, as_of=None):
    """Sequential replay: changes in (seq, ordinal) order per id onto the base."""
    table = {r[0]: r + (None,) for r in base}
    times, last_seen = {}, {}
    for c in sorted(changes, key=lambda c: (c[0], c[1])):
        stream, seq, ts = c[0], c[1], c[12]
        if (stream, seq) not in times:
            prior = last_seen.get(stream)
            times[(stream, seq)] = ts if ts is not None else prior
            if ts is not None:
                last_seen[stream] = max(ts, prior) if prior else ts
    for c in sorted(changes, key=lambda c: (c[1], c[2])):
        if c[4] is None:
            continue
        eff = times[(c[0], c[1])]
        if as_of is not None and eff is not None and eff > as_of:
            continue
        if c[3] == "DELETE":
            table.pop(c[4], None)
        else:
            table[c[4]] = (c[4],) + c[5:12]
    return sorted(table.values(), key=str)


BASE = [
    (1, "c1", Decimal("10.00"), "USD", "NEW", T0, T0),
    (2, "c2", Decimal("20.00"), "USD", "NEW", T0, T0),
    (3, "c3", Decimal("30.00"), "USD", "PAID", T0, T0),
]


def ch(seq, ordinal, op, oid, status=None, amount=None, ts=None, channel=None):
    return ("s", seq, ordinal, op, oid, "c" if op != "DELETE" else None, amount, "USD" if op != "DELETE" else None,
            status, None, None, channel, ts)


CHANGES = [
    ch(10, 0, "UPDATE", 1, "PAID", Decimal("10.00"), T0 + dt.timedelta(days=1), "web"),
    ch(10, 1, "UPDATE", 9, "NEW", Decimal("1.00"), T0 + dt.timedelta(days=1)),        # update of a missing id inserts
    ch(11, 0, "DELETE", 2, ts=T0 + dt.timedelta(days=2)),
    ch(12, 0, "INSERT", 2, "NEW", Decimal("2.00"), T0 + dt.timedelta(days=3)),         # re-inserted after delete
    ch(13, 0, "UPDATE", 1, "SHIPPED", None, None),                                     # untimed: takes day 3
    ch(14, 0, "UPDATE", 3, None, None, T0 + dt.timedelta(days=6)),                     # NULL cells stay NULL
    ch(15, 0, "UPDATE", None, "PAID", Decimal("3.00"), T0 + dt.timedelta(days=6)),     # no order id: ignored
]


def test_replay_job_writes_a_new_version(spark, sf001, tmp_path):
    target = str(tmp_path / "orders")
    first = batch.replay_orders_snapshot(spark, sf001, target=target)
    second = batch.replay_orders_snapshot(spark, sf001, target=target)
    assert latest_version(spark, target) == 2
    assert first.count() == second.count() == batch.orders_snapshot(spark, sf001).count()


def history(changes):
    """Per order, changes in (seq, ordinal) order."""
    per = {}
    for c in sorted(changes, key=lambda c: (c[1], c[2])):
        if c[4] is not None:
            per.setdefault(c[4], []).append(c)
    return per


MORE = CHANGES + [
    ch(16, 0, "UPDATE", 1, "SHIPPED", Decimal("11.00"), T0 + dt.timedelta(days=7)),   # same status again
    ch(16, 1, "UPDATE", 1, None, Decimal("11.00"), T0 + dt.timedelta(days=7)),        # NULL status
    ch(17, 0, "UPDATE", 1, "CANCELLED", Decimal("11.00"), T0 + dt.timedelta(days=8)),
    ch(18, 0, "INSERT", 8, "NEW", Decimal("8.00"), None),
]


def test_current_matches_follow_predicates(spark):
    from logtide.operators import standing

    rows = replay(BASE, MORE) + [(40, "c", Decimal("500.00"), "USD", "PAID", T0, T0, None),
                                 (41, "c", None, "USD", "PAID", T0, T0, None),
                                 (42, "c", Decimal("250.00"), "USD", "paid", T0, T0, None)]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA + ", channel string")
    preds = {
        "all-orders": lambda a, s: True,
        "high-value-orders": lambda a, s: a is not None and a >= 500 and s in ("PAID", "SHIPPED"),
        "cancelled-orders": lambda a, s: s == "CANCELLED",
        "rush-orders": lambda a, s: a is not None and a >= 200 and s == "PAID",
    }
    want = {(q, r[0]) for q, p in preds.items() for r in rows if p(r[2], r[4])}
    got = {(r.query_id, r.order_id) for r in standing.current_matches(orders).collect()}
    assert got == want
