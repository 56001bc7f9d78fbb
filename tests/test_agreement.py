"""Cross-path comparisons against Python counting over the decoded logs."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from logtide.operators import debezium, pgoutput, wal2json
from logtide.plans import batch
from logtide.sources import read_table


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def ms(ts):
    return None if ts is None else ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def test_cross_format_agreement_matches_counting(spark, sf):
    counts = defaultdict(Counter)
    for name, job in (("w", batch.decode_wal2json_changes), ("d", batch.decode_debezium_changes),
                      ("p", batch.decode_pgoutput_changes)):
        for r in job(spark, sf).select("order_id", "op", "commit_ts", "status", "amount").collect():
            counts[(r.order_id, r.op, ms(r.commit_ts), r.status, r.amount)][name] += 1
    want = {k: (c["w"], c["d"], c["p"]) for k, c in counts.items() if len({c["w"], c["d"], c["p"]}) > 1}
    got = {(r.order_id, r.op, r.commit_ms, r.status, r.amount): (r.n_wal2json, r.n_debezium, r.n_pgoutput)
           for r in batch.cross_format_agreement(spark, sf).collect()}
    assert got == want


def test_paired_latency_matches_counting(spark, sf):
    sums = defaultdict(lambda: defaultdict(list))
    for obs in (wal2json.observations(read_table(spark, sf, "wal2json_log")),
                debezium.observations(read_table(spark, sf, "debezium_records")),
                pgoutput.observations(read_table(spark, sf, "pgoutput_frames"))):
        for r in obs.collect():
            if "filtered" in (r.notes or "") or r.notes is None or r.source_commit_ts is None:
                continue
            if r.source_event_id == "unknown":
                continue
            sums[(r.source_event_id, ms(r.source_commit_ts))][r.approach].append(r.latency_ms)
    want = {}
    for key, by in sums.items():
        means = [sum(v) / len(v) if (v := [x for x in by.get(a, []) if x is not None]) else None
                 for a in ("wal2json", "debezium", "drasi")]
        want[key] = (*means, sum(m is not None for m in means))
    got = {(r.source_event_id, r.commit_ms): (r.wal2json_ms, r.debezium_ms, r.drasi_ms, r.paths)
           for r in batch.paired_latency(spark, sf).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[3] == w[3], k
        for a, b in zip(g[:3], w[:3]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), k
    assert isinstance(next(iter(got))[1], dt.datetime)
