"""Run tagging against a brute-force search over made-up runs and observations."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from logtide.operators import  runs
from logtide.sources import read_table
from logtide.streaming import aggregates
from tests.test_streaming import land, stream_dir

T0 = dt.datetime(2026, 3, 1)


def brute_force(obs, runs):
    out = {}
    for oid, run_id, approach, at in obs:
        if run_id is not None or at is None or approach is None:
            out[oid] = run_id
            continue
        cands = [(s, rid) for rid, a, s, e in runs if a == approach and e is not None and s <= at < e]
        out[oid] = min(cands)[1] if cands else None
    return out


def mean(values):
    return sum(values) / len(values) if values else None


def test_load_sessions_match_brute_force_for_any_split(spark, tmp_path):
    stored = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "benchmark_events")
    # Made-up observations: exactly a gap apart, just over it, and a late one that joins two sessions.
    at = lambda seconds: dt.datetime(2026, 4, 1) + dt.timedelta(seconds=seconds)
    made = [(10**9 + i, None, "made", "1", None, at(s), ms, None, None, None) for i, (s, ms) in enumerate(
        [(0, 1.0), (10, None), (20.000001, 3.0), (40, 5.0), (40, 5.0), (55, 6.0), (47.5, 8.0)])]
    everything = stored.unionByName(spark.createDataFrame(made, stored.schema))
    parts = land(spark, everything, "id", 3, f"{tmp_path}/parts")
    for landed in (parts[:2], parts[2:]):
        stream_dir(landed, f"{tmp_path}/landed")
        found = aggregates.streaming_sessions(spark, f"{tmp_path}/landed", f"{tmp_path}/rows", f"{tmp_path}/ckpt", max_files_per_trigger=1)
    want: list[list] = []
    for r in sorted(everything.collect(), key=lambda r: (r["approach"], r["observed_at"])):
        last = want[-1][-1] if want else None
        if last is None or last["approach"] != r["approach"] or r["observed_at"] - last["observed_at"] > dt.timedelta(seconds=10):
            want.append([])
        want[-1].append(r)
    got = {(r["approach"], r["started_at"]): r for r in found.collect()}
    assert len(got) == len(want) and sum(r["events"] for r in got.values()) == everything.count()
    assert [len(s) for s in want if s[0]["approach"] == "made"] == [2, 1, 4]
    for rows in want:
        r, ms = got[rows[0]["approach"], rows[0]["observed_at"]], sorted(x["latency_ms"] for x in rows if x["latency_ms"] is not None)
        seconds = (rows[-1]["observed_at"] - rows[0]["observed_at"]).total_seconds()
        assert (r["ended_at"], r["events"], r["duration_s"]) == (rows[-1]["observed_at"], len(rows), seconds)
        assert r["events_per_s"] == (len(rows) / seconds if seconds else None)
        for name, q in (("median_latency_ms", 0.5), ("p95_latency_ms", 0.95)):
            assert r[name] == (pytest.approx(float(np.quantile(ms, q))) if ms else None)
