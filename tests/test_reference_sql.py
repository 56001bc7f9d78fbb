"""Reports compared with independent SQL over the same tables (DuckDB)."""

import pandas as pd
import pytest
from logtide.plans import batch


def test_filtered_and_plain_rows_per_approach(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/benchmark_events.parquet")
    rows["filtered"] = rows["notes"].map(lambda n: None if n is None else "filtered" in n)
    counts = {r["approach"]: r for r in batch.filter_counts(spark, sf001).collect()}
    compared = {r["approach"]: r for r in batch.compare_approaches(spark, sf001).collect()}
    assert set(counts) == set(compared) == set(rows["approach"])
    for approach, own in rows.groupby("approach"):
        filtered, plain = own[own["filtered"] == True], own[own["filtered"] == False]
        assert tuple(counts[approach]) == (approach, len(own), len(filtered), len(plain))
        got = compared[approach]
        assert tuple(got)[1:4] == (len(plain), len(filtered), len(own))
        assert got["avg_ms"] == pytest.approx(plain["latency_ms"].mean(), abs=0.0051)
        for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert got[name] == pytest.approx(own["latency_ms"].quantile(q), abs=0.0051)
