"""The full record of benchmark runs, joined from the observations and the monitoring history.

A run is a window of time, and the series are long. So windows are cut into
hours, and rows meet the runs of their own hour only: an equi-join with many
keys, which a run that spans all sessions does not turn into one task. Runs may
overlap; each counts all rows in its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators import metrics, reports

# The replication slot that each capture approach reads from.
SLOTS = {"wal2json": "w2j_capture", "debezium": "dbz_capture", "drasi": "cq_capture"}

RECORD_COLUMNS = [
    "run_id", "approach", "stage", "started_at", "ended_at", "locust_users", "locust_spawn_rate", "notes", "events", "median_latency_ms",
    "p95_latency_ms", "duration_s", "events_per_s", "max_retained_bytes", "avg_cpu_busy_pct", "avg_net_rx", "avg_net_tx",
]


def in_windows(series: DataFrame, at: str, runs: DataFrame) -> DataFrame:
    """Each row of ``series`` once per run with ``started_at <= at < ended_at``, with its run_id and approach as run_approach.

    Runs that have not ended have no window.
    """
    hour = lambda c: F.floor(F.unix_micros(c) / reports.RUN_BIN_MICROS)
    span = series.agg(F.min(at).alias("lo"), F.max(at).alias("hi")).first()
    # A window far longer than the series gets no hours outside of it.
    first, last = F.greatest("started_at", F.lit(span["lo"]).cast("timestamp")), F.least("ended_at", F.lit(span["hi"]).cast("timestamp"))
    windows = runs.where(F.col("ended_at").isNotNull() & (first <= last)).select(
        "run_id", F.col("approach").alias("run_approach"), F.col("started_at").alias("__from"), F.col("ended_at").alias("__to"),
        F.explode(F.sequence(hour(first), hour(last))).alias("__hour"))
    inside = (hour(F.col(at)) == F.col("__hour")) & (F.col("__from") <= F.col(at)) & (F.col(at) < F.col("__to"))
    return series.join(windows, inside).drop("__from", "__to", "__hour")


def run_records(obs: DataFrame, runs: DataFrame, polls: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per run: its setup, events, latency and throughput, and what the databases did meanwhile.

    Observations without a run count for the run of their approach that covers
    them. The peak of the retained log is that of the approach's own slot, over
    all databases; processor and network load are means over the evaluation
    times in the window.
    """
    slot = F.lit(None).cast("string")
    for approach, name in SLOTS.items():
        slot = F.when(F.col("run_approach") == approach, name).otherwise(slot)
    retained = polls.where(F.col("slot_name").isin(list(SLOTS.values()))).select("ts", "slot_name", metrics.retained_bytes().alias("retained"))
    peaks = in_windows(retained, "ts", runs).where(F.col("slot_name") == slot).groupBy("run_id").agg(
        F.max("retained").alias("max_retained_bytes"))
    busy = in_windows(metrics.cpu_usage(samples), "t", runs).groupBy("run_id").agg(F.avg("cpu_busy_pct").alias("avg_cpu_busy_pct"))
    net = in_windows(metrics.counter_rates(samples, panels=("net_rx", "net_tx")), "t", runs).groupBy("run_id").agg(
        *[F.avg(F.when(F.col("panel") == p, F.col("rate"))).alias(f"avg_{p}") for p in ("net_rx", "net_tx")])
    out = runs.join(reports.run_summary(reports.tag_runs(obs, runs), runs).drop("approach", "stage"), "run_id")
    for part in (peaks, busy, net):
        out = out.join(part, "run_id", "left")
    return out.select(*RECORD_COLUMNS)
