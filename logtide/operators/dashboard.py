"""Datasets of the benchmark dashboard.

The dashboard reads the newest observations of the last day, capped at a
number of rows, and derives its labels, headline figures and series from
that one selection. The cap is applied without a global sort: rows are
counted per second, the cut-off second is found on that small table, and
only the rows of the cut-off second are ranked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import floor_time
from logtide.operators.quantiles import exact_percentiles
from logtide.operators.reports import display_label

DEFAULT_AS_OF = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
ROW_CAP = 200_000


def newest(df: DataFrame, n: int, time_col: str = "observed_at", tie_col: str = "id") -> DataFrame:
    """The ``n`` newest rows by (time, tie) descending, without a global sort."""
    sec = F.floor(F.unix_micros(F.col(time_col)) / F.lit(1_000_000)).cast("long")
    keyed = df.withColumn("__sec", sec)
    per_sec = keyed.groupBy("__sec").agg(F.count(F.lit(1)).alias("__c"))
    # One row per distinct second: small next to the rows themselves.
    w = Window.orderBy(F.desc("__sec")).rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        per_sec.withColumn("__newer", F.coalesce(F.sum("__c").over(w), F.lit(0)))
        .where(F.col("__newer") < n)
        .select("__sec", (F.lit(n) - F.col("__newer")).alias("__room"), "__c")
    )
    kept = keyed.join(cut, on="__sec", how="inner")
    whole = kept.where(F.col("__c") <= F.col("__room"))
    partial = kept.where(F.col("__c") > F.col("__room"))
    wr = Window.partitionBy("__sec").orderBy(F.desc(time_col), F.desc(tie_col))
    partial = partial.withColumn("__rn", F.row_number().over(wr)).where(F.col("__rn") <= F.col("__room")).drop("__rn")
    return whole.unionByName(partial).drop("__sec", "__room", "__c")


def selection(
    obs: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    lookback: dt.timedelta = dt.timedelta(days=1),
    cap: int | None = ROW_CAP,
    selected: list[str] | None = None,
) -> DataFrame:
    """The dashboard input: recent rows, newest ``cap``, labelled, then chosen."""
    since = as_of - lookback
    recent = obs.where(F.col("observed_at") > F.lit(since))
    if cap is not None:
        recent = newest(recent, cap)
    labelled = recent.withColumn("display_approach", display_label())
    if selected is not None:
        labelled = labelled.where(F.col("display_approach").isin(list(selected)))
    return labelled


def recent_observations(obs: DataFrame, **kw) -> DataFrame:
    """Selected observations with their display label (run_id omitted)."""
    return selection(obs, **kw).select(
        "id", "approach", "source_event_id", "source_commit_ts", "observed_at", "latency_ms",
        "payload_bytes", "operation", "notes", "display_approach",
    )


def approach_labels(sel: DataFrame) -> DataFrame:
    """Distinct display labels, numbered in ascending code-point order."""
    labels = sel.select("display_approach").distinct()
    # The label set is tiny (approaches times two), so one partition suffices.
    w = Window.orderBy(F.col("display_approach").cast("binary"))
    return labels.select(F.row_number().over(w).cast("int").alias("rn"), "display_approach")


def headline_metrics(sel: DataFrame) -> DataFrame:
    """One row: selected rows, median and p95 latency (unrounded)."""
    counts = sel.agg(F.count(F.lit(1)).alias("events_observed")).withColumn("__k", F.lit(0))
    pct = exact_percentiles(sel, [], "latency_ms", (0.5, 0.95), ["median_latency_ms", "p95_latency_ms"]).drop("n")
    return counts.join(pct.withColumn("__k", F.lit(0)), on="__k", how="left").select(
        "events_observed", "median_latency_ms", "p95_latency_ms"
    )


def median_latency_series(sel: DataFrame, width_seconds: int = 5) -> DataFrame:
    """Median latency per time bucket (origin 1970) and display label."""
    bucketed = sel.where(F.col("latency_ms").isNotNull()).withColumn(
        "bucket", floor_time(F.col("observed_at"), width_seconds, 0)
    )
    return exact_percentiles(bucketed, ["bucket", "display_approach"], "latency_ms", (0.5,), ["median_latency_ms"]).drop("n")


def throughput_series(sel: DataFrame, width_seconds: int = 5) -> DataFrame:
    """Row count per time bucket (origin 1970) and display label."""
    return sel.groupBy(
        floor_time(F.col("observed_at"), width_seconds, 0).alias("bucket"), "display_approach"
    ).agg(F.count(F.lit(1)).alias("events"))


def payload_size(sel: DataFrame) -> DataFrame:
    """Mean payload bytes per display label; labels with only NULLs drop out."""
    return sel.where(F.col("payload_bytes").isNotNull()).groupBy("display_approach").agg(
        F.avg("payload_bytes").alias("payload_bytes")
    )


def raw_samples(sel: DataFrame, n: int = 200) -> DataFrame:
    """The newest ``n`` selected rows, as the dashboard's raw table shows."""
    return sel.orderBy(F.desc("observed_at"), F.desc("id")).limit(n)


# Reference SQL (DuckDB) of the dashboard datasets with default parameters.
SELECTION_SQL = """
SELECT *, CASE WHEN notes LIKE '%filtered%' THEN approach || '-filtered' ELSE approach END AS display_approach
FROM (SELECT * FROM benchmark_events WHERE observed_at > TIMESTAMPTZ '2026-03-07 00:00:00+00'
      ORDER BY observed_at DESC, id DESC LIMIT 200000)
"""

RECENT_OBSERVATIONS_SQL = f"""
SELECT id, approach, source_event_id, source_commit_ts, observed_at, latency_ms, payload_bytes, operation, notes,
       display_approach FROM ({SELECTION_SQL})
"""

APPROACH_LABELS_SQL = f"""
SELECT row_number() OVER (ORDER BY display_approach) AS rn, display_approach
FROM (SELECT DISTINCT display_approach FROM ({SELECTION_SQL}))
"""

HEADLINE_METRICS_SQL = f"""
SELECT count(*) AS events_observed, quantile_cont(latency_ms, 0.5) AS median_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms FROM ({SELECTION_SQL})
"""

MEDIAN_LATENCY_SERIES_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, observed_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket, display_approach,
       quantile_cont(latency_ms, 0.5) AS median_latency_ms
FROM ({SELECTION_SQL}) WHERE latency_ms IS NOT NULL GROUP BY ALL
"""

THROUGHPUT_SERIES_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, observed_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket, display_approach,
       count(*) AS events
FROM ({SELECTION_SQL}) GROUP BY ALL
"""

PAYLOAD_SIZE_SQL = f"""
SELECT display_approach, avg(payload_bytes) AS payload_bytes
FROM ({SELECTION_SQL}) WHERE payload_bytes IS NOT NULL GROUP BY ALL
"""
