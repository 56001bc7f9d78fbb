"""Reports that watch over captures and deliveries: latency bands, stalled consumers, retried reactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.ordered import neighbours

LATENCY_EDGES = (0, 5, 10, 25, 50, 100, 250, 500, 1000, 5000, 10000, 60000)

LATENCY_HISTOGRAM_SQL = """
WITH edges AS (SELECT [0, 5, 10, 25, 50, 100, 250, 500, 1000, 5000, 10000, 60000] AS e),
bands AS (SELECT unnest(range(13)) AS band)
SELECT a.approach, CAST(b.band AS INT) AS band,
       CAST(CASE WHEN b.band > 0 THEN e[b.band] END AS DOUBLE) AS lower_ms,
       CAST(CASE WHEN b.band < 12 THEN e[b.band + 1] END AS DOUBLE) AS upper_ms,
       (SELECT count(*) FROM benchmark_events o WHERE o.approach = a.approach AND o.latency_ms IS NOT NULL
        AND len(list_filter(e, lambda x: x <= o.latency_ms)) = b.band) AS events
FROM (SELECT DISTINCT approach FROM benchmark_events WHERE latency_ms IS NOT NULL) a, bands b, edges
"""

OBSERVATION_GAPS_SQL = """
WITH runs AS (SELECT * FROM benchmark_runs WHERE ended_at > started_at),
points AS (
  SELECT run_id, started_at AS seen FROM runs UNION SELECT run_id, ended_at FROM runs
  UNION SELECT r.run_id, o.observed_at FROM runs r JOIN benchmark_events o
    ON o.approach = r.approach AND o.observed_at BETWEEN r.started_at AND r.ended_at),
pairs AS (SELECT run_id, seen, lead(seen) OVER (PARTITION BY run_id ORDER BY seen) AS next_seen FROM points)
SELECT run_id, approach, stage, seen AS gap_start, next_seen AS gap_end,
       (epoch_us(next_seen) - epoch_us(seen)) / 1e6 AS gap_s
FROM pairs JOIN runs USING (run_id) WHERE epoch_us(next_seen) - epoch_us(seen) > 5000000
"""

DELIVERY_RETRIES_SQL = """
WITH tries AS (SELECT DISTINCT * FROM reaction_deliveries),
reactions AS (
  SELECT query_id, url, reaction_id, count(*) AS n, count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok
  FROM tries GROUP BY ALL)
SELECT query_id, url, count(*) AS reactions, CAST(sum(n) AS BIGINT) AS attempts, CAST(sum(n - ok) AS BIGINT) AS failures,
       count(*) FILTER (WHERE n > 1) AS retried, count(*) FILTER (WHERE ok > 0) AS delivered,
       count(*) FILTER (WHERE ok = 0) AS undelivered, max(n) AS max_attempts
FROM reactions GROUP BY ALL
"""


def latency_histogram(observations: DataFrame, edges: Sequence[float] = LATENCY_EDGES) -> DataFrame:
    """Observations per approach and latency band, empty bands included.

    A latency on an edge belongs to the band above it. All bands are counted
    in one pass with one row per approach.
    """
    latency = F.col("latency_ms")
    limits = [None, *edges, None]
    inside = [F.lit(True) if lo is None else latency >= lo for lo in limits[:-1]]
    below = [F.lit(True) if hi is None else latency < hi for hi in limits[1:]]
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.lit(lo).cast("double").alias("lower_ms"), F.lit(hi).cast("double").alias("upper_ms"),
                 F.count_if(a & b).alias("events"))
        for i, (lo, hi, a, b) in enumerate(zip(limits[:-1], limits[1:], inside, below))])
    counted = observations.where(latency.isNotNull()).groupBy("approach").agg(bands.alias("bands"))
    return counted.select("approach", F.inline("bands"))


def observation_gaps(observations: DataFrame, runs: DataFrame, max_gap: float = 5.0) -> DataFrame:
    """Intervals of a run longer than ``max_gap`` seconds in which its approach observed nothing.

    A slow start and an early stop count. Runs and observations meet by
    approach and hour, and the instants of a run are scanned in chunks, so a
    run with most of the observations still spreads over many tasks.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    timed = runs.where("ended_at > started_at").select("run_id", "approach", "stage", "started_at", "ended_at")
    spread = timed.withColumn("hour", F.explode(F.sequence(hour("started_at"), hour("ended_at"))))
    seen = observations.select("approach", "observed_at", hour("observed_at").alias("hour")).distinct()
    within = spread.join(seen, ["approach", "hour"]).where(F.col("observed_at").between(F.col("started_at"), F.col("ended_at")))
    ends = timed.select("run_id", F.explode(F.array("started_at", "ended_at")).alias("gap_start"))
    points = within.select("run_id", F.col("observed_at").alias("gap_start")).unionByName(ends).distinct()
    linked = neighbours(points, ["run_id"], ["gap_start"], ["gap_start"], prev=None, nxt="after")
    gaps = linked.select("run_id", "gap_start", F.col("after.gap_start").alias("gap_end")).withColumn(
        "gap_s", (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6).where(F.col("gap_s") > max_gap)
    return gaps.join(timed, "run_id").select("run_id", "approach", "stage", "gap_start", "gap_end", "gap_s")


def delivery_retries(deliveries: DataFrame) -> DataFrame:
    """Attempts, failures and final outcome of reactions per route.

    Attempts are counted, as the sender's own numbers may skip or restart, and
    one that was logged twice counts once.
    """
    success = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    reactions = deliveries.distinct().groupBy("query_id", "url", "reaction_id").agg(
        F.count("*").alias("n"), F.count_if(success).alias("ok"))
    return reactions.groupBy("query_id", "url").agg(
        F.count("*").alias("reactions"), F.sum("n").alias("attempts"), F.sum(F.col("n") - F.col("ok")).alias("failures"),
        F.count_if(F.col("n") > 1).alias("retried"), F.count_if(F.col("ok") > 0).alias("delivered"),
        F.count_if(F.col("ok") == 0).alias("undelivered"), F.max("n").alias("max_attempts"))
