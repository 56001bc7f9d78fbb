"""Streaming reports over the observations table.

Both use Spark's own state store for their aggregation state and a
checkpoint for progress, so a restart resumes without double counting.
They run in update mode: each micro-batch writes only the keys whose totals
changed, with their new totals, into its own batch folder (overwritten on
replay), so a batch costs what it touched, not the whole state. The current
result is the newest total per key over those folders.
The latency summary keeps counts per (approach, latency value) rather than
every value of an approach in one aggregation buffer: the state is spread
over all shuffle partitions and the result is summarised with the
distributed percentile operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import PG_EPOCH_MICROS, round_half_away
from logtide.operators.quantiles import weighted_percentiles
from logtide.operators.reports import load_sessions
from logtide.schemas import BENCHMARK_EVENTS
from logtide.sources import read_stream
from logtide.streaming.storage import batch_path, path_exists


def _current_totals(spark: SparkSession, root: str, keys: list[str], value: str) -> DataFrame:
    """Newest total per key over the batch folders written in update mode."""
    updates = spark.read.parquet(root)
    return updates.groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


def _write_updates(out: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_path(out, batch_id))

    return write


def _run(query_writer) -> None:
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def streaming_throughput(spark: SparkSession, source: str, out: str, checkpoint: str,
                         width_seconds: int = 5, watermark: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per approach and bucket, maintained over the observation stream.

    Each micro-batch writes the buckets it changed to its own folder; the
    newest total per bucket is the answer. With ``watermark`` set, state for
    buckets older than the watermark is finalised and late rows are dropped.
    """
    stream = read_stream(spark, source, "benchmark_events", max_files_per_trigger)
    if watermark:
        stream = stream.withWatermark("observed_at", watermark)
    # A window of the event time itself keeps the watermark; buckets count from 2000-01-01.
    start = f"{PG_EPOCH_MICROS // 1_000_000 % width_seconds} seconds"
    bucket = F.window("observed_at", f"{width_seconds} seconds", startTime=start).alias("bucket")
    counts = stream.groupBy("approach", bucket).agg(F.count(F.lit(1)).alias("events_in_window")).select(
        "approach", F.col("bucket.start").alias("window_start"), "events_in_window"
    )

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_write_updates(out)))
    if not path_exists(spark, out):
        return spark.createDataFrame([], "approach string, window_start timestamp, events_in_window bigint")
    return _current_totals(spark, out, ["approach", "window_start"], "events_in_window").select(
        "approach", "window_start", "events_in_window"
    )


def streaming_latency_summary(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Latency summary per approach maintained over the observation stream."""
    stream = read_stream(spark, source, "benchmark_events", max_files_per_trigger)
    counts = stream.where(F.col("latency_ms").isNotNull()).groupBy("approach", "latency_ms").agg(
        F.count(F.lit(1)).alias("n")
    )

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_write_updates(out)))
    if not path_exists(spark, out):
        return summarise_counts(spark.createDataFrame([], "approach string, latency_ms double, n bigint"))
    return summarise_counts(_current_totals(spark, out, ["approach", "latency_ms"], "n"))


def summarise_counts(counts: DataFrame) -> DataFrame:
    """Latency summary from (approach, latency_ms, n) counts."""
    totals = counts.groupBy("approach").agg(
        F.sum("n").alias("total_events"),
        (F.sum(F.col("latency_ms") * F.col("n")) / F.sum("n")).alias("avg_latency_ms"),
    )
    pct = weighted_percentiles(
        counts, ["approach"], "latency_ms", "n", (0.5, 0.95, 0.99), ["p50_latency_ms", "p95_latency_ms", "p99_latency_ms"]
    ).drop("n")
    out = totals.join(pct, "approach", "left")
    for c in ["avg_latency_ms", "p50_latency_ms", "p95_latency_ms", "p99_latency_ms"]:
        out = out.withColumn(c, round_half_away(F.col(c), 2))
    return out.select("approach", F.col("total_events").cast("long"), "avg_latency_ms", "p50_latency_ms", "p95_latency_ms", "p99_latency_ms")


def streaming_sessions(spark: SparkSession, source: str, root: str, checkpoint: str, max_gap_seconds: float = 10.0,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Load sessions found in the observation stream.

    A late observation can join two sessions, so none is ever final. The stream
    keeps the three columns that sessions need, in a folder per micro-batch that
    a replay overwrites, and the sessions are found when they are asked for.
    """
    columns = ["approach", "observed_at", "latency_ms"]
    stream = read_stream(spark, source, "benchmark_events", max_files_per_trigger).select(*columns)
    q = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(batch_path(root, bid)))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    kept = spark.read.parquet(root) if path_exists(spark, root) else spark.createDataFrame([], BENCHMARK_EVENTS)
    return load_sessions(kept.select(*columns), max_gap_seconds)
