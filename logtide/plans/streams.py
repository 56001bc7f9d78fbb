"""Jobs that run streams or several steps, taking ``(spark, tables)``.

Each job works in a fresh folder below the session's checkpoint root
(``spark.checkpoint.dir``), runs its streams until the landed input is
processed (``availableNow``) and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import dashboard, metrics, reports, standing, tables
from logtide.plans import batch
from logtide.schemas import OBSERVATION_COLUMNS
from logtide.session import ensure_utc, work_dir
from logtide.sources import read_table, table_path
from logtide.streaming import aggregates, ingest, observations, parts, reactions, replication, stateful
from logtide.streaming.storage import latest_version, publish_version

SOURCES = {"wal2json": "wal2json_log", "debezium": "debezium_records", "pgoutput": "pgoutput_frames", "webhooks": "webhook_log"}


def _ingest(spark: SparkSession, tables_dir: str, capture: str, run_label: str | None = None) -> DataFrame:
    ensure_utc(spark)
    work = work_dir(spark, f"ingest-{capture}")
    return ingest.run_ingest(
        spark, capture, table_path(tables_dir, SOURCES[capture]), f"{work}/observations", f"{work}/checkpoint",
        run_label=run_label,
    )


def ingest_wal2json(spark: SparkSession, tables_dir: str, run_label: str | None = None) -> DataFrame:
    """Observations appended by the continuous wal2json ingest."""
    return _ingest(spark, tables_dir, "wal2json", run_label)


def ingest_debezium(spark: SparkSession, tables_dir: str, run_label: str | None = None) -> DataFrame:
    """Observations appended by the continuous connector-record ingest."""
    return _ingest(spark, tables_dir, "debezium", run_label)


def ingest_pgoutput(spark: SparkSession, tables_dir: str, run_label: str | None = None) -> DataFrame:
    """Observations appended by the continuous replication-frame ingest."""
    return _ingest(spark, tables_dir, "pgoutput", run_label)


def ingest_webhooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations appended from the reaction sink's request log."""
    return _ingest(spark, tables_dir, "webhooks")


def capture_all_paths(spark: SparkSession, tables_dir: str, run_label: str | None = None) -> DataFrame:
    """All four capture streams appending to one observations table."""
    ensure_utc(spark)
    work = work_dir(spark, "capture-all")
    target = f"{work}/observations"
    queries = [
        ingest.start_ingest(spark, capture, table_path(tables_dir, src), target, f"{work}/checkpoint-{capture}",
                            run_label=run_label if capture != "webhooks" else None)
        for capture, src in SOURCES.items()
    ]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return ingest.read_observations(spark, target)


INGEST_FOR_APPROACH = {"wal2json": "wal2json", "debezium": "debezium", "drasi": "pgoutput"}


def reset_observations(spark: SparkSession, tables_dir: str, approach: str | None = "drasi", folder: str | None = None) -> DataFrame:
    """Clear one approach's rows, or all for None, from the stored observations before a new run; returns what is left.

    Where ``folder`` has no table yet, the recorded observations are stored first.
    """
    ensure_utc(spark)
    folder = folder or work_dir(spark, "observations")
    observations.store(read_table(spark, tables_dir, "benchmark_events"), folder)
    observations.reset(spark, folder, approach)
    return observations.read(spark, folder)


def compact_observations(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Remove the copies that retried writes left in the stored observations, and merge small files; returns the table.

    Where ``folder`` has no table yet, the recorded observations are stored first.
    """
    ensure_utc(spark)
    folder = folder or work_dir(spark, "observations")
    observations.store(read_table(spark, tables_dir, "benchmark_events"), folder)
    observations.compact(spark, folder)
    return observations.read(spark, folder)


def run_scenario(spark: SparkSession, tables_dir: str, approach: str = "wal2json", folder: str | None = None) -> DataFrame:
    """Clear one approach's rows, ingest its log, and summarise its plain rows; the summary is stored below ``folder``."""
    folder = folder or work_dir(spark, f"scenario-{approach}")
    kept = reset_observations(spark, tables_dir, approach, f"{folder}/stored")
    capture = INGEST_FOR_APPROACH[approach]
    captured = ingest.run_ingest(spark, capture, table_path(tables_dir, SOURCES[capture]), f"{folder}/captured", f"{folder}/checkpoint")
    summary = reports.scenario_summary(kept.select(*OBSERVATION_COLUMNS).unionByName(captured), approach, filtered=False)
    summary.write.mode("overwrite").parquet(f"{folder}/summary")
    return spark.read.schema(summary.schema).parquet(f"{folder}/summary")


def streaming_throughput(spark: SparkSession, tables_dir: str, watermark: str | None = None) -> DataFrame:
    """Five-second throughput maintained over the observation stream."""
    ensure_utc(spark)
    work = work_dir(spark, "stream-throughput")
    return aggregates.streaming_throughput(
        spark, table_path(tables_dir, "benchmark_events"), f"{work}/out", f"{work}/checkpoint", watermark=watermark
    )


def streaming_latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency summary maintained over the observation stream."""
    ensure_utc(spark)
    work = work_dir(spark, "stream-latency")
    return aggregates.streaming_latency_summary(
        spark, table_path(tables_dir, "benchmark_events"), f"{work}/out", f"{work}/checkpoint"
    )


def load_sessions(spark: SparkSession, tables_dir: str, max_gap_seconds: float = 10.0) -> DataFrame:
    """Load runs found in the observation stream, for tests whose runs nobody recorded."""
    ensure_utc(spark)
    work = work_dir(spark, "sessions")
    return aggregates.streaming_sessions(
        spark, table_path(tables_dir, "benchmark_events"), f"{work}/rows", f"{work}/checkpoint", max_gap_seconds)


def maintain_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders table kept current by merging each micro-batch of changes."""
    ensure_utc(spark)
    work = work_dir(spark, "orders-table")
    base = tables.base_orders(read_table(spark, tables_dir, "shop_orders"))
    return stateful.maintain_orders(spark, base, table_path(tables_dir, "wal2json_log"), f"{work}/orders", f"{work}/checkpoint")


def replicate_published_tables(spark: SparkSession, tables_dir: str, publication: str = "orders_customers_pub") -> DataFrame:
    """Current rows of every table of a publication, kept as a stream of connector records arrives."""
    ensure_utc(spark)
    work = work_dir(spark, "replicas")
    return replication.replicate(
        spark, table_path(tables_dir, "debezium_records"), read_table(spark, tables_dir, "publications"),
        read_table(spark, tables_dir, "publication_tables"), publication, f"{work}/tables", f"{work}/checkpoint")


def update_orders(spark: SparkSession, tables_dir: str, at: dt.datetime = tables.DEFAULT_LOAD_TIME,
                  folder: str | None = None) -> DataFrame:
    """Apply the status updates found in the change log to the stored orders table.

    ``folder`` holds the table and its quarantine. Where it has no table yet,
    the loaded orders are stored first.
    """
    ensure_utc(spark)
    folder = folder or work_dir(spark, "order-updates")
    root = f"{folder}/orders"
    if latest_version(spark, root) is None:
        part = parts.bucket_of("id")
        parts.write_parts(tables.base_orders(read_table(spark, tables_dir, "shop_orders")).repartition(part), root, 0, part)
        publish_version(spark, root, 0)
    requests = batch.wal2json_changes(spark, tables_dir).where(F.col("op") == "UPDATE").select(
        "stream_id", "seq", "ordinal", "order_id", "status")
    return stateful.update_statuses(spark, root, requests, at, f"{folder}/quarantine")


def run_standing_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing queries over the change feed, two of them added while running."""
    ensure_utc(spark)
    work = work_dir(spark, "standing")
    registry = f"{work}/registry"
    for q in standing.RUNTIME_REGISTRY:
        stateful.register_query(spark, registry, q)
    return stateful.run_standing_queries(
        spark, table_path(tables_dir, "wal2json_log"), registry, f"{work}/results", f"{work}/checkpoint"
    )


def run_reaction_routes(spark: SparkSession, tables_dir: str, base_url: str = standing.DEFAULT_BASE_URL) -> DataFrame:
    """Reactions of the standing queries over the change feed, by the routes registered with them."""
    ensure_utc(spark)
    work = work_dir(spark, "reaction-routes")
    for q in standing.RUNTIME_REGISTRY:
        stateful.register_query(spark, f"{work}/queries", q)
    for r in standing.RUNTIME_ROUTES:
        reactions.register_route(spark, f"{work}/routes", r)
    return reactions.run_reactions(spark, table_path(tables_dir, "wal2json_log"), f"{work}/queries", f"{work}/routes",
                                   f"{work}/results", f"{work}/checkpoint", base_url)


def deliver_reactions(spark: SparkSession, tables_dir: str, sender: standing.Sender | None = None) -> DataFrame:
    """Deliver rendered reactions in per-key order; one outcome per reaction."""
    ensure_utc(spark)
    if sender is None:
        sender = standing.FileSender(f"{work_dir(spark, 'reactions')}/sent")
    return standing.deliver_reactions(batch.render_reactions(spark, tables_dir), sender)


def dashboard_refresh(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Refresh every dashboard dataset from one read of the recent observations.

    The selection is computed once and checkpointed to the shared folder;
    each dataset is written under a fresh work folder. Returns one row per
    dataset with its location and row count.
    """
    ensure_utc(spark)
    work = work_dir(spark, "dashboard")
    sel = dashboard.selection(read_table(spark, tables_dir, "benchmark_events"), **kw).checkpoint()
    datasets = {
        "labels": dashboard.approach_labels(sel),
        "headline": dashboard.headline_metrics(sel),
        "median_latency": dashboard.median_latency_series(sel),
        "throughput": dashboard.throughput_series(sel),
        "payload_size": dashboard.payload_size(sel),
        "raw_samples": dashboard.raw_samples(sel),
    }
    rows = []
    for name, df in datasets.items():
        path = f"{work}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "dataset string, path string, rows bigint")


def benchmark_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed results: latency summary, latest throughput and slot lag.

    One long table of (section, item, metric, value) rows.
    """
    ensure_utc(spark)
    obs = read_table(spark, tables_dir, "benchmark_events")
    lat = reports.latency_summary(obs)
    thr = reports.latest_throughput(obs)
    lag = metrics.slot_lag(read_table(spark, tables_dir, "slot_snapshots"))

    def long(df: DataFrame, section: str, item: F.Column, metrics_cols: list[str]) -> DataFrame:
        casted = df.select(item.alias("item"), *[F.col(c).cast("string").alias(c) for c in metrics_cols])
        return casted.unpivot("item", metrics_cols, "metric", "value").select(F.lit(section).alias("section"), "item", "metric", "value")

    return (
        long(lat, "latency", F.col("approach"), ["total_events", "avg_latency_ms", "p50_latency_ms", "p95_latency_ms", "p99_latency_ms"])
        .unionByName(long(thr, "throughput", F.concat_ws(" ", F.col("rn").cast("string"), F.col("approach"), F.col("window_start").cast("string")), ["events_in_window"]))
        .unionByName(long(lag, "slot_lag", F.concat_ws("/", "instance", "slot_name"), ["retained_bytes", "retained_pretty", "active", "over_cap"]))
    )
