"""Batch jobs: each reads the stored tables below ``tables`` and returns a DataFrame.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding
the ``<name>.parquet`` tables. Parameters keep their documented defaults and
can be passed as keywords.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import dashboard, debezium, metrics, monitoring, pgoutput, replicas, reports, runs, standing, tables, wal2json, webhook
from logtide.operators.ordered import chunk_width
from logtide.operators.quantiles import materialize
from logtide.session import ensure_utc, work_dir
from logtide.sources import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "benchmark_events")


def _log_width(spark: SparkSession, base: str) -> float:
    """Chunk width of the wal2json positions, from a scan of that one column."""
    return chunk_width(_t(spark, base, "wal2json_log").select("seq"), "seq")


# --- decoding -----------------------------------------------------------------

def _quarantined(parsed: DataFrame, refused: Callable[[DataFrame], DataFrame], folder: str | None, name: str) -> DataFrame:
    """Write the input that a decoder refuses to ``folder``/quarantine; return the parsed input, stored so that it is parsed once."""
    parsed = materialize(parsed)
    refused(parsed).write.mode("overwrite").parquet(f"{folder or work_dir(parsed.sparkSession, name)}/quarantine")
    return parsed


def wal2json_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order changes of the wal2json log, for jobs that build on them."""
    return wal2json.decode_changes(_t(spark, tables_dir, "wal2json_log"))


def decode_wal2json_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed order changes decoded from the wal2json log; invalid messages go to a quarantine below ``folder``."""
    messages = wal2json.parse_messages(_t(spark, tables_dir, "wal2json_log"))
    return wal2json.changes_of(_quarantined(messages, wal2json.refused, folder, "wal2json"))


def decode_debezium_changes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed order changes decoded from the connector's Kafka records; invalid ones go to a quarantine below ``folder``."""
    records = debezium.parse_records(_t(spark, tables_dir, "debezium_records"), [debezium.ORDERS_TOPIC])
    return debezium.changes_of(_quarantined(records, debezium.refused, folder, "debezium"))


def decode_customer_wal2json(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed customer changes of the wal2json and replication-frame logs, each log's changes for itself.

    Invalid messages go to a quarantine below ``folder``.
    """
    messages = wal2json.parse_messages(_t(spark, tables_dir, "wal2json_customer_log"))
    changes = wal2json.customer_changes_of(_quarantined(messages, wal2json.refused, folder, "customers"))
    frames = pgoutput.decode_customer_changes(_t(spark, tables_dir, "pgoutput_frames"))
    return changes.withColumn("source", F.lit("wal2json")).unionByName(frames.withColumn("source", F.lit("pgoutput"))).select(
        "source", "stream_id", "seq", "ordinal", "op", "customer_id", "external_customer_id", "email", "full_name", "tier",
        "created_at", "updated_at", "commit_ts", "observed_at", "unchanged")


def decode_pgoutput_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order changes decoded from binary replication frames."""
    return pgoutput.decode_changes(_t(spark, tables_dir, "pgoutput_frames"))


def pgoutput_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned relation registry from Relation frames."""
    return pgoutput.relations(_t(spark, tables_dir, "pgoutput_frames"))


def attach_commit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every replication frame with its transaction's commit time."""
    return pgoutput.commit_times(_t(spark, tables_dir, "pgoutput_frames"))


def customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer changes from the customers topic."""
    return debezium.decode_customer_changes(_t(spark, tables_dir, "debezium_records"))


def capture_published_changes(spark: SparkSession, tables_dir: str, publication: str = "orders_pub") -> DataFrame:
    """Captured records of the tables a publication covers."""
    return debezium.published_changes(
        _t(spark, tables_dir, "debezium_records"), _t(spark, tables_dir, "publications"),
        _t(spark, tables_dir, "publication_tables"), publication,
    )


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each decoder rejects, counted per source and reason."""
    w = wal2json.rejects(_t(spark, tables_dir, "wal2json_log")).select(F.lit("wal2json_log").alias("source"), "reason")
    d = debezium.rejects(_t(spark, tables_dir, "debezium_records")).select(F.lit("debezium_records").alias("source"), "reason")
    p = pgoutput.rejects(_t(spark, tables_dir, "pgoutput_frames")).select(F.lit("pgoutput_frames").alias("source"), "reason")
    h = webhook.rejects(_t(spark, tables_dir, "webhook_log")).select(F.lit("webhook_log").alias("source"), "reason")
    return w.unionByName(d).unionByName(p).unionByName(h).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))


def transaction_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per number of row changes in the wal2json stream."""
    return wal2json.transaction_sizes(_t(spark, tables_dir, "wal2json_log"))


def capture_observations(spark: SparkSession, tables_dir: str, run_label: str | None = None) -> DataFrame:
    """All capture paths' observations, decoded in one batch plan."""
    return (
        wal2json.observations(_t(spark, tables_dir, "wal2json_log"), run_label)
        .unionByName(debezium.observations(_t(spark, tables_dir, "debezium_records"), run_label))
        .unionByName(pgoutput.observations(_t(spark, tables_dir, "pgoutput_frames"), run_label))
        .unionByName(webhook.observations(_t(spark, tables_dir, "webhook_log")))
    )


def capture_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency summary per approach over all decoded capture logs."""
    return reports.latency_summary(capture_observations(spark, tables_dir))


def paired_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each path's latency on the same committed order changes."""
    obs = (
        wal2json.observations(_t(spark, tables_dir, "wal2json_log"))
        .unionByName(debezium.observations(_t(spark, tables_dir, "debezium_records")))
        .unionByName(pgoutput.observations(_t(spark, tables_dir, "pgoutput_frames")))
    )
    return reports.paired_latency(obs)


def head_to_head_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which capture path is faster on the same order changes, for each two paths."""
    return reports.head_to_head(paired_latency(spark, tables_dir))


def fan_out_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain observations plus one tagged copy per matching standing query."""
    return pgoutput.observations(_t(spark, tables_dir, "pgoutput_frames"), queries=pgoutput.FAN_OUT_QUERIES)


def cross_format_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change tuples whose counts differ between the three capture logs."""
    def tuples(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "order_id", "op", F.date_trunc("millisecond", F.col("commit_ts")).alias("commit_ms"), "status", "amount",
            F.lit(name).alias("__fmt"),
        )

    allc = (
        tuples(wal2json_changes(spark, tables_dir), "w")
        .unionByName(tuples(debezium.decode_changes(_t(spark, tables_dir, "debezium_records")), "d"))
        .unionByName(tuples(decode_pgoutput_changes(spark, tables_dir), "p"))
    )
    key = ["order_id", "op", "commit_ms", "status", "amount"]
    # Grouping treats NULLs as equal, as the comparison requires.
    counts = allc.groupBy(*key).agg(
        F.count_if(F.col("__fmt") == "w").alias("n_wal2json"),
        F.count_if(F.col("__fmt") == "d").alias("n_debezium"),
        F.count_if(F.col("__fmt") == "p").alias("n_pgoutput"),
    )
    return counts.where(
        (F.col("n_wal2json") != F.col("n_debezium")) | (F.col("n_debezium") != F.col("n_pgoutput"))
    )


# --- observation reports ------------------------------------------------------

def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and p50/p95/p99 latency per approach."""
    return reports.latency_summary(_obs(spark, tables_dir))


def scenario_summary(spark: SparkSession, tables_dir: str, approach: str = "drasi", filtered: bool | None = None) -> DataFrame:
    """One-row latency summary of one approach."""
    return reports.scenario_summary(_obs(spark, tables_dir), approach, filtered)


def throughput_5s(spark: SparkSession, tables_dir: str, width_seconds: int = 5) -> DataFrame:
    """Events per approach and 5-second bucket."""
    return reports.throughput(_obs(spark, tables_dir), width_seconds)


def latest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirty newest rows of 30-second throughput buckets."""
    return reports.latest_throughput(_obs(spark, tables_dir))


def filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, filtered and plain observations per approach."""
    return reports.filter_counts(_obs(spark, tables_dir))


def filtered_latency(spark: SparkSession, tables_dir: str, approach: str = "drasi") -> DataFrame:
    """Plain against filtered latency for one approach."""
    return reports.filtered_latency(_obs(spark, tables_dir), approach)


def compare_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-by-side comparison of the capture approaches."""
    return reports.compare_approaches(_obs(spark, tables_dir))


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation counts per approach and overall."""
    return reports.event_counts(_obs(spark, tables_dir))


def label_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every observation."""
    return reports.label_approach(_obs(spark, tables_dir))


def latest_per_approach(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest observations of each approach."""
    return reports.latest_per_approach(_obs(spark, tables_dir), n)


def latest_filtered_observations(spark: SparkSession, tables_dir: str, n: int = 10, pattern: str = "%filtered%") -> DataFrame:
    """Newest observations whose notes match a pattern."""
    return reports.latest_filtered_observations(_obs(spark, tables_dir), n, pattern)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, latency and throughput per benchmark run."""
    return reports.run_summary(_obs(spark, tables_dir), _t(spark, tables_dir, "benchmark_runs"))


def benchmark_run_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The full record of every benchmark run, written as a table below ``folder``."""
    records = runs.run_records(
        _obs(spark, tables_dir), _t(spark, tables_dir, "benchmark_runs"), _t(spark, tables_dir, "slot_polls"),
        _t(spark, tables_dir, "metric_history"))
    path = f"{folder or work_dir(spark, 'runs')}/run_records"
    records.coalesce(1).write.mode("overwrite").parquet(path)  # a row per run
    return spark.read.schema(records.schema).parquet(path)


def latency_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency summary per approach and load stage."""
    return reports.latency_by_stage(_obs(spark, tables_dir), _t(spark, tables_dir, "benchmark_runs"))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per approach in fixed latency bands."""
    return monitoring.latency_histogram(_obs(spark, tables_dir))


def observation_gaps(spark: SparkSession, tables_dir: str, max_gap: float = 5.0) -> DataFrame:
    """Intervals of benchmark runs in which the consumer stalled."""
    return monitoring.observation_gaps(_obs(spark, tables_dir), _t(spark, tables_dir, "benchmark_runs"), max_gap)


def delivery_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery attempts, failures and outcomes per reaction route."""
    return monitoring.delivery_retries(_t(spark, tables_dir, "reaction_deliveries"))


def tag_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with missing run ids filled from covering runs."""
    return reports.tag_runs(_obs(spark, tables_dir), _t(spark, tables_dir, "benchmark_runs"))


def detach_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with references to deleted runs cleared."""
    return reports.detach_runs(_obs(spark, tables_dir), _t(spark, tables_dir, "benchmark_runs"))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations stored more than once under different ids."""
    return reports.duplicate_observations(_obs(spark, tables_dir))


def late_observations(spark: SparkSession, tables_dir: str, delay_seconds: float = 600.0) -> DataFrame:
    """Rows written long after newer rows."""
    return reports.late_observations(_obs(spark, tables_dir), delay_seconds)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly approximate latency percentiles per approach."""
    return reports.approx_latency_percentiles(_obs(spark, tables_dir))


def approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per approach and day."""
    return reports.approx_distinct_orders(_obs(spark, tables_dir))


# --- dashboard ----------------------------------------------------------------

def recent_observations(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The dashboard's selection of recent observations."""
    return dashboard.recent_observations(_obs(spark, tables_dir), **kw)


def approach_labels(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Display labels available on the dashboard."""
    kw.pop("selected", None)
    return dashboard.approach_labels(dashboard.selection(_obs(spark, tables_dir), **kw))


def headline_metrics(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Dashboard headline figures."""
    return dashboard.headline_metrics(dashboard.selection(_obs(spark, tables_dir), **kw))


def median_latency_series(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Median latency per 5-second bucket and label."""
    return dashboard.median_latency_series(dashboard.selection(_obs(spark, tables_dir), **kw))


def throughput_series(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Events per 5-second bucket and label."""
    return dashboard.throughput_series(dashboard.selection(_obs(spark, tables_dir), **kw))


def payload_size(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Mean payload size per label."""
    return dashboard.payload_size(dashboard.selection(_obs(spark, tables_dir), **kw))


# --- tables -------------------------------------------------------------------

def _write_load(loaded: DataFrame, rejected: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write a loaded table and, beside it, the rows it refused; return the stored table."""
    folder = folder or work_dir(loaded.sparkSession, name)
    loaded.write.mode("overwrite").parquet(f"{folder}/loaded")
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return loaded.sparkSession.read.schema(loaded.schema).parquet(f"{folder}/loaded")


def load_orders(spark: SparkSession, tables_dir: str, at: dt.datetime = tables.DEFAULT_LOAD_TIME,
                folder: str | None = None) -> DataFrame:
    """Load the raw batch into the orders table, written with its quarantine below ``folder``."""
    return _write_load(*tables.load_orders(_t(spark, tables_dir, "shop_orders"), at), folder, "orders")


def load_customers(spark: SparkSession, tables_dir: str, at: dt.datetime = tables.DEFAULT_LOAD_TIME,
                   folder: str | None = None) -> DataFrame:
    """Load the raw batch into the customers table, written with its quarantine below ``folder``."""
    return _write_load(*tables.load_customers(_t(spark, tables_dir, "shop_customers"), at), folder, "customers")


def orders_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded base orders with every wal2json change applied."""
    base = tables.base_orders(_t(spark, tables_dir, "shop_orders"))
    return tables.apply_changes(base, wal2json_changes(spark, tables_dir))


def replay_orders_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current orders table rebuilt from the base and the change log.

    The snapshot is written as a new version of the versioned table at
    ``target`` (by default a fresh folder below the checkpoint root) and
    returned as read back from there.
    """
    from logtide.session import work_dir
    from logtide.streaming.storage import write_version

    root = target or work_dir(spark, "orders-snapshot")
    return write_version(spark, orders_snapshot(spark, tables_dir), root, {"source": "wal2json_log"})


def orders_as_of(spark: SparkSession, tables_dir: str,
                 as_of: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Orders table as of an instant."""
    base = tables.base_orders(_t(spark, tables_dir, "shop_orders"))
    times = wal2json.message_times(_t(spark, tables_dir, "wal2json_log"))
    return tables.orders_as_of(base, wal2json_changes(spark, tables_dir), as_of, _log_width(spark, tables_dir), times)


def net_order_changes(spark: SparkSession, tables_dir: str, from_ts: dt.datetime = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc),
                      to_ts: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc), folder: str | None = None) -> DataFrame:
    """Net effect on each order between two instants, for tables that are refreshed from time to time; written below ``folder``."""
    base = materialize(tables.base_orders(_t(spark, tables_dir, "shop_orders")))
    messages = materialize(wal2json.parse_messages(_t(spark, tables_dir, "wal2json_log")))
    timed = materialize(tables.message_times(wal2json.changes_of(messages), _log_width(spark, tables_dir), wal2json.times_of(messages)))
    old, new = (tables.apply_changes(base, tables.effective_by(timed, at)) for at in (from_ts, to_ts))
    changes = replicas.net_changes(old, new)
    path = f"{folder or work_dir(spark, 'extract')}/order_changes"
    changes.write.mode("overwrite").parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def replica_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that differ between the tables rebuilt from the three capture logs."""
    base = materialize(tables.base_orders(_t(spark, tables_dir, "shop_orders")))
    return replicas.differences({
        "wal2json": tables.apply_changes(base, wal2json_changes(spark, tables_dir)),
        "debezium": tables.apply_changes(base, debezium.decode_changes(_t(spark, tables_dir, "debezium_records"))),
        "pgoutput": replicas.apply_partial_changes(base, decode_pgoutput_changes(spark, tables_dir)),
    })


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every order from the change log."""
    return tables.order_versions(wal2json_changes(spark, tables_dir), _log_width(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of order status transitions."""
    base = tables.base_orders(_t(spark, tables_dir, "shop_orders"))
    return tables.status_transitions(wal2json_changes(spark, tables_dir), base, _log_width(spark, tables_dir))


def most_changed_orders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Orders with the most captured changes."""
    return tables.most_changed_orders(wal2json_changes(spark, tables_dir), n)


def order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and amount statistics per status."""
    return tables.order_stats(orders_snapshot(spark, tables_dir))


def high_value_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of high-value paid or shipped orders."""
    return tables.high_value_share(orders_snapshot(spark, tables_dir))


def latest_orders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Orders with the highest ids."""
    return tables.latest_orders(orders_snapshot(spark, tables_dir), n)


# --- standing queries ---------------------------------------------------------

def standing_query_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result changes of the standing order queries over the change log."""
    return standing.result_changes(wal2json_changes(spark, tables_dir), width=_log_width(spark, tables_dir))


def standing_query_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current result set of each standing query."""
    return standing.query_results(standing_query_changes(spark, tables_dir))


def current_query_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the current orders table satisfying each standing query."""
    return standing.current_matches(orders_snapshot(spark, tables_dir))


def render_reactions(spark: SparkSession, tables_dir: str, base_url: str = standing.DEFAULT_BASE_URL) -> DataFrame:
    """HTTP reactions for added and updated result rows."""
    out = standing.result_changes(wal2json_changes(spark, tables_dir), width=_log_width(spark, tables_dir))
    return standing.render_reactions(out, base_url)


def reaction_path_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations the reaction sink would record for rendered reactions."""
    out = standing.result_changes(wal2json_changes(spark, tables_dir), keep=["observed_at"],
                                  width=_log_width(spark, tables_dir))
    reactions = standing.render_reactions(out)
    return webhook.observations(standing.reaction_requests(reactions))


# --- monitoring ---------------------------------------------------------------

def counter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed counter rates of the database and network panels."""
    return metrics.counter_rates(_t(spark, tables_dir, "metric_samples"))


def cpu_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host CPU busy percentage over time."""
    return metrics.cpu_usage(_t(spark, tables_dir, "metric_samples"))


def memory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used and available memory per host over time."""
    return metrics.memory_usage(_t(spark, tables_dir, "metric_samples"))


def slot_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = metrics.DEFAULT_SLOT_AS_OF) -> DataFrame:
    """Retained bytes and active flag of replication slots over 15 minutes."""
    return metrics.slot_series(_t(spark, tables_dir, "metric_samples"), as_of)


def scrape_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed scrapes per series."""
    return metrics.scrape_gaps(_t(spark, tables_dir, "metric_samples"))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter resets per series."""
    return metrics.counter_resets(_t(spark, tables_dir, "metric_samples"))


def replication_lag_series(spark: SparkSession, tables_dir: str, cap_bytes: int = metrics.DEFAULT_CAP_BYTES) -> DataFrame:
    """Retained WAL of every replication slot over time, with the polls at which it went over the cap."""
    return metrics.replication_lag_series(_t(spark, tables_dir, "slot_polls"), cap_bytes)


def slot_lag(spark: SparkSession, tables_dir: str, cap_bytes: int = metrics.DEFAULT_CAP_BYTES) -> DataFrame:
    """Retained WAL per replication slot."""
    return metrics.slot_lag(_t(spark, tables_dir, "slot_snapshots"), cap_bytes)


def slot_flush_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed bytes per second per replication slot."""
    return metrics.slot_flush_rate(_t(spark, tables_dir, "slot_snapshots"))


def slot_inactive_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of inactive polls per replication slot."""
    return metrics.slot_inactive_periods(_t(spark, tables_dir, "slot_snapshots"))


def publication_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications with their member tables."""
    return metrics.publication_summary(_t(spark, tables_dir, "publications"), _t(spark, tables_dir, "publication_tables"))
