"""Explicit schemas of the stored tables and of the frames the jobs exchange.

Readers never infer schemas: streams require them and inference would scan
the data.
"""

from pyspark.sql import types as T

WAL2JSON_LOG = T.StructType([
    T.StructField("stream_id", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("observed_at", T.TimestampType(), False),
])

DEBEZIUM_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
    T.StructField("observed_at", T.TimestampType(), False),
])

PGOUTPUT_FRAMES = T.StructType([
    T.StructField("stream_id", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("value", T.BinaryType(), False),
    T.StructField("observed_at", T.TimestampType(), False),
])

WEBHOOK_LOG = T.StructType([
    T.StructField("request_id", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

BENCHMARK_EVENTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("run_id", T.StringType()),
    T.StructField("approach", T.StringType(), False),
    T.StructField("source_event_id", T.StringType(), False),
    T.StructField("source_commit_ts", T.TimestampType()),
    T.StructField("observed_at", T.TimestampType(), False),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("payload_bytes", T.IntegerType()),
    T.StructField("operation", T.StringType()),
    T.StructField("notes", T.StringType()),
])

BENCHMARK_RUNS = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("approach", T.StringType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("target_events", T.IntegerType()),
    T.StructField("locust_users", T.IntegerType()),
    T.StructField("locust_spawn_rate", T.DecimalType(10, 2)),
    T.StructField("notes", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

SHOP_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("external_customer_id", T.StringType(), False),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType(), False),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("value", T.DoubleType()),
])

SLOT_SNAPSHOTS = T.StructType([
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("instance", T.StringType(), False),
    T.StructField("slot_name", T.StringType(), False),
    T.StructField("plugin", T.StringType()),
    T.StructField("slot_type", T.StringType(), False),
    T.StructField("active", T.BooleanType(), False),
    T.StructField("restart_lsn", T.StringType()),
    T.StructField("confirmed_flush_lsn", T.StringType()),
    T.StructField("current_lsn", T.StringType(), False),
])

PUBLICATIONS = T.StructType([
    T.StructField("pubname", T.StringType(), False),
    T.StructField("puballtables", T.BooleanType(), False),
])

PUBLICATION_TABLES = T.StructType([
    T.StructField("pubname", T.StringType(), False),
    T.StructField("schemaname", T.StringType(), False),
    T.StructField("tablename", T.StringType(), False),
])

TABLES = {
    "wal2json_log": WAL2JSON_LOG,
    "wal2json_customer_log": WAL2JSON_LOG,
    "debezium_records": DEBEZIUM_RECORDS,
    "pgoutput_frames": PGOUTPUT_FRAMES,
    "webhook_log": WEBHOOK_LOG,
    "benchmark_events": BENCHMARK_EVENTS,
    "benchmark_runs": BENCHMARK_RUNS,
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "metric_samples": METRIC_SAMPLES,
    "metric_history": METRIC_SAMPLES,
    "slot_snapshots": SLOT_SNAPSHOTS,
    "slot_polls": SLOT_SNAPSHOTS,
    "publications": PUBLICATIONS,
    "publication_tables": PUBLICATION_TABLES,
}

# Observations as the capture paths produce them (the stored table adds id).
OBSERVATION_COLUMNS = [
    "run_id", "approach", "source_event_id", "source_commit_ts", "observed_at",
    "latency_ms", "payload_bytes", "operation", "notes",
]

OBSERVATION = T.StructType([f for f in BENCHMARK_EVENTS.fields if f.name != "id"])

# Typed order changes, the format-neutral output of every decoder.
ORDER_CHANGE_COLUMNS = [
    "stream_id", "seq", "ordinal", "op", "source_op", "order_id", "customer_id", "amount",
    "currency", "status", "created_at", "updated_at", "channel", "commit_ts", "observed_at",
    "payload_bytes",
]

ORDER_COLUMNS = ["id", "customer_id", "amount", "currency", "status", "created_at", "updated_at", "channel"]

PROJECTED_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
