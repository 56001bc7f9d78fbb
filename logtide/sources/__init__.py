"""Readers for the stored tables, as batches or as streams, and for Kafka topics."""

from logtide.sources.tables import kafka_records, read_kafka, read_stream, read_table, table_path

__all__ = ["kafka_records", "read_kafka", "read_stream", "read_table", "table_path"]
