"""Table readers.

Tables are Parquet folders or files named ``<name>.parquet`` under a base
path. Batch reads rely on Parquet pushdown (filters and column pruning reach
the scan); stream reads use the same explicit schema and a bounded number of
files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference).

    Columns missing from older files (schema evolution) read as NULL.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a landed table as a stream with its declared schema.

    ``path`` is a folder that receives the table's files in arrival order,
    or a single file (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, _, fname = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", fname).parquet(folder)
    return reader.parquet(path)


def kafka_records(records: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source in the stored connector-record layout.

    ``observed_at`` is the time the consumer receives the record, which is
    the time of the micro-batch that reads it.
    """
    return records.select(
        "key", "value", "topic", F.col("partition").cast("int").alias("partition"), "offset",
        "timestamp", F.col("timestampType").cast("int").alias("timestampType"),
        F.current_timestamp().alias("observed_at"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset, as connector records.

    Needs Spark's Kafka connector on the classpath. Offsets are tracked by
    the streaming checkpoint of the query that consumes this stream.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_records(reader.load())
