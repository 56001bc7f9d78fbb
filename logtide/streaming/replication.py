"""Keep current copies of a publication's tables from the connector's topics.

Neither the tables nor their columns are known in advance: a table appears with
its first record, and rows are kept as JSON with all members that the source
sends. Per row the record with the greatest log position decides, so repeated,
late and replayed records change nothing.

All copies are stored in parts by table and hash of the row id. A micro-batch
merges its records of all tables in one job and rewrites the parts with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators.debezium import in_publication
from logtide.operators.wal2json import json_object
from logtide.sources import read_stream
from logtide.streaming import parts
from logtide.streaming.stateful import base_version
from logtide.streaming.storage import batch_path, path_exists, publish_version

_MEMBERS = "op:string, before:string, after:string"
_ENVELOPE = f"struct<payload:struct<{_MEMBERS}>, {_MEMBERS}>"

REPLICA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("row_json", T.StringType()),
    T.StructField("position", T.StructType([T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType())])),
    T.StructField("deleted", T.BooleanType()),
])


def row_changes(records: DataFrame) -> DataFrame:
    """What each record does to a row of its table, with a ``reason`` where it cannot be applied.

    Table and schema are the last two parts of the topic's name. Tombstones are
    left out. ``value`` is kept only with a reason, as applied records need no more than their row.
    """
    names = F.split("topic", r"\.")
    read = records.where(F.col("value").isNotNull()).select(
        "*", F.explode(json_object(F.col("value").cast("string"), _ENVELOPE)).alias("v"))
    env = F.coalesce(F.col("v.payload"), F.struct("v.op", "v.before", "v.after"))
    parsed = read.withColumn("env", env).withColumn("deleted", F.col("env.op") == "d")
    image = F.when(F.col("deleted"), F.col("env.before")).otherwise(F.col("env.after"))
    row_id = F.from_json(image, "id bigint")["id"]
    reason = (
        F.when(F.col("v").isNull(), "invalid_json")
        .when(F.col("env.op").isNull() | ~F.col("env.op").isin("c", "r", "u", "d"), "unknown_operation")
        .when(~F.col("deleted") & F.col("env.after").isNull(), "no_row")
        .when(F.col("id").isNull(), "no_id"))
    return parsed.withColumn("id", row_id).select(
        F.try_element_at(names, F.lit(-2)).alias("schema_name"), F.try_element_at(names, F.lit(-1)).alias("table_name"), "id",
        F.when(~F.col("deleted"), F.col("env.after")).alias("row_json"), F.struct("offset", "partition").alias("position"), "deleted",
        reason.alias("reason"), "topic", F.when(reason.isNotNull(), F.col("value")).alias("value"))


def merge(rows: DataFrame) -> DataFrame:
    """The last state of each row; removed rows stay, marked ``deleted``, so that late records find their position."""
    last = rows.groupBy("schema_name", "table_name", "id").agg(F.max_by(F.struct("row_json", "position", "deleted"), "position").alias("last"))
    return last.select("schema_name", "table_name", "id", "last.*")


def replicate_batch(spark: SparkSession, batch: DataFrame, batch_id: int, publications: DataFrame, membership: DataFrame,
                    publication: str, root: str, quarantine: str) -> None:
    changes = in_publication(row_changes(batch), publications, membership, publication).persist()
    changes.where(F.col("reason").isNotNull()).select("topic", "position.*", "reason", "value").write.mode("overwrite").parquet(
        batch_path(quarantine, batch_id))
    part = F.concat_ws("/", "schema_name", "table_name", parts.bucket_of("id"))
    valid = changes.where(F.col("reason").isNull()).select(*REPLICA.fieldNames())
    base = base_version(spark, root, batch_id)
    # As in folder names; the parts that a micro-batch touches are few.
    touched = {r[0] for r in valid.select(part).distinct().collect()}
    names = [] if base is None else [name for name in parts.parts_of(spark, root, base) if parts.value_of(name) in touched]
    current = valid.limit(0) if base is None else parts.read_parts(spark, root, REPLICA, base, names)
    merged = merge(current.unionByName(valid)).withColumn(parts.PART, part)
    parts.write_parts(merged.repartition(parts.PART), root, batch_id, parts.PART, base, names)
    changes.unpersist()
    publish_version(spark, root, batch_id, {"previous": base})


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """The source tables that have a copy, as schema.table."""
    if not path_exists(spark, f"{root}/_LATEST"):
        return []
    return sorted({".".join(parts.value_of(p).split("/")[:2]) for p in parts.published(spark, root)})


def read_copy(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The current rows of one source table, named schema.table, or of all."""
    if not path_exists(spark, f"{root}/_LATEST"):
        return spark.createDataFrame([], REPLICA).drop("position", "deleted")
    own = [p for p in parts.published(spark, root) if table is None or ".".join(parts.value_of(p).split("/")[:2]) == table]
    return parts.read_parts(spark, root, REPLICA, only=own).where(~F.col("deleted")).drop("position", "deleted")


def replicate(spark: SparkSession, source: str, publications: DataFrame, membership: DataFrame, publication: str, root: str,
              checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the landed connector records into the copies of a publication's tables; returns the rows of all copies."""
    stream = read_stream(spark, source, "debezium_records", max_files_per_trigger)
    q = (
        stream.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
        .foreachBatch(lambda df, bid: replicate_batch(spark, df, bid, publications, membership, publication, root, f"{checkpoint}/quarantine"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_copy(spark, root)
