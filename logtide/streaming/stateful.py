"""Stateful stream jobs whose state lives in versioned tables.

``maintain_orders`` merges each micro-batch of decoded changes into the
orders table. It keeps, per order, the log position of the last applied change
and ignores changes at or below it, so a replayed micro-batch changes nothing.
The table is kept in parts by the hash of the order id, and a micro-batch reads
and writes only the parts with its orders.

``update_statuses`` applies status updates to an orders table kept the same way.

``run_standing_queries`` keeps the last change of each order that a query saw
(in parts, of which a micro-batch touches those with its orders),
and re-reads the query registry every micro-batch, so new queries start without
restarting the stream. An order with a change that arrives late is evaluated
again from its stored changes, and the new result changes replace the old ones.

Every batch writes a new version folder and then publishes it; the previous
version stays readable.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators import standing, tables, wal2json
from logtide.operators.quantiles import materialize
from logtide.schemas import PROJECTED_ROW, SHOP_ORDERS
from logtide.sources import read_stream
from logtide.streaming import parts
from logtide.streaming.ingest import keep_arrivals
from logtide.streaming.storage import (
    batch_path,
    latest_version,
    path_exists,
    publish_version,
    read_text,
    version_path,
)

ORDER_VALUE_COLUMNS = ["customer_id", "amount", "currency", "status", "created_at", "updated_at", "channel"]


def base_version(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The version a batch builds on: the published one, or its predecessor on replay."""
    text = read_text(spark, root + "/_LATEST")
    if text is None:
        return None
    info = json.loads(text)
    if info["version"] >= batch_id:
        return info.get("previous")
    return info["version"]


# --- orders table ---------------------------------------------------------------

def _position_key() -> F.Column:
    return F.struct(F.col("seq"), F.col("ordinal"))


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the last change per id (newer than the stored position) to ``current``.

    ``current`` has the order columns plus ``__pos`` (position of the last
    applied change, NULL for base rows). Deleted ids stay as tombstones with
    ``__deleted`` true so later replays still know their position.
    """
    image = F.struct(F.col("op"), *[F.col(c) for c in ORDER_VALUE_COLUMNS], _position_key().alias("pos"))
    last = changes.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("__id")).agg(
        F.max_by(image, _position_key()).alias("__c")
    )
    joined = current.join(last, current["id"] == last["__id"], how="full_outer")
    newer = F.col("__c").isNotNull() & (F.col("__pos").isNull() | (F.col("__c.pos") > F.col("__pos")))
    cols = [F.coalesce(F.col("id"), F.col("__id")).alias("id")]
    for c in ORDER_VALUE_COLUMNS:
        cols.append(F.when(newer, F.col(f"__c.{c}")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(newer, F.col("__c.pos")).otherwise(F.col("__pos")).alias("__pos"))
    cols.append(F.when(newer, F.col("__c.op") == "DELETE").otherwise(F.coalesce(F.col("__deleted"), F.lit(False))).alias("__deleted"))
    return joined.select(*cols)


MAINTAINED_SCHEMA = T.StructType([
    *SHOP_ORDERS.fields,
    T.StructField("channel", T.StringType()),
    T.StructField("__pos", T.StructType([T.StructField("seq", T.LongType()), T.StructField("ordinal", T.IntegerType())])),
    T.StructField("__deleted", T.BooleanType()),
])


def seed_orders(spark: SparkSession, base: DataFrame, root: str, buckets: int = parts.BUCKETS) -> None:
    """Write the loaded base table as version -1 of the maintained table."""
    seeded = base.select(*tables.ORDER_COLUMNS).withColumn("channel", F.lit(None).cast("string")).withColumn(
        "__pos", F.lit(None).cast("struct<seq:bigint,ordinal:int>")
    ).withColumn("__deleted", F.lit(False))
    part = parts.bucket_of("id", buckets)
    parts.write_parts(seeded.repartition(part), root, -1, part)
    publish_version(spark, root, -1, {"previous": None, "buckets": buckets})


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    # A change seen before is not newer than the stored position of its order.
    buckets = json.loads(read_text(spark, root + "/_LATEST"))["buckets"]
    base_v = base_version(spark, root, batch_id)
    changes = wal2json.decode_changes(batch).where(F.col("order_id").isNotNull()).persist()  # read for its parts, then merged
    part = parts.bucket_of("id", buckets)
    touched = [r[0] for r in changes.select(F.col("order_id").alias("id")).select(part).distinct().collect()]
    merged = merge_changes(parts.read_parts(spark, root, MAINTAINED_SCHEMA, base_v, touched), changes)
    parts.write_parts(merged.repartition(part), root, batch_id, part, base_v)
    changes.unpersist()
    publish_version(spark, root, batch_id, {"previous": base_v, "buckets": buckets})


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    """The published orders table (tombstones removed)."""
    return parts.read_parts(spark, root, MAINTAINED_SCHEMA).where(~F.col("__deleted")).drop("__pos", "__deleted")


def maintain_orders(spark: SparkSession, base: DataFrame, source: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the landed wal2json log into the orders table, micro-batch by micro-batch."""
    if not path_exists(spark, root + "/_LATEST"):
        seed_orders(spark, base, root)
    stream = read_stream(spark, source, "wal2json_log", max_files_per_trigger)
    q = (
        stream.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
        .foreachBatch(lambda df, bid: merge_batch(spark, df, bid, root))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_orders(spark, root)


def update_statuses(spark: SparkSession, root: str, requests: DataFrame, at: dt.datetime, quarantine: str) -> DataFrame:
    """Apply status updates to the orders table at ``root``; returns the new version.

    The table is one that ``write_parts`` keeps by the hash of ``id``. Only
    parts with a row that changes are rewritten, so the same requests with the
    same time rewrite nothing the second time. Refused requests are written
    below ``quarantine``, in a folder named after the new version.
    """
    base = latest_version(spark, root)
    tables.refused_updates(requests).write.mode("overwrite").parquet(version_path(quarantine, base + 1))
    wanted = materialize(tables.last_valid_updates(requests))
    current = parts.read_parts(spark, root, SHOP_ORDERS)
    part = parts.bucket_of("id")
    changed = current.join(wanted, "id").where(~F.struct("status", "updated_at").eqNullSafe(F.struct("new_status", F.lit(at))))
    touched = [r[0] for r in changed.select(part).distinct().collect()]
    rewritten = tables.update_statuses(parts.read_parts(spark, root, SHOP_ORDERS, only=touched), wanted, at)
    parts.write_parts(rewritten.repartition(part), root, base + 1, part, base)
    publish_version(spark, root, base + 1, {"previous": base})
    return parts.read_parts(spark, root, SHOP_ORDERS)


# --- standing queries ------------------------------------------------------------

REGISTRY_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType(), False),
    T.StructField("predicate", T.StringType(), False),
    T.StructField("start_ts", T.TimestampType()),
])

def register_query(spark: SparkSession, registry: str, query: standing.StandingQuery) -> None:
    """Add (or replace) a standing query; running streams pick it up next batch."""
    row = [(query.query_id, query.predicate, query.start)]
    spark.createDataFrame(row, REGISTRY_SCHEMA).write.mode("overwrite").parquet(f"{registry}/query_id={query.query_id}")


def list_queries(spark: SparkSession, registry: str) -> DataFrame:
    """The registered standing queries."""
    if not path_exists(spark, registry):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(registry)


def _registered(spark: SparkSession, registry: str) -> list[standing.StandingQuery]:
    # The registry is a small configuration table: a few rows per query.
    rows = list_queries(spark, registry).collect()
    return [standing.StandingQuery(r["query_id"], r["predicate"], r["start_ts"]) for r in sorted(rows, key=lambda r: r["query_id"])]


def _queries_since(spark: SparkSession, registry: str, root: str, batch_id: int) -> dict[str, int]:
    """For each registered query, the first micro-batch that it sees."""
    text = read_text(spark, f"{root}/tails/_LATEST")
    known = json.loads(text)["since"] if text else {}
    return {q.query_id: min(known.get(q.query_id, batch_id), batch_id) for q in _registered(spark, registry)}


def evaluate(new: DataFrame, history: DataFrame, tails: DataFrame | None,
             queries: list[standing.StandingQuery]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New changes under queries that see the same ones -> result changes, late orders, last changes.

    ``tails`` has the last change of each order before. It is the context of
    the new changes, unless one of them precedes it: such an order is late and
    evaluated from its whole history.
    """
    position = F.struct("seq", "ordinal")
    if tails is None:
        late = new.select("order_id").limit(0)
        rows = new.withColumn("__new", F.lit(True))
    else:
        last = tails.select("order_id", position.alias("__last"))
        late = new.join(last, "order_id").where(position <= F.col("__last")).select("order_id").distinct().checkpoint()
        context = tails.join(new, "order_id", "left_semi").join(late, "order_id", "left_anti")
        rows = new.withColumn("__new", F.lit(True)).unionByName(context.select(*new.columns, F.lit(False).alias("__new")))
        if not late.isEmpty():
            old = history.join(late, "order_id", "left_semi")
            rows = rows.unionByName(old.select(*new.columns, F.lit(True).alias("__new")))
    rows = rows.checkpoint()  # read several times from here
    out = standing.result_changes(rows, queries, keep=["__new"]).where("__new").drop("__new")
    whole = F.struct(*new.columns)
    ends = rows.groupBy("order_id").agg(F.max_by(whole, position).alias("__l")).select("__l.*")
    return out, late, ends


def standing_batch(spark: SparkSession, batch: DataFrame, batch_id: int, registry: str, root: str, work: str) -> None:
    """Evaluate a micro-batch under all registered queries, grouped by the changes that they see."""
    keep_arrivals(spark, batch, "wal2json", f"{work}/arrivals", batch_id)
    # Rows that only replace a later copy bring no change.
    fresh = spark.read.parquet(batch_path(f"{work}/arrivals", batch_id)).where(F.col("replaces").isNull())
    changes = wal2json.decode_changes(fresh).where(F.col("order_id").isNotNull())
    changes.write.mode("overwrite").parquet(batch_path(f"{work}/changes", batch_id))
    part = parts.bucket_of("order_id")
    touched = [r[0] for r in spark.read.parquet(batch_path(f"{work}/changes", batch_id)).select(part).distinct().collect()]
    stored = spark.read.parquet(f"{work}/changes").where(F.col("batch") <= batch_id)

    since = _queries_since(spark, registry, root, batch_id)
    base = base_version(spark, f"{root}/tails", batch_id)
    tail_schema = T.StructType([*changes.schema.fields, T.StructField("sees", T.StringType())])
    before = None if base is None else parts.read_parts(spark, f"{root}/tails", tail_schema, base, touched)
    groups: dict[str, list[standing.StandingQuery]] = {}
    for q in _registered(spark, registry):
        groups.setdefault(f"{since[q.query_id]} {q.start}", []).append(q)
    outs, redone, tails = [], [], []
    for name, queries in groups.items():
        visible = stored.where(F.col("batch") >= since[queries[0].query_id])
        if queries[0].start is not None:
            visible = visible.where(F.col("commit_ts") >= F.lit(queries[0].start))
        new, history = (visible.where(c).drop("batch") for c in (F.col("batch") == batch_id, F.col("batch") < batch_id))
        known = None if before is None else before.where(F.col("sees") == name).drop("sees")
        out, late, ends = evaluate(new, history, known, queries)
        outs.append(out)
        redone.append(late.withColumn("query_id", F.explode(F.array(*[F.lit(q.query_id) for q in queries]))))
        if known is not None:
            ends = ends.unionByName(known.join(new, "order_id", "left_anti").select(*ends.columns))
        tails.append(ends.withColumn("sees", F.lit(name)))
    if outs:
        for frames, path in ((outs, batch_path(f"{root}/changes", batch_id)), (redone, batch_path(f"{root}/redone", batch_id))):
            reduce(DataFrame.unionByName, frames).write.mode("overwrite").parquet(path)
        parts.write_parts(reduce(DataFrame.unionByName, tails).repartition(part), f"{root}/tails", batch_id, part, base, touched)
        publish_version(spark, f"{root}/tails", batch_id, {"previous": base, "since": since})


RESULT_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("before", PROJECTED_ROW),
    T.StructField("after", PROJECTED_ROW),
    T.StructField("commit_ts", T.TimestampType()),
])


def without_redone(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Rows of all micro-batches, less those of orders that a later one evaluated again."""
    redone = spark.read.parquet(f"{root}/redone").groupBy("query_id", "order_id").agg(F.max("batch").alias("__from"))
    return rows.join(redone, ["query_id", "order_id"], "left").where(F.col("__from").isNull() | (F.col("batch") >= F.col("__from")))


def read_result_changes(spark: SparkSession, root: str) -> DataFrame:
    """The result changes of all micro-batches."""
    path = f"{root}/changes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return without_redone(spark, root, spark.read.parquet(path)).select(*RESULT_SCHEMA.fieldNames())


def run_standing_queries(spark: SparkSession, source: str, registry: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the registered standing queries over the landed change log."""
    stream = read_stream(spark, source, "wal2json_log", max_files_per_trigger)
    q = (
        stream.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
        .foreachBatch(lambda df, bid: standing_batch(spark, df, bid, registry, root, f"{checkpoint}/state"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_result_changes(spark, root)
