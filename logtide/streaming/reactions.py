"""Reactions to standing queries while they run, by routes that can be added at any time.

Routes are a registry table beside that of the queries. Each micro-batch reads
both again, evaluates the queries, and renders the result changes that a route
covers. A query without a route keeps its results and posts nothing.

A route has a start, or covers everything from the beginning. One that is added
to a running stream without a start covers changes behind the log position that
the stream had reached, so what was posted before stays as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import standing
from logtide.sources import read_stream
from logtide.streaming.stateful import standing_batch, without_redone
from logtide.streaming.storage import batch_path, path_exists, read_text, write_text

ROUTES = "query_id string, path string, names_query boolean, start_ts timestamp, operations map<string,string>"
REACTIONS = "query_id string, order_id bigint, seq bigint, ordinal int, kind string, url string, method string, body string"


def register_route(spark: SparkSession, registry: str, route: standing.Route) -> None:
    """Add (or replace) the route of a query; running streams pick it up in the next micro-batch."""
    row = [(route.query_id, route.path, route.names_query, route.start, dict(route.operations))]
    spark.createDataFrame(row, ROUTES).write.mode("overwrite").parquet(f"{registry}/route={route.query_id}")


def list_routes(spark: SparkSession, registry: str) -> DataFrame:
    """The registered routes."""
    if not path_exists(spark, registry):
        return spark.createDataFrame([], ROUTES)
    return spark.read.schema(ROUTES).parquet(registry).drop("route")


def _positions(spark: SparkSession, routes: DataFrame, batch_id: int, work: str) -> dict[str, int | None]:
    """For each route, the log position behind which it covers changes; None for all of them.

    It is set in the first micro-batch that sees the route, and kept.
    """
    before = read_text(spark, f"{work}/routes/{batch_id - 1}.json")
    known = json.loads(before) if before else {}
    # A registry of a few rows, read by query.
    added = {r["query_id"]: r["start_ts"] for r in routes.select("query_id", "start_ts").collect() if r["query_id"] not in known}
    reached = None
    if before and None in added.values():
        reached = spark.read.parquet(f"{work}/changes").where(F.col("batch") < batch_id).agg(F.max("seq")).first()[0]
    found = known | {query: reached if start is None else None for query, start in added.items()}
    write_text(spark, f"{work}/routes/{batch_id}.json", json.dumps(found))
    return found


def react(spark: SparkSession, batch: DataFrame, batch_id: int, queries: str, routes: str, root: str, work: str, base_url: str) -> None:
    """Evaluate a micro-batch under the registered queries and render its reactions."""
    standing_batch(spark, batch, batch_id, queries, root, work)
    registered = list_routes(spark, routes)
    positions = spark.createDataFrame([*_positions(spark, registered, batch_id, work).items()], "query_id string, after_seq bigint")
    if path_exists(spark, batch_path(f"{root}/changes", batch_id)):
        by_kind = registered.join(positions, "query_id").select("*", F.explode("operations").alias("kind", "operation"))
        changes = spark.read.parquet(batch_path(f"{root}/changes", batch_id))
        standing.route_reactions(changes, by_kind, base_url).write.mode("overwrite").parquet(batch_path(f"{root}/reactions", batch_id))


def read_reactions(spark: SparkSession, root: str) -> DataFrame:
    """The reactions of all micro-batches."""
    if not path_exists(spark, f"{root}/reactions"):
        return spark.createDataFrame([], REACTIONS)
    rows = without_redone(spark, root, spark.read.parquet(f"{root}/reactions"))
    return rows.select(*[c.split()[0] for c in REACTIONS.split(", ")])


def run_reactions(spark: SparkSession, source: str, queries: str, routes: str, root: str, checkpoint: str,
                  base_url: str = standing.DEFAULT_BASE_URL, max_files_per_trigger: int | None = None) -> DataFrame:
    """React to the landed change log; ``queries`` and ``routes`` are the folders of the two registries."""
    stream = read_stream(spark, source, "wal2json_log", max_files_per_trigger)
    q = (
        stream.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
        .foreachBatch(lambda df, bid: react(spark, df, bid, queries, routes, root, f"{checkpoint}/state", base_url))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return read_reactions(spark, root)
