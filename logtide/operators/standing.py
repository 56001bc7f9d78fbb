"""Standing queries over the order change feed and their reactions.

A standing query is a predicate on an order image. Per query and order id,
changes apply in log order to a result set that starts empty; a change makes
the key enter ('added'), change within ('updated') or leave ('deleted') the
result. Because the result membership after a change is just whether that
change's image matches, the previous change of the same key decides the
transition. The previous change is found once for all queries with the
chunked neighbour scan, so a hot order id is still split across tasks.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators.ordered import neighbours
from logtide.schemas import PROJECTED_ROW
from logtide.session import work_dir

# Senders run on executors; ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class StandingQuery:
    """A standing query: id, SQL predicate on the image, optional start instant."""

    query_id: str
    predicate: str
    start: dt.datetime | None = None


# The order queries of the capture benchmark: all orders, high-value paid or
# shipped orders, cancelled orders and rush (paid, at least 200) orders.
ORDER_QUERIES = [
    StandingQuery("all-orders", "true"),
    StandingQuery("high-value-orders", "amount >= 500 AND status IN ('PAID', 'SHIPPED')"),
    StandingQuery("cancelled-orders", "status = 'CANCELLED'"),
    StandingQuery("rush-orders", "amount >= 200 AND status = 'PAID'"),
]

LATE_START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)

# The same queries as registered while the feed runs: two from the start,
# two added later that only see changes committed from then on.
RUNTIME_REGISTRY = [
    ORDER_QUERIES[0],
    ORDER_QUERIES[1],
    StandingQuery("cancelled-orders", ORDER_QUERIES[2].predicate, LATE_START),
    StandingQuery("rush-orders", ORDER_QUERIES[3].predicate, LATE_START),
]

RESULT_COLUMNS = ["query_id", "order_id", "seq", "ordinal", "kind", "before", "after", "commit_ts"]


def projected(prefix: str = "") -> Column:
    """The projected result row (id, customer_id, amount, status, updated_at)."""
    return F.struct(
        F.col(f"{prefix}order_id").alias("id"),
        F.col(f"{prefix}customer_id").alias("customer_id"),
        F.col(f"{prefix}amount").alias("amount"),
        F.col(f"{prefix}status").alias("status"),
        F.col(f"{prefix}updated_at").alias("updated_at"),
    )


def _match_col(i: int) -> str:
    return f"__m{i}"


def _matches(changes: DataFrame, queries: list[StandingQuery]) -> DataFrame:
    out = changes
    for i, q in enumerate(queries):
        hit = F.coalesce(F.expr(f"({q.predicate})"), F.lit(False)) & F.col("op").isin("INSERT", "UPDATE")
        out = out.withColumn(_match_col(i), hit)
    return out


def _transitions(linked: DataFrame, queries: list[StandingQuery], extra: list[str]) -> DataFrame:
    """Turn (previous, current) pairs into result changes for each query."""
    rows = []
    for i, q in enumerate(queries):
        m = _match_col(i)
        prev_in = F.coalesce(F.col(f"_prev.{m}"), F.lit(False))
        cur_in = F.col(m)
        before = F.col("_prev.row")
        after = F.col("__row")
        kind = (
            F.when(~prev_in & cur_in, F.lit("added"))
            .when(prev_in & cur_in & ~before.eqNullSafe(after), F.lit("updated"))
            .when(prev_in & ~cur_in, F.lit("deleted"))
        )
        rows.append(F.struct(
            F.lit(q.query_id).alias("query_id"),
            kind.alias("kind"),
            F.when(kind.isin("updated", "deleted"), before).alias("before"),
            F.when(kind.isin("added", "updated"), after).alias("after"),
        ))
    exploded = linked.select("order_id", "seq", "ordinal", "commit_ts", *extra, F.explode(F.array(*rows)).alias("__r"))
    return exploded.where(F.col("__r.kind").isNotNull()).select(
        F.col("__r.query_id").alias("query_id"), "order_id", "seq", "ordinal",
        F.col("__r.kind").alias("kind"),
        F.col("__r.before").cast(PROJECTED_ROW).alias("before"),
        F.col("__r.after").cast(PROJECTED_ROW).alias("after"),
        "commit_ts", *extra,
    )


def result_changes(changes: DataFrame, queries: list[StandingQuery] | None = None,
                   keep: list[str] | None = None, width: float | None = None) -> DataFrame:
    """Rows entering, changing within and leaving each query's result.

    Queries with a ``start`` only see changes committed at or after it; each
    group of queries sharing a start is evaluated over its visible changes.
    ``keep`` names extra change columns carried to the output; ``width`` is
    the chunk width of the position scan (see ``ordered.chunk_width``).
    """
    queries = queries or ORDER_QUERIES
    keep = keep or []
    outputs = []
    starts = sorted({q.start for q in queries}, key=lambda s: (s is not None, s))
    for start in starts:
        group = [q for q in queries if q.start == start]
        visible = changes.where(F.col("order_id").isNotNull())
        if start is not None:
            visible = visible.where(F.col("commit_ts") >= F.lit(start))
        marked = _matches(visible, group).withColumn("__row", projected())
        linked = neighbours(
            marked, ["order_id"], ["seq", "ordinal"],
            ["__row"] + [_match_col(i) for i in range(len(group))], prev="_prev", width=width,
        )
        linked = linked.withColumn("_prev", F.when(
            F.col("_prev").isNotNull(),
            F.struct(F.col("_prev.__row").alias("row"), *[F.col(f"_prev.{_match_col(i)}").alias(_match_col(i)) for i in range(len(group))]),
        ))
        outputs.append(_transitions(linked, group, keep))
    out = outputs[0]
    for more in outputs[1:]:
        out = out.unionByName(more)
    return out


def query_results(changes_out: DataFrame, as_of_seq: int | None = None) -> DataFrame:
    """Result set per query: last change per key unless it left.

    With ``as_of_seq`` only result changes at or before that log position
    count, giving the result set as it stood then.
    """
    if as_of_seq is not None:
        changes_out = changes_out.where(F.col("seq") <= F.lit(as_of_seq))
    last = changes_out.groupBy("query_id", "order_id").agg(
        F.max_by(F.struct("kind", "after"), F.struct("seq", "ordinal")).alias("__l")
    )
    return last.where(F.col("__l.kind") != "deleted").select(
        "query_id", "order_id",
        F.col("__l.after.customer_id").alias("customer_id"),
        F.col("__l.after.amount").alias("amount"),
        F.col("__l.after.status").alias("status"),
        F.col("__l.after.updated_at").alias("updated_at"),
    )


def current_matches(orders: DataFrame, queries: list[StandingQuery] | None = None) -> DataFrame:
    """Rows of an orders table that satisfy each query."""
    queries = queries or ORDER_QUERIES
    tags = [F.when(F.coalesce(F.expr(f"({q.predicate})"), F.lit(False)), F.lit(q.query_id)) for q in queries]
    return orders.select(
        F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("query_id"),
        F.col("id").alias("order_id"), "customer_id", "amount", "status", "updated_at",
    )


DEFAULT_BASE_URL = "http://reaction-sink:8090"


def _body(operation: Column, query_id: Column) -> Column:
    """The JSON body of a reaction, without ``query_id`` where that is NULL."""
    updated_at = F.when(F.col("kind") == "deleted", F.col("before.updated_at")).otherwise(F.col("after.updated_at"))
    ts = F.coalesce(F.concat(F.date_format(updated_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00")), F.lit(""))
    return F.to_json(
        F.struct(F.col("order_id").cast("string").alias("event_id"), ts.alias("source_commit_ts"), operation.alias("operation"),
                 query_id.alias("query_id")), {"ignoreNullFields": "true"})


def render_reactions(changes_out: DataFrame, base_url: str = DEFAULT_BASE_URL,
                     plain_queries: tuple[str, ...] = ("all-orders",)) -> DataFrame:
    """HTTP reaction per added or updated result row: url, method and JSON body.

    Plain queries post {event_id, source_commit_ts, operation} to /events;
    other queries post to /filtered-events and add query_id. 'deleted' has
    no route.
    """
    rows = changes_out.where(F.col("kind").isin("added", "updated"))
    plain = F.col("query_id").isin(list(plain_queries))
    operation = F.when(F.col("kind") == "added", "INSERT").otherwise("UPDATE")
    url = F.concat(F.lit(base_url.rstrip("/")), F.when(plain, F.lit("/events")).otherwise(F.lit("/filtered-events")))
    extra = [c for c in changes_out.columns if c not in RESULT_COLUMNS]
    return rows.select(
        "query_id", "order_id", "seq", "ordinal", "kind", url.alias("url"), F.lit("POST").alias("method"),
        _body(operation, F.when(~plain, F.col("query_id"))).alias("body"), *extra,
    )


@dataclass(frozen=True)
class Route:
    """Where the result changes of a query are posted, from an instant on or from the beginning.

    ``operations`` names the operation reported for each kind of change; other
    kinds are not posted.
    """

    query_id: str
    path: str
    names_query: bool = True
    start: dt.datetime | None = None
    operations: tuple[tuple[str, str], ...] = (("added", "INSERT"), ("updated", "UPDATE"))


# The routes of the benchmark's queries, each registered together with its query.
RUNTIME_ROUTES = [
    Route("all-orders", "/events", names_query=False),
    Route("high-value-orders", "/filtered-events"),
    Route("cancelled-orders", "/filtered-events", start=LATE_START),
    Route("rush-orders", "/filtered-events", start=LATE_START),
]


def route_reactions(changes_out: DataFrame, routes: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One reaction per result change and route that covers it.

    ``routes`` has a row per route and kind of change: (query_id, kind,
    operation, path, names_query, start_ts, after_seq). A route with a start
    covers changes committed then or later, one with ``after_seq`` those behind
    that log position.
    """
    covered = (F.col("start_ts").isNull() | (F.col("commit_ts") >= F.col("start_ts"))) & (
        F.col("after_seq").isNull() | (F.col("seq") > F.col("after_seq")))
    return changes_out.join(routes, ["query_id", "kind"]).where(covered).select(
        "query_id", "order_id", "seq", "ordinal", "kind", F.concat(F.lit(base_url.rstrip("/")), F.col("path")).alias("url"),
        F.lit("POST").alias("method"), _body(F.col("operation"), F.when(F.col("names_query"), F.col("query_id"))).alias("body"))


class Sender:
    """Delivers one reaction; returns None on success or an error text."""

    def open(self, partition_id: int) -> None:
        """Called once per partition before the first send."""

    def send(self, url: str, method: str, body: str) -> str | None:
        raise NotImplementedError

    def close(self) -> None:
        """Called once per partition after the last send."""


class HttpSender(Sender):
    """POSTs JSON bodies; a non-2xx status or a network error is a failure."""

    def __init__(self, timeout: float = 5.0):
        self.timeout = timeout

    def send(self, url: str, method: str, body: str) -> str | None:
        req = urllib.request.Request(url, data=body.encode("utf-8"), method=method,
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return None if 200 <= resp.status < 300 else f"HTTP {resp.status}"
        except Exception as exc:  # report, never drop
            return str(exc)


class LogSender(Sender):
    """Prints each reaction instead of posting it (the log reaction)."""

    def send(self, url: str, method: str, body: str) -> str | None:
        print(f"{method} {url} {body}")
        return None


class FileSender(Sender):
    """Appends each reaction as a JSON line to one file per partition.

    ``folder`` is a local path or a file system URI (``hdfs://``, ``s3://``,
    ...), opened through Arrow's file systems so executors can write to
    shared storage. The file of a partition is rewritten when its task is
    retried, so a successful run holds every reaction exactly once.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._fh = None

    def open(self, partition_id: int) -> None:
        from pyarrow import fs

        if self.folder.startswith("file:"):
            filesystem, root = fs.LocalFileSystem(), "/" + self.folder[len("file:"):].lstrip("/")
        elif "://" in self.folder:
            filesystem, root = fs.FileSystem.from_uri(self.folder)
        else:
            filesystem, root = fs.LocalFileSystem(), self.folder
        filesystem.create_dir(root, recursive=True)
        self._fh = filesystem.open_output_stream(f"{root.rstrip('/')}/part-{partition_id:05d}.jsonl")

    def send(self, url: str, method: str, body: str) -> str | None:
        self._fh.write((json.dumps({"url": url, "method": method, "body": body}) + "\n").encode("utf-8"))
        return None

    def close(self) -> None:
        if self._fh is not None:
            self._fh.close()


DELIVERY_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def deliver_reactions(reactions: DataFrame, sender: Sender, partitions: int | None = None) -> DataFrame:
    """Send reactions in per-key order and report one outcome per reaction.

    Reactions are hash-partitioned by (query_id, order_id) and sorted by
    (seq, ordinal) within each partition, so each key's sends happen in log
    order on one task while different keys go out in parallel. The sends run
    now, and their outcomes are stored: using the result sends nothing again.
    """
    parts = partitions or reactions.sparkSession.sparkContext.defaultParallelism
    ordered = reactions.repartition(parts, "query_id", "order_id").sortWithinPartitions(
        "query_id", "order_id", "seq", "ordinal"
    ).select("query_id", "seq", "ordinal", "url", "method", "body")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        sender.open(ctx.partitionId() if ctx else 0)
        try:
            for pdf in batches:
                errors = [sender.send(u, m, b) for u, m, b in zip(pdf["url"], pdf["method"], pdf["body"])]
                yield pd.DataFrame({
                    "query_id": pdf["query_id"], "seq": pdf["seq"], "ordinal": pdf["ordinal"], "url": pdf["url"],
                    "delivered": [e is None for e in errors], "error": errors,
                })
        finally:
            sender.close()

    outcomes = work_dir(reactions.sparkSession, "deliveries")
    ordered.mapInPandas(run, DELIVERY_SCHEMA).write.mode("overwrite").parquet(outcomes)
    return reactions.sparkSession.read.schema(DELIVERY_SCHEMA).parquet(outcomes)


def reaction_requests(reactions: DataFrame) -> DataFrame:
    """Reactions as the sink's request log would hold them."""
    path = F.when(F.col("url").endswith("/filtered-events"), F.lit("/filtered-events")).otherwise(F.lit("/events"))
    return reactions.select(
        F.concat_ws(":", "query_id", F.col("seq").cast("string"), F.col("ordinal").cast("string")).alias("request_id"),
        F.col("observed_at").alias("received_at"),
        path.alias("path"),
        "body",
    )
