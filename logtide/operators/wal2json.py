"""wal2json transaction messages: parse, decode changes, build observations.

A message is one JSON object per transaction with parallel ``columnnames`` /
``columnvalues`` arrays per change. Parsing is a single ``from_json`` with an
explicit schema; values are read as text and cast per column afterwards, so
bad values become NULL rather than failing. No Python runs on this path.

Messages are parsed where they are read. Only the fields that the decoders use
are shuffled, to find the first copy of each message; raw text is kept for
messages that cannot be read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import latency_ms, parse_instant

MESSAGE_SCHEMA = (
    "struct<timestamp:string, change:array<struct<kind:string, schema:string, table:string, "
    "columnnames:array<string>, columnvalues:array<string>, "
    "oldkeys:struct<keynames:array<string>, keyvalues:array<string>>>>>"
)

NOTES = "custom logical consumer"


def first_arrival(df: DataFrame, keys: list[str], time_col: str = "observed_at") -> DataFrame:
    """One row per ``keys``: the copy that arrived first.

    Redelivered copies share their key; the earliest arrival wins and ties
    are broken by the full row so the result does not depend on file order.
    An aggregation with partial merge, so a repeated key costs no skew.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = [time_col] + [c for c in others if c != time_col]
    packed = F.min(F.struct(*[F.col(c) for c in ordered])).alias("__first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in ordered])


def json_object(text: Column, schema: str) -> Column:
    """The JSON object that ``text`` is, as an array of it; empty for any other text.

    Read alone, an object counts as valid with anything behind it, and as
    invalid where a field has another type than the schema says. Read as the
    first of two array elements, it is there only if the text is one object.
    A field of another type is NULL.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.transform(F.array(read), lambda r: F.when((F.size(r) == 2) & F.get(r, F.lit(0)).isNotNull(), F.get(r, F.lit(0))))


def parse_messages(log: DataFrame) -> DataFrame:
    """One row per message, (stream_id, seq) being its key, with its JSON parsed.

    ``msg`` is the parsed struct, ``valid`` says whether the text is a JSON
    object, ``payload_bytes`` is the UTF-8 length of the text, and ``refused``
    the text itself where it is not valid.
    """
    read = log.select("stream_id", "seq", "observed_at", "value", F.explode(json_object(F.col("value"), MESSAGE_SCHEMA)).alias("msg"))
    valid = F.col("msg").isNotNull()
    return first_arrival(read.select(
        "stream_id", "seq", "observed_at", "msg", valid.alias("valid"), F.octet_length("value").cast("int").alias("payload_bytes"),
        F.when(~valid, F.col("value")).alias("refused")), ["stream_id", "seq"])


def once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Catalyst copies a projected expression into every filter pushed below
    the projection, so an expensive parse would run once per use. A
    generator output is opaque to that rewrite: exploding a one-element
    array keeps the parse in a single place.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _aligned(names: Column, values: Column) -> Column:
    """Names and values cut to the shorter length and reversed (last repeat first)."""
    n = F.least(F.size(names), F.size(values))
    return F.struct(
        F.reverse(F.slice(names, 1, n)).alias("names"),
        F.reverse(F.slice(values, 1, n)).alias("values"),
    )


def _pick(aligned: str, name: str) -> Column:
    """Value paired with ``name`` in an aligned struct, NULL when absent."""
    pos = F.array_position(F.col(f"{aligned}.names"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col(f"{aligned}.values"), pos.cast("int")))


def message_times(log: DataFrame) -> DataFrame:
    """Position and commit time of every valid message, with or without changes."""
    return times_of(parse_messages(log))


def times_of(messages: DataFrame) -> DataFrame:
    """Position and commit time of every valid parsed message."""
    return messages.where("valid").select("stream_id", "seq", parse_instant(F.col("msg.timestamp")).alias("commit_ts"))


def explode_changes(messages: DataFrame) -> DataFrame:
    """One row per change item of valid messages, with its 0-based ordinal."""
    return (
        messages.where("valid")
        .select(
            "stream_id", "seq", "observed_at", "payload_bytes",
            F.col("msg.timestamp").alias("ts_text"),
            F.posexplode_outer(F.coalesce(F.col("msg.change"), F.array())).alias("ordinal", "ch"),
        )
        .where(F.col("ch").isNotNull())
        .withColumn("ordinal", F.col("ordinal").cast("int"))
    )


def _images(messages: DataFrame, table: str) -> tuple[DataFrame, Callable[[str], Column], Column]:
    """Changes of a table in schema public, how to read a column of their new image, and their row's id."""
    items = explode_changes(messages).where((F.col("ch.schema") == "public") & (F.col("ch.table") == table)).select(
        "*",
        _aligned(F.col("ch.columnnames"), F.col("ch.columnvalues")).alias("__img"),
        _aligned(F.col("ch.oldkeys.keynames"), F.col("ch.oldkeys.keyvalues")).alias("__old"),
    )
    is_delete = F.coalesce(F.lower("ch.kind") == "delete", F.lit(False))
    image = lambda col: F.when(~is_delete, _pick("__img", col))
    return items, image, F.when(is_delete, _pick("__old", "id")).otherwise(_pick("__img", "id")).try_cast("bigint")


def changes_of(messages: DataFrame) -> DataFrame:
    """Typed changes of ``public.orders`` in parsed messages.

    Inserts and updates take their columns from the new image; deletes take
    the order id from ``oldkeys`` and leave the other columns NULL. Messages
    without a timestamp are kept with NULL ``commit_ts``.
    """
    items, image, order_id = _images(messages, "orders")
    return items.select(
        "stream_id", "seq", "ordinal",
        F.upper("ch.kind").alias("op"),
        F.col("ch.kind").alias("source_op"),
        order_id.alias("order_id"),
        image("customer_id").alias("customer_id"),
        image("amount").try_cast("decimal(12,2)").alias("amount"),
        image("currency").alias("currency"),
        image("status").alias("status"),
        parse_instant(image("created_at")).alias("created_at"),
        parse_instant(image("updated_at")).alias("updated_at"),
        image("channel").alias("channel"),
        parse_instant(F.col("ts_text")).alias("commit_ts"),
        "observed_at",
        "payload_bytes",
    )


def decode_changes(log: DataFrame) -> DataFrame:
    """Typed changes of ``public.orders`` from a wal2json log."""
    return changes_of(parse_messages(log))


def customer_changes_of(messages: DataFrame) -> DataFrame:
    """Typed changes of ``public.customers`` in parsed messages; text is kept exactly as sent."""
    items, image, customer_id = _images(messages, "customers")
    return items.select(
        "stream_id", "seq", "ordinal", F.upper("ch.kind").alias("op"), customer_id.alias("customer_id"),
        *[image(c).alias(c) for c in ("external_customer_id", "email", "full_name", "tier")],
        parse_instant(image("created_at")).alias("created_at"), parse_instant(image("updated_at")).alias("updated_at"),
        parse_instant(F.col("ts_text")).alias("commit_ts"), "observed_at", F.array().cast("array<string>").alias("unchanged"))


def observations(log: DataFrame, run_label: str | None = None, keep_untimed: bool = False) -> DataFrame:
    """Benchmark observations of a wal2json log, one per change item.

    Invalid messages give nothing. Messages without a non-empty timestamp
    give nothing either, unless ``keep_untimed``: then their items stay with
    NULL commit time and latency, as do items whose timestamp does not parse.
    ``source_event_id`` is the paired ``id`` value, else 'unknown'.
    """
    items = explode_changes(parse_messages(log))
    if not keep_untimed:
        items = items.where(F.col("ts_text").isNotNull() & (F.col("ts_text") != ""))
    items = items.select("*", _aligned(F.col("ch.columnnames"), F.col("ch.columnvalues")).alias("__img"))
    commit = parse_instant(F.col("ts_text"))
    notes = F.lit(NOTES)
    if run_label:
        notes = F.lit(f"{NOTES} [{run_label}]")
    return items.select(
        F.lit(None).cast("string").alias("run_id"),
        F.lit("wal2json").alias("approach"),
        F.coalesce(_pick("__img", "id"), F.lit("unknown")).alias("source_event_id"),
        commit.alias("source_commit_ts"),
        F.col("observed_at"),
        latency_ms(F.col("observed_at"), commit).alias("latency_ms"),
        F.col("payload_bytes"),
        F.coalesce(F.col("ch.kind"), F.lit("unknown")).alias("operation"),
        notes.alias("notes"),
    )


def refused(messages: DataFrame) -> DataFrame:
    """Parsed messages that are not JSON objects, with the reason ``invalid_json``."""
    return messages.where(~F.col("valid")).select(
        "stream_id", "seq", "observed_at", F.lit("invalid_json").alias("reason"), F.col("refused").alias("value"))


def rejects(log: DataFrame) -> DataFrame:
    """Messages of a log that are not JSON objects, with the reason ``invalid_json``."""
    return refused(parse_messages(log))


def transaction_sizes(log: DataFrame) -> DataFrame:
    """How many messages carry each number of row changes."""
    return (
        parse_messages(log)
        .where("valid")
        .select(F.coalesce(F.size(F.col("msg.change")), F.lit(0)).alias("changes"))
        .withColumn("changes", F.when(F.col("changes") < 0, 0).otherwise(F.col("changes")).cast("int"))
        .groupBy("changes")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# Reference SQL (DuckDB): message counts per transaction size.
TRANSACTION_SIZES_SQL = """
WITH m AS (SELECT stream_id, seq, arg_min(value, observed_at) AS value FROM wal2json_log GROUP BY ALL)
SELECT CAST(coalesce(json_array_length(json_extract(value, '$.change')), 0) AS INTEGER) AS changes, count(*) AS messages
FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT' GROUP BY ALL
"""
