"""Log-connector (Kafka) records: envelopes to changes and observations.

The record value is a JSON envelope, optionally wrapped as
``{"schema": ..., "payload": envelope}``. One ``from_json`` schema holds both
shapes; the wrapper's large ``schema`` object is never materialised because
it is not in the read schema. Leaves are read as text and cast afterwards.
Records are parsed where they are read, and only envelopes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import latency_ms, parse_instant, signed_be_bytes
from logtide.operators.wal2json import first_arrival, json_object

ORDERS_TOPIC = "shopdb.public.orders"
CUSTOMERS_TOPIC = "shopdb.public.customers"
NOTES = "debezium kafka consumer"

_ROW = (
    "struct<id:string, customer_id:string, amount:string, currency:string, status:string, "
    "created_at:string, updated_at:string, channel:string, external_customer_id:string, "
    "email:string, full_name:string, tier:string>"
)
_ENVELOPE = (
    f"op:string, ts_ms:string, before:{_ROW}, after:{_ROW}, "
    "source:struct<ts_ms:string, schema:string, table:string>"
)
VALUE_SCHEMA = f"struct<payload:struct<{_ENVELOPE}>, {_ENVELOPE}>"


def parse_records(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Deduplicate records by (topic, partition, offset) and parse envelopes.

    Tombstones (NULL value) are dropped. Adds ``env`` (the envelope: the
    ``payload`` object when present, else the whole value), ``valid`` and
    ``payload_bytes`` (raw value length including any wrapper).
    """
    src = records
    if topics is not None:
        src = src.where(F.col("topic").isin(topics))
    text = F.col("value").cast("string")
    read = src.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "observed_at", F.octet_length("value").cast("int").alias("payload_bytes"),
        F.explode(json_object(text, VALUE_SCHEMA)).alias("v"))
    top = F.col("v")
    env = F.when(top["payload"].isNotNull(), top["payload"]).otherwise(
        F.struct(*[top[c].alias(c) for c in ("op", "ts_ms", "before", "after", "source")]))
    return first_arrival(
        read.select("topic", "partition", "offset", "observed_at", "payload_bytes", env.alias("env"), top.isNotNull().alias("valid")),
        ["topic", "partition", "offset"])


def decimal_from_base64(c: Column, scale: int = 2, precision: int = 12) -> Column:
    """Decode a connector decimal: base64 big-endian two's-complement, fixed scale."""
    raw = F.try_to_binary(c, F.lit("base64"))
    unscaled = signed_be_bytes(raw)
    return (unscaled / F.lit(10 ** scale)).try_cast(f"decimal({precision},{scale})")


def _op(source_op: Column) -> Column:
    return (
        F.when(source_op.isin("c", "r"), F.lit("INSERT"))
        .when(source_op == "u", F.lit("UPDATE"))
        .when(source_op == "d", F.lit("DELETE"))
    )


def _commit(env: Column) -> Column:
    return F.timestamp_millis(env["source"]["ts_ms"].try_cast("bigint"))


def decode_changes(records: DataFrame, amount_encoding: str = "base64") -> DataFrame:
    """Typed changes of the orders topic, one per record."""
    return changes_of(parse_records(records, [ORDERS_TOPIC]), amount_encoding)


def changes_of(parsed: DataFrame, amount_encoding: str = "base64") -> DataFrame:
    """Typed order changes of parsed records.

    ``amount_encoding`` is 'base64' (connector bytes, scale 2) or 'text'.
    """
    recs = parsed.where("valid")
    env = F.col("env")
    is_delete = env["op"] == "d"
    after = env["after"]

    def image(field: str) -> Column:
        return F.when(~is_delete | env["op"].isNull(), after[field])

    amount = decimal_from_base64(image("amount")) if amount_encoding == "base64" else image("amount").try_cast("decimal(12,2)")
    order_id = F.when(is_delete, env["before"]["id"]).otherwise(after["id"])
    return recs.select(
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string")).alias("stream_id"),
        F.col("offset").alias("seq"),
        F.lit(0).alias("ordinal"),
        _op(env["op"]).alias("op"),
        env["op"].alias("source_op"),
        order_id.try_cast("bigint").alias("order_id"),
        image("customer_id").alias("customer_id"),
        amount.alias("amount"),
        image("currency").alias("currency"),
        image("status").alias("status"),
        parse_instant(image("created_at")).alias("created_at"),
        parse_instant(image("updated_at")).alias("updated_at"),
        image("channel").alias("channel"),
        _commit(env).alias("commit_ts"),
        "observed_at",
        "payload_bytes",
    )


def decode_customer_changes(records: DataFrame) -> DataFrame:
    """Typed changes of the customers topic; text is kept exactly as sent."""
    recs = parse_records(records, [CUSTOMERS_TOPIC]).where("valid")
    env = F.col("env")
    is_delete = env["op"] == "d"
    after = env["after"]

    def image(field: str) -> Column:
        return F.when(~is_delete | env["op"].isNull(), after[field])

    cid = F.when(is_delete, env["before"]["id"]).otherwise(after["id"])
    return recs.select(
        "partition", "offset",
        _op(env["op"]).alias("op"),
        cid.try_cast("bigint").alias("customer_id"),
        image("external_customer_id").alias("external_customer_id"),
        image("email").alias("email"),
        image("full_name").alias("full_name"),
        image("tier").alias("tier"),
        parse_instant(image("created_at")).alias("created_at"),
        parse_instant(image("updated_at")).alias("updated_at"),
        _commit(env).alias("commit_ts"),
    )


def _present(c: Column) -> Column:
    """Text of a value that is present and not 0 or empty, else NULL."""
    return F.when(c.isNotNull() & (c != "") & (c != "0"), c)


def observations(records: DataFrame, run_label: str | None = None) -> DataFrame:
    """Benchmark observations of the orders topic, one per record."""
    recs = parse_records(records, [ORDERS_TOPIC]).where("valid")
    env = F.col("env")
    after_id = env["after"]["id"]
    after_id_text = F.coalesce(after_id.try_cast("bigint").cast("string"), after_id)
    commit = _commit(env)
    notes = F.lit(NOTES if not run_label else f"{NOTES} [{run_label}]")
    return recs.select(
        F.lit(None).cast("string").alias("run_id"),
        F.lit("debezium").alias("approach"),
        F.coalesce(_present(after_id_text), _present(env["ts_ms"]), F.lit("unknown")).alias("source_event_id"),
        commit.alias("source_commit_ts"),
        "observed_at",
        latency_ms(F.col("observed_at"), commit).alias("latency_ms"),
        "payload_bytes",
        env["op"].alias("operation"),
        notes.alias("notes"),
    )


def refused(parsed: DataFrame) -> DataFrame:
    """Parsed records whose value is not a JSON object."""
    return parsed.where(~F.col("valid")).select("topic", "partition", "offset", "observed_at", F.lit("invalid_json").alias("reason"))


def rejects(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Non-tombstone records whose value is not a JSON object."""
    return refused(parse_records(records, topics))


def in_publication(rows: DataFrame, publications: DataFrame, membership: DataFrame, publication: str) -> DataFrame:
    """Rows whose (schema_name, table_name) belongs to ``publication``, which may cover all tables.

    Membership and publication lists are tiny catalog tables; the semi-join
    lets adaptive execution broadcast them.
    """
    # Publications are a small catalog: read the one all-tables flag.
    flag = publications.where(F.col("pubname") == publication).select("puballtables").first()
    if flag is not None and flag[0]:
        return rows
    members = membership.where(F.col("pubname") == publication).select(
        F.col("schemaname").alias("schema_name"), F.col("tablename").alias("table_name")
    ).distinct()
    return rows.join(members, on=["schema_name", "table_name"], how="left_semi")


def published_changes(records: DataFrame, publications: DataFrame, membership: DataFrame,
                      publication: str = "orders_pub") -> DataFrame:
    """Records of tables that belong to ``publication``."""
    recs = parse_records(records).where("valid").where(F.col("env.source").isNotNull())
    recs = recs.select(
        "topic", "partition", "offset",
        F.col("env.source.schema").alias("schema_name"),
        F.col("env.source.table").alias("table_name"),
        F.col("env.op").alias("op"),
    )
    return in_publication(recs, publications, membership, publication)
