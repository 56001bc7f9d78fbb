"""Binary logical-replication frames (protocol version 1).

Fixed-offset fields (tag, relation id, Begin commit time) are read with SQL
byte functions. Variable-length bodies (Relation column lists and row tuples)
need a sequential walk, done by a small Arrow-batched pandas UDF that only
sees Relation, Insert, Update and Delete frames.

Frames depend on earlier frames of their stream: the commit time comes from
the latest Begin frame and column names from the latest Relation frame with
the same id. The log is therefore read twice. The first reading keeps the
fixed-size fields of each frame and the rare relation definitions. From these
come commit times and places within transactions, by chunked scans that spread
a single stream over many tasks (``ordered.running``), and the spans of the log
in which a definition holds. The second reading decodes the rows.
"""

from __future__ import annotations

import struct
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import PG_EPOCH_MICROS, latency_ms
from logtide.operators.ordered import chunk_width, running
from logtide.operators.quantiles import materialize
from logtide.operators.wal2json import first_arrival, once

# Functions of this module run on executors; ship them by value so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTES = "drasi sink webhook"
MIN_BEGIN_BYTES = 21

BODY_SCHEMA = T.StructType([
    T.StructField("rel_id", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("type_ids", T.ArrayType(T.IntegerType())),
    T.StructField("key_columns", T.ArrayType(T.StringType())),
    T.StructField("old_kind", T.StringType()),
    T.StructField("old_cells", T.ArrayType(T.StringType())),
    T.StructField("old_flags", T.ArrayType(T.StringType())),
    T.StructField("new_cells", T.ArrayType(T.StringType())),
    T.StructField("new_flags", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def _cstring(buf: bytes, pos: int) -> tuple[str, int]:
    end = buf.index(b"\x00", pos)
    return buf[pos:end].decode("utf-8", errors="replace"), end + 1


def _tuple(buf: bytes, pos: int) -> tuple[list, list, int]:
    (count,) = struct.unpack_from(">h", buf, pos)
    pos += 2
    cells, flags = [], []
    for _ in range(count):
        kind = chr(buf[pos])
        pos += 1
        if kind == "t" or kind == "b":
            (length,) = struct.unpack_from(">i", buf, pos)
            pos += 4
            if length < 0 or pos + length > len(buf):
                raise ValueError("cell overruns frame")
            cells.append(buf[pos:pos + length].decode("utf-8", errors="replace"))
            pos += length
        else:
            cells.append(None)
        flags.append(kind)
    return cells, flags, pos


def parse_body(buf: bytes) -> dict:
    """Decode the variable part of one R, I, U or D frame."""
    out: dict = {}
    try:
        tag = chr(buf[0])
        (rel_id,) = struct.unpack_from(">I", buf, 1)
        out["rel_id"] = rel_id
        pos = 5
        if tag == "R":
            out["schema_name"], pos = _cstring(buf, pos)
            out["table_name"], pos = _cstring(buf, pos)
            pos += 1  # replica identity setting
            (count,) = struct.unpack_from(">h", buf, pos)
            pos += 2
            names, types, keys = [], [], []
            for _ in range(count):
                flag = buf[pos]
                name, pos = _cstring(buf, pos + 1)
                (type_id, _modifier) = struct.unpack_from(">ii", buf, pos)
                pos += 8
                names.append(name)
                types.append(type_id)
                if flag == 1:
                    keys.append(name)
            out.update(columns=names, type_ids=types, key_columns=keys)
        elif tag in ("I", "U", "D"):
            marker = chr(buf[pos])
            if marker in ("O", "K"):
                out["old_kind"] = marker
                out["old_cells"], out["old_flags"], pos = _tuple(buf, pos + 1)
                if tag == "U":
                    marker = chr(buf[pos])
            if tag in ("I", "U"):
                if marker != "N":
                    raise ValueError("missing new tuple")
                out["new_cells"], out["new_flags"], pos = _tuple(buf, pos + 1)
            elif "old_cells" not in out:
                raise ValueError("delete without key tuple")
    except (IndexError, ValueError, struct.error) as exc:
        out["error"] = str(exc) or type(exc).__name__
    return out


@F.pandas_udf(BODY_SCHEMA)
def _parse_bodies(values: pd.Series) -> pd.DataFrame:
    rows = [parse_body(bytes(v)) if v is not None else {"error": "null frame"} for v in values]
    return pd.DataFrame({
        f.name: pd.Series([r.get(f.name) for r in rows], dtype=object) for f in BODY_SCHEMA.fields
    })


VALID_MICROS = (-62_135_596_800_000_000, 253_402_300_799_999_999)


def _be_int(value: Column, start: int, length: int, signed: bool = True) -> Column:
    return F.conv(F.hex(F.substring(value, start, length)), 16, -10 if signed else 10).cast("long")


def _fields(raw: DataFrame) -> DataFrame:
    """Frames with tag, length, Begin commit time and relation id."""
    tag = F.substring("value", 1, 1).cast("string")
    length = F.octet_length("value")
    begin_ok = (tag == "B") & (length >= MIN_BEGIN_BYTES)
    # Corrupt times beyond the years 1 to 9999 count as missing.
    micros = F.try_add(_be_int(F.col("value"), 10, 8), F.lit(PG_EPOCH_MICROS))
    commit = F.when(micros.between(*VALID_MICROS), F.timestamp_micros(micros))
    return (
        raw.select("stream_id", "seq", "value", "observed_at")
        .withColumn("tag", tag)
        .withColumn("frame_bytes", length.cast("int"))
        .withColumn("begin_ts", F.when(begin_ok, commit))
        .withColumn("begin_seq", F.when(tag == "B", F.col("seq")))
        .withColumn("rel_id", F.when(tag.isin("R", "I", "U", "D") & (length >= 5), _be_int(F.col("value"), 2, 4, False)))
    )


def frames(raw: DataFrame) -> DataFrame:
    """Deduplicated frames with tag, length and Begin commit time."""
    return _fields(first_arrival(raw.select("stream_id", "seq", "value", "observed_at"), ["stream_id", "seq"]))


def _first_frames(fields: DataFrame, *columns: str | Column) -> DataFrame:
    """Some columns of the first copy of each frame; of copies that arrived together, all callers take the same."""
    kept = fields.select("stream_id", "seq", "observed_at", F.xxhash64("value").alias("__hash"), *columns)
    return first_arrival(kept, ["stream_id", "seq"]).drop("__hash")


def heads(raw: DataFrame) -> DataFrame:
    """Deduplicated frames without their bodies, but for the ``definition`` in Relation frames."""
    definition = F.when(F.col("tag") == "R", F.col("value")).alias("definition")
    return _first_frames(_fields(raw), "tag", "frame_bytes", "begin_ts", "begin_seq", "rel_id", definition)


def with_commit_time(fr: DataFrame, width: float | None = None) -> DataFrame:
    """Attach the commit time of the latest valid Begin frame, and the position of the latest of any length."""
    return running(
        fr, ["stream_id"], ["seq"],
        lasts={"commit_ts": F.col("begin_ts"), "txn_seq": F.col("begin_seq")},
        width=width,
    )


def commit_times(raw: DataFrame) -> DataFrame:
    """Every frame with the commit time of the transaction it belongs to."""
    return with_commit_time(materialize(heads(raw).drop("definition"))).select("stream_id", "seq", "tag", "commit_ts", "observed_at")


def _versions() -> WindowSpec:
    """The Relation frames of one relation id in log order: one per connection, so few."""
    return Window.partitionBy("stream_id", "rel_id").orderBy("seq")


def relations(raw: DataFrame) -> DataFrame:
    """Versioned relation registry: one row per Relation frame.

    ``valid_to_seq`` is the position of the next Relation frame with the same
    stream and relation id.
    """
    rel = once(heads(raw).where(F.col("tag") == "R"), _parse_bodies("definition"), "body")
    return rel.where(F.col("body.error").isNull()).select(
        "stream_id",
        F.col("rel_id").cast("int").alias("rel_id"),
        "seq",
        F.lead("seq").over(_versions()).alias("valid_to_seq"),
        F.col("body.schema_name").alias("schema_name"),
        F.col("body.table_name").alias("table_name"),
        F.col("body.columns").alias("columns"),
        F.col("body.type_ids").alias("type_ids"),
        F.col("body.key_columns").alias("key_columns"),
    )


def _definitions(head: DataFrame) -> DataFrame:
    """The span of the log in which each definition of a relation holds, from ``rel_seq`` to before ``__until``.

    Definitions are sent again after each reconnect. Those that change nothing
    are left out, so a relation has few spans however long the log is. A frame
    that cannot be read defines nothing.
    """
    rel = once(head.where(F.col("tag") == "R"), _parse_bodies("definition"), "body").select(
        "stream_id", "rel_id", "seq", F.struct("body.schema_name", "body.table_name", "body.columns", "body.error").alias("__def"))
    new = rel.withColumn("__before", F.lag("__def").over(_versions())).where(~F.col("__def").eqNullSafe(F.col("__before")))
    named = F.when(F.col("__def.error").isNull(), F.col("__def"))
    return new.select("stream_id", "rel_id", F.col("seq").alias("rel_seq"), F.lead("seq").over(_versions()).alias("__until"),
                      *[named[c].alias(c) for c in ("schema_name", "table_name", "columns")])


def resolved_rows(raw: DataFrame, with_ordinal: bool = True, head: DataFrame | None = None) -> DataFrame:
    """Insert, update and delete frames with commit time, ordinal and relation.

    Columns: stream_id, seq, observed_at, tag, frame_bytes, commit_ts,
    ordinal (NULL unless ``with_ordinal``, which costs one more ordered scan),
    rel_seq (position of the relation definition, NULL if unknown),
    schema_name, table_name, columns and the parsed tuple cells (``body``).
    ``head`` has the stored ``heads`` of the frames, if the caller has them.
    """
    head = materialize(heads(raw)) if head is None else head
    width = chunk_width(head, "seq")
    dml = F.col("tag").isin("I", "U", "D")
    timed = with_commit_time(head.select("stream_id", "seq", "tag", "begin_ts", "begin_seq"), width)
    if with_ordinal:
        # Position among the row frames of the same transaction.
        numbered = running(
            timed, ["stream_id", "txn_seq"], ["seq"],
            sums={"__n": F.when(dml, F.lit(1)).otherwise(F.lit(0))},
            width=width,
        ).withColumn("ordinal", (F.col("__n") - 1).cast("int"))
    else:
        numbered = timed.withColumn("ordinal", F.lit(None).cast("int"))
    meta = numbered.where(dml).select("stream_id", "seq", "commit_ts", "ordinal")
    parsed = once(_fields(raw).where(dml), _parse_bodies("value"), "parsed")
    cells = F.struct(*[f"parsed.{c}" for c in ("old_cells", "new_cells", "new_flags", "error")])
    rows = _first_frames(parsed, "tag", "frame_bytes", "rel_id", cells.alias("body")).join(meta, ["stream_id", "seq"])
    d = _definitions(head).withColumnsRenamed({"stream_id": "__stream", "rel_id": "__rel"})
    held = (F.col("stream_id") == F.col("__stream")) & (F.col("rel_id") == F.col("__rel")) & (F.col("seq") > F.col("rel_seq")) & (
        F.col("__until").isNull() | (F.col("seq") < F.col("__until")))
    return rows.join(d, held, "left").drop("__stream", "__rel", "__until")


def _cell(cols: Column, cells: Column, name: str) -> Column:
    n = F.least(F.size(cols), F.size(cells))
    pos = F.array_position(F.slice(cols, 1, n), F.lit(name))
    return F.when((n > 0) & (pos > 0), F.element_at(cells, pos.cast("int")))


def _of_table(rows: DataFrame, table: str) -> DataFrame:
    return rows.where(
        (F.col("schema_name") == "public") & (F.col("table_name") == table) & F.col("body.error").isNull()
    )


def _image(name: str) -> Column:
    """A column of the new tuple; NULL for deletes."""
    return F.when(F.col("tag") != "D", _cell(F.col("columns"), F.col("body.new_cells"), name))


def _changes(rows: DataFrame, *columns: Column) -> DataFrame:
    """Typed changes of one table, with the given columns behind the id in ``row_id``."""
    cols = F.col("columns")
    is_delete = F.col("tag") == "D"
    row_id = F.when(is_delete, _cell(cols, F.col("body.old_cells"), "id")).otherwise(_image("id"))
    n = F.least(F.size(cols), F.size(F.col("body.new_flags")))
    pairs = F.arrays_zip(F.slice(cols, 1, n).alias("c"), F.slice(F.col("body.new_flags"), 1, n).alias("f"))
    unchanged = F.when(is_delete, F.array().cast("array<string>")).otherwise(
        F.transform(F.filter(pairs, lambda p: p["f"] == "u"), lambda p: p["c"])
    )
    return rows.select(
        "stream_id", "seq", "ordinal",
        F.when(F.col("tag") == "I", "INSERT").when(F.col("tag") == "U", "UPDATE").otherwise("DELETE").alias("op"),
        F.col("tag").alias("source_op"),
        row_id.try_cast("bigint").alias("row_id"),
        *columns,
        F.try_to_timestamp(_image("created_at")).alias("created_at"),
        F.try_to_timestamp(_image("updated_at")).alias("updated_at"),
        _image("channel").alias("channel"),
        "commit_ts", "observed_at",
        F.col("frame_bytes").alias("payload_bytes"),
        unchanged.alias("unchanged"),
    )


def decode_changes(raw: DataFrame) -> DataFrame:
    """Typed changes of ``public.orders`` from replication frames."""
    return _changes(
        _of_table(resolved_rows(raw), "orders"), _image("customer_id").alias("customer_id"),
        _image("amount").try_cast("decimal(12,2)").alias("amount"), _image("currency").alias("currency"), _image("status").alias("status"),
    ).withColumnRenamed("row_id", "order_id")


def decode_customer_changes(raw: DataFrame) -> DataFrame:
    """Typed changes of ``public.customers`` from replication frames; text is kept exactly as sent."""
    texts = [_image(c).alias(c) for c in ("external_customer_id", "email", "full_name", "tier")]
    return _changes(_of_table(resolved_rows(raw), "customers"), *texts).withColumnRenamed("row_id", "customer_id").drop(
        "source_op", "channel", "payload_bytes")


# The standing queries whose matches the stateless consumer tags, as
# (query id, predicate on amount and status); a missing amount counts as 0.
FAN_OUT_QUERIES = [
    ("high-value-orders", "amount >= 500 AND status IN ('PAID', 'SHIPPED')"),
    ("cancelled-orders", "status = 'CANCELLED'"),
    ("rush-orders", "amount >= 200 AND status = 'PAID'"),
]


def observations(raw: DataFrame, run_label: str | None = None,
                 queries: list[tuple[str, str]] | None = None) -> DataFrame:
    """Plain observations of order inserts and updates plus tagged copies.

    Each matching query in ``queries`` (default: high-value orders only, as
    the capture consumer does) adds an equal row whose notes name the query.
    """
    if queries is None:
        queries = FAN_OUT_QUERIES[:1]
    rows = _of_table(resolved_rows(raw, with_ordinal=False), "orders").where(F.col("tag").isin("I", "U"))
    cols, cells = F.col("columns"), F.col("body.new_cells")
    amount = F.nanvl(F.coalesce(_cell(cols, cells, "amount").try_cast("double"), F.lit(0.0)), F.lit(0.0))
    status = _cell(cols, cells, "status")
    suffix = f" [{run_label}]" if run_label else ""
    tags = [F.lit(NOTES + suffix)]
    base = rows.select(
        F.col("commit_ts"), F.col("observed_at"), F.col("frame_bytes"), F.col("tag"),
        F.coalesce(_cell(cols, cells, "id"), F.lit("unknown")).alias("__id"),
        amount.alias("amount"), status.alias("status"),
    )
    for qid, predicate in queries:
        tags.append(F.when(F.expr(f"coalesce({predicate}, false)"), F.lit(f"drasi filtered [{qid}]{suffix}")))
    tagged = base.withColumn("notes", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())))
    return tagged.select(
        F.lit(None).cast("string").alias("run_id"),
        F.lit("drasi").alias("approach"),
        F.col("__id").alias("source_event_id"),
        F.col("commit_ts").alias("source_commit_ts"),
        "observed_at",
        latency_ms(F.col("observed_at"), F.col("commit_ts")).alias("latency_ms"),
        F.col("frame_bytes").alias("payload_bytes"),
        F.when(F.col("tag") == "I", "INSERT").otherwise("UPDATE").alias("operation"),
        "notes",
    )


def rejects(raw: DataFrame) -> DataFrame:
    """Frames the decoder cannot use, one reason each (first that applies).

    short_begin: a Begin frame under 21 bytes; unknown_relation: a row frame
    whose relation id has no earlier Relation frame in its stream;
    no_commit_time: a row frame with no earlier valid Begin frame.
    """
    head = materialize(heads(raw))
    short = head.where((F.col("tag") == "B") & (F.col("frame_bytes") < MIN_BEGIN_BYTES)).select(
        "stream_id", "seq", F.lit("short_begin").alias("reason")
    )
    rows = resolved_rows(raw, with_ordinal=False, head=head)
    bad_rows = rows.select(
        "stream_id", "seq",
        F.when(F.col("rel_seq").isNull(), "unknown_relation")
        .when(F.col("commit_ts").isNull(), "no_commit_time").alias("reason"),
    ).where(F.col("reason").isNotNull())
    return short.unionByName(bad_rows)
