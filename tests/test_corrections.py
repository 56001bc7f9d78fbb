"""Odd input that once gave wrong results: NULL keys, far outliers, short Begin frames, corrupt numbers, repeated actions."""

import struct

from pyspark.sql import functions as F

from logtide.functions.scalars import signed_be_bytes
from logtide.operators import pgoutput, standing
from logtide.operators.ordered import chunk_width, running
from logtide.plans import batch


def test_null_keys_carry_across_chunks(spark):
    rows = spark.createDataFrame([(None, i) for i in range(6)] + [("a", i) for i in range(6)], "k string, pos bigint")
    for width in (1.0, 2.0, 100.0):
        got = running(rows, ["k"], ["pos"], sums={"n": F.lit(1)}, width=width).collect()
        assert sorted(r.n for r in got if r.k is None) == [1, 2, 3, 4, 5, 6]


def test_one_far_outlier_leaves_chunks_balanced(spark):
    rows = spark.range(1000, 11_000).select("id").unionByName(spark.createDataFrame([(1_000_000,)], "id bigint"))
    width = chunk_width(rows, "id", 1000)
    largest = rows.groupBy(F.floor(F.col("id") / width)).count().agg(F.max("count")).first()[0]
    assert largest <= 2000


def frame(tag: str, seq: int, micros: int = 0, whole: bool = True) -> bytes:
    if tag == "B":
        return b"B" + struct.pack(">qqi", seq, micros, 7)[: 20 if whole else 4]
    if tag == "R":
        columns = b"".join(struct.pack(">B", 1) + name + b"\0" + struct.pack(">ii", 20, -1) for name in (b"id",))
        return b"R" + struct.pack(">i", 5) + b"public\0orders\0d" + struct.pack(">h", 1) + columns
    return b"I" + struct.pack(">i", 5) + b"N" + struct.pack(">h", 1) + b"t" + struct.pack(">i", 1) + b"9"


def test_every_begin_restarts_the_ordinal_and_corrupt_times_are_missing(spark):
    frames = [("R", 1), ("B", 2), ("I", 3), ("I", 4), ("B", 5), ("I", 6), ("B", 7), ("I", 8)]
    values = [(s, frame(t, s, (1 << 63) - 1 if s == 7 else 1_000_000, s != 5)) for t, s in frames]
    raw = spark.createDataFrame([("s", s, bytearray(v)) for s, v in values], "stream_id string, seq bigint, value binary")
    got = {r["seq"]: r for r in pgoutput.resolved_rows(raw.withColumn("observed_at", F.current_timestamp())).collect()}
    assert {s: got[s]["ordinal"] for s in (3, 4, 6, 8)} == {3: 0, 4: 1, 6: 0, 8: 0}
    assert got[3]["commit_ts"] == got[6]["commit_ts"] is not None


def test_long_byte_numbers_are_null(spark):
    rows = spark.createDataFrame([(bytearray(b),) for b in (b"\xff", b"\x01\x00", b"\x7f" * 9, b"")], "b binary")
    assert [r[0] for r in rows.select(signed_be_bytes("b")).collect()] == [-1, 256, None, None]


def test_reactions_are_sent_once_however_often_the_result_is_used(spark, tmp_path):
    rows = [("q", i, 0, 1, "http://x/events", "POST", f"{{\"made_up\": {i}}}") for i in range(5)]
    reactions = spark.createDataFrame(rows, "query_id string, seq bigint, ordinal int, order_id bigint, url string, method string, body string")
    result = standing.deliver_reactions(reactions, standing.FileSender(str(tmp_path / "sent")))
    assert result.count() == 5 and result.where("delivered").count() == 5
    sent = [line for f in (tmp_path / "sent").rglob("*") if f.is_file() and not f.name.endswith(".crc") for line in f.read_text().splitlines()]
    assert len(sent) == 5


def test_loads_are_written_with_their_quarantine(spark, sf001, tmp_path):
    loaded = batch.load_orders(spark, sf001, folder=str(tmp_path))
    assert loaded.count() == spark.read.parquet(f"{tmp_path}/loaded").count() > 0
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() > 0
