"""The corpus operators applied to whole tables.

Each job takes the session and the folder that holds ``<name>.parquet`` for
each table. Operators return their real output; some jobs condense it to
counts and checksums per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import (
    bulk_packing, byte_bpe, fill_in_middle, line_runs, packed_output, quality, repeated_bytes, secrets, sharding, simhash, spotsigs, warc,
    whitening)
from logtide.llm.common import read, utf8
from logtide.llm.tokens import ranks_path


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict per document."""
    judged = quality.judge(read(spark, tables_dir, "documents", "doc_id", "text"))
    return judged.select("doc_id", *[f"quality_.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior")])


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the line runs that repeat earlier ones."""
    return line_runs.drop_repeated_runs(read(spark, tables_dir, "documents", "doc_id", "text"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates per document."""
    groups = simhash.near_duplicates(read(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets per document."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(secrets.listed(F.col("known_")), 256).alias("base_sha256"), secrets.listed(F.col("secrets_")).alias("spans"))


def write_packed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed rows of token ids over all documents."""
    return packed_output.packed_rows(read(spark, tables_dir, "documents", "doc_id", "text"), ranks_path())


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens, over the whole corpus at once."""
    return bulk_packing.pack_documents(read(spark, tables_dir, "documents", "doc_id", "text"), ranks_path())


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and of its edited text, with their likeness."""
    compared = spotsigs.compare_edited(read(spark, tables_dir, "documents", "doc_id", "text"))
    return compared.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.written(F.col("found")).alias("fingerprint"),
        spotsigs.written(F.col("edited_found")).alias("edited_fingerprint"), "near_edited", "near_next")


def archive_and_read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and describe each record."""
    archives = warc.archive_pages(read(spark, tables_dir, "pages", "page_id", "url", "html"))
    return warc.read_chunks(archives, with_data=False).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of each document's ids and of the text they decode to."""
    encoded = byte_bpe.encode_and_decode(read(spark, tables_dir, "documents", "doc_id", "text"), ranks_path())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    return repeated_bytes.remove_repeats(read(spark, tables_dir, "documents", "doc_id", "text"))


def whiten_embeddings(spark: SparkSession, tables_dir: str, most: int = 32) -> DataFrame:
    """The strongest whitened components of each embedding, with the share of the variance that each explains."""
    usable = read(spark, tables_dir, "embeddings", "vec_id", "embedding").where(whitening.usable("embedding"))
    vectors = usable.select("vec_id", whitening.in_steps("embedding", 64, 1_000_000).alias("x"))
    model = whitening.fit(vectors, "x", most)
    error = whitening.identity_error(vectors, "x", model)
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    rows = whitening.whiten(vectors, "x", "vec_id", model).select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        F.col("key").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"), F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shuffle all documents into shards, and say where each would be with one shard more."""
    written = sharding.write_shards(read(spark, tables_dir, "documents", "doc_id", "text"), shards)
    text = utf8("record.text")
    return written.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        sharding.shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the documents rearranged for filling in their middle, and of the texts restored from them."""
    return fill_in_middle.digests(fill_in_middle.rearrange(read(spark, tables_dir, "documents", "doc_id", "text")))
