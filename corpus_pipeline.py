"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. All but the last return the columns they were given.
``run`` writes each stage's result below the shared checkpoint folder and
reads it back for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import bulk_packing, line_runs, quality, secrets, simhash
from logtide.llm.common import put_back, set_aside, stored, text_or_empty
from logtide.llm.tokens import ranks_path


USED = ("doc_id", "text")  # each stage sets the other columns aside, so their names clash with none of its own


def _updated(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of docs from a changed frame, with the character count brought up to date."""
    changed = changed.select(*put_back(docs, *USED))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length(text_or_empty("text")).cast(docs.schema["n_chars"].dataType))
    return changed


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge(set_aside(docs, *USED)).where("quality_.kept").select(*put_back(docs, *USED))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete line runs that stand in an earlier place, and documents of which no word is left."""
    cleaned = line_runs.drop_repeated_runs(set_aside(docs, *USED))
    return _updated(docs, cleaned.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    A document without an id counts as having the largest. Unlike documents may share an id,
    so the hash of the text tells them apart.
    """
    place = F.struct(F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("digest"))
    known = set_aside(docs, *USED).withColumn("_place", place)
    first = simhash.near_duplicates(known, "_place").where("component = _place").select("_place").distinct()
    return known.join(first, "_place", "left_semi").dropDuplicates(["_place"]).select(*put_back(docs, *USED))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    found = secrets.find_secrets(set_aside(docs, *USED))
    return _updated(docs, found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets_"))))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; each piece comes with its ids."""
    return bulk_packing.pack_documents(docs, ranks_path(), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
