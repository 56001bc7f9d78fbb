"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import checkpoint_root, work_dir

# A word is a run of characters other than space and the ASCII controls 9-13.
# bytes.split() cuts at exactly these, so splitting UTF-8 bytes gives the same words.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One table, restricted to the named columns."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def text_or_empty(col: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(col), F.lit(""))


def utf8(col: str) -> Column:
    """The text column as UTF-8 bytes, null read as empty."""
    return text_or_empty(col).cast("binary")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others within one column ``others``, where their names clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("others"))


def put_back(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs`` as they were, to be selected from a frame made by ``set_aside``; used ones as they are now."""
    return [F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    This cuts lineage with files every executor can reach, so a lost executor
    costs a reread and no recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint a frame of an iteration; Spark drops the files once unused."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
