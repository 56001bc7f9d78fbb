"""Document fingerprints from the words that follow common words.

Wherever one of the most common words stands, the next two other words form a
signature. Running prose is full of such places; menus, tables and lists have
few, so a page keeps its fingerprint when only its frame changes. Likeness is
the Jaccard similarity of two signature sets.

Sets of very different size cannot be alike: the similarity is at most the
smaller size over the larger. The pair search therefore partitions by set size
and joins only neighbouring partitions, on rare signatures, and the comparison
gives up where the sizes already rule a pair out.

Everything is made of SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import text_or_empty
from logtide.operators.ordered import chunk_width, neighbours

# The most common words of English, French, German and Spanish.
COMMON_WORDS = tuple("""
the of and to in a is that it for on was be with as this by are an from
de la le et les des en un du une que est pour qui dans au sur par
der die und den von zu das mit sich des auf für ist im dem ein eine
el y los se del las por con una su es al lo
""".split())
CHAIN = 2
MARK = "\x01"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind a value once for use at several places in a nested function."""
    return F.transform(F.array(value), body)[0]


def _short_hash(*values: Column) -> Column:
    return F.xxhash64(*values).bitwiseAND(F.lit(0xFFFFFFFF))


def signatures(text: Column, common: tuple[str, ...] = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """The sorted set of signatures of a text, as 32-bit numbers.

    Case and anything but letters are ignored. A text without a complete chain has its whole
    sequence of words as the one signature, so every text has a fingerprint
    and equal texts have equal ones.
    """
    words = "|".join(sorted(set(common), key=lambda w: (-len(w), w)))
    marked = F.regexp_replace(F.lower(text), rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})[^\p{{L}}]*+", MARK)
    tokens = F.split(marked, rf"[^\p{{L}}{MARK}]+")

    def spotted(t: Column) -> Column:
        parts = [F.slice(t, i + 1, F.greatest(F.size(t) - chain + 1, F.lit(0))).alias(f"w{i}") for i in range(chain)]
        spots = F.filter(F.arrays_zip(*parts), lambda c: c["w0"].startswith(MARK))
        found = F.transform(spots, lambda c: _short_hash(*[F.translate(c[f"w{i}"], MARK, "") for i in range(chain)]))
        whole = F.array(_short_hash(F.translate(F.array_join(t, " "), MARK, "")))
        return _let(found, lambda s: F.when(F.size(s) > 0, F.array_sort(F.array_distinct(s))).otherwise(whole))

    return _let(F.filter(tokens, lambda t: t != ""), spotted)


def written(found: Column) -> Column:
    """A signature set as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if it cannot reach ``least``."""
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return F.when(bound < least, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def following(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, next): the next larger key of each; after the largest comes the smallest."""
    ids = docs.select(F.col(key).alias("key")).where("key is not null").distinct()
    first = ids.agg(F.min("key")).first()[0]
    linked = neighbours(ids, [], ["key"], ["key"], prev=None, nxt="after", width=chunk_width(ids, "key", 20_000))
    return linked.select("key", F.coalesce("after.key", F.lit(first)).alias("next"))


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints hold when half of a text is replaced, and how much neighbours share.

    The edited text of a document has its second half replaced by as much of
    the beginning of the next document, or all of it. Returns (key, text,
    edited, found, edited_found, near_edited, near_next); the found columns
    are signature sets. A null text counts as empty. A null key sorts first.
    Where a key repeats, every row comes back, and the one whose beginning
    sorts first serves as the next document of others.
    """
    unset = -(1 << 63)
    half = F.floor(F.length("text") / 2).cast("int")
    # With no null keys, both joins can read the same shuffled texts.
    keyed = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(unset)).alias("key"), text_or_empty(text).alias("text"))
    texts = keyed.withColumn("found", signatures(F.col("text")))
    wanted = keyed.groupBy("key").agg(F.max(half).alias("half")).join(following(keyed, "key"), "key")
    lent = (wanted.select(F.col("key").alias("to"), F.col("next").alias("key"), "half").join(texts, "key")
            .groupBy("to").agg(F.min(F.struct(F.substring(F.col("text"), F.lit(1), F.col("half")).alias("start"), "found")).alias("next")))
    both = texts.join(lent.withColumnRenamed("to", "key"), "key")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next.start"), F.lit(1), half))
    compared = (both.withColumn("edited", edited).withColumn("edited_found", signatures(F.col("edited")))
                .withColumn("near_edited", likeness(F.col("found"), F.col("edited_found")))
                .withColumn("near_next", likeness(F.col("found"), F.col("next.found"))))
    return compared.withColumn(key, F.when(F.col("key") != unset, F.col("key"))).select(
        key, "text", "edited", "found", "edited_found", "near_edited", "near_next")


def _prefix(size: Column, least: float) -> Column:
    """How many of the rarest signatures two sets this large must share one of."""
    return size - F.ceil(size * least).cast("int") + 1


def similar_pairs(fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """(a, b, likeness) between distinct signature sets that are at least so alike.

    fingerprints: (key, found), of which equal sets are first reduced to their
    smallest key. Sets are partitioned by size so that only equal and
    neighbouring partitions can hold similar ones. Within those, two similar
    sets share one of their rarest signatures, so the join runs on these alone.
    """
    distinct = fingerprints.groupBy("found").agg(F.min("key").alias("key"))
    part = F.floor(F.log(F.size("found")) / -math.log(least)).cast("int")
    spread = distinct.select("key", "found", part.alias("part"), F.explode("found").alias("s"))
    counts = spread.groupBy("s").agg(F.count("*").alias("n"))
    ranked = (spread.select("key", "s").join(counts, "s").groupBy("key")
              .agg(F.sort_array(F.collect_list(F.struct("n", "s"))).alias("rare")))
    prefixes = (distinct.join(ranked, "key").withColumn("part", part)
                .withColumn("s", F.explode(F.slice("rare.s", F.lit(1), _prefix(F.size("found"), least))))
                .select("key", "found", "part", "s"))
    left = prefixes.select(F.col("key").alias("a"), F.col("found").alias("fa"), "s", F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"),
                           F.col("part").alias("own"))
    right = prefixes.select(F.col("key").alias("b"), F.col("found").alias("fb"), "s", "part")
    pairs = left.join(right, ["s", "part"]).where("a != b and (own < part or a < b)")
    return (pairs.withColumn("likeness", likeness(F.col("fa"), F.col("fb"), least)).where(F.col("likeness") >= least)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness").distinct())
