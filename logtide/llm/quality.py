"""Document quality by weak supervision.

Several rules look at a document and vote good, vote bad, or abstain. How far
each rule can be trusted is not set by hand: expectation-maximisation over the
votes of the whole corpus estimates, for good and for bad documents, how often
each rule gives each vote. The posterior probability that a document is good
then decides, so one strict rule alone cannot throw a document out.

Only the number of documents per distinct combination of votes leaves the
executors. There are at most 3 ** len(RULES) combinations, whatever the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logtide.llm.common import put_back, set_aside, utf8
from logtide.session import limit_batches

SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
OTHER = bytes(c for c in range(0x80) if not chr(c).isalpha() and chr(c) not in " \t\n\x0b\x0c\r")
WINDOW = 5

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_distinct_words", "n_lines", "n_upper", "n_lower", "n_marks", "n_other")
FEATURE_TYPE = StructType([StructField(f, LongType()) for f in FEATURES])


def _repeated_words(words: list[bytes], vocabulary: dict[bytes, int]) -> int:
    """How many words lie in a five-word window that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    ids = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    base, keys = len(vocabulary), ids
    if base ** WINDOW < 2 ** 63:
        keys = ids[: len(ids) - WINDOW + 1].copy()
        for i in range(1, WINDOW):
            keys = keys * base + ids[i: len(ids) - WINDOW + 1 + i]
    else:  # rename prefixes densely, so that the next product fits again
        for i in range(1, WINDOW):
            keys = np.unique(keys[:-1] * base + ids[i:], return_inverse=True)[1]
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(keys, again))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: bytes) -> tuple[int, ...]:
    """The FEATURES of one text given as UTF-8 bytes."""
    words = text.split()
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(words))}
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    count = lambda chars: len(text) - len(text.translate(None, chars))
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)), count(SYMBOLS),
            len(lines) - len(set(lines)), _repeated_words(words, vocabulary), len(vocabulary),
            len(lines), count(UPPER), count(LOWER), count(b"!?"), count(OTHER))


@F.arrow_udf(FEATURE_TYPE)
def _features(texts: pa.Array) -> pa.Array:
    rows = [measure(t.as_py()) for t in texts]
    columns = zip(*rows) if rows else [[] for _ in FEATURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(FEATURES))


_features = _features.asNondeterministic()  # keeps Spark from running it once more for a filter


def _share(part: str, whole: Column) -> Column:
    return F.col(f"_f.{part}") / F.greatest(whole, F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Each rule: when it votes bad, when it votes good; it abstains otherwise."""
    words = F.col("_f.n_words")
    letters = F.col("_f.n_upper") + F.col("_f.n_lower")
    repeated, distinct = _share("n_repeat_words", words), _share("n_distinct_words", words)
    symbols, marks = _share("n_symbols", words), _share("n_marks", words)
    upper, lines = _share("n_upper", letters), _share("n_dup_lines", F.col("_f.n_lines"))
    length, other = _share("word_chars", words), _share("n_other", F.col("_f.word_chars"))
    return {
        "repetition": (repeated > 0.15, repeated < 0.02),
        "vocabulary": (distinct < 0.2, distinct > 0.35),
        "symbols": (symbols > 0.2, symbols < 0.05),
        "shouting": (upper > 0.5, upper < 0.2),
        "exclamations": (marks > 0.3, marks < 0.05),
        "repeated_lines": (lines > 0.3, (lines < 0.05) & (F.col("_f.n_lines") > 1)),
        "word_length": ((length < 2.5) | (length > 15), length.between(3.5, 11)),
        "punctuation": (other > 0.25, other < 0.06),
    }


def _votes() -> Column:
    """One digit per rule: 0 bad, 1 good, 2 no vote."""
    return F.concat(*[F.when(bad, "0").when(good, "1").otherwise("2") for bad, good in rules().values()])


def fit(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Posterior probability of a good document for each combination of votes.

    patterns: documents per combination. The model is a mixture of two classes
    with independent rules. It starts with every document that has a bad vote as
    suspect, which also fixes which of the two classes is the good one.
    """
    if not patterns:
        return {}
    keys = sorted(patterns)
    votes = np.array([[int(v) for v in k] for k in keys])
    weight = np.array([patterns[k] for k in keys], float)
    shown = np.stack([votes == v for v in range(3)], axis=2).astype(float)
    # Most rules see one kind of fault only, so one bad vote makes a document suspect at the start.
    posterior = np.where((votes == 0).any(1), 0.1, 0.95)
    for _ in range(rounds):
        log_odds = 0.0
        for p, sign in ((posterior, 1), (1 - posterior, -1)):
            total = (weight * p).sum()
            rates = (np.einsum("i,irv->rv", weight * p, shown) + 0.5) / (total + 1.5)
            log_odds = log_odds + sign * (np.log(total + 1) + np.einsum("irv,rv->i", shown, np.log(rates)))
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(updated - posterior).max() < 1e-6:
            break
        posterior = updated
    return dict(zip(keys, posterior.tolist()))


def judge(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add the struct column ``quality_`` to documents.

    It has the counts of FEATURES, ``base_failed`` (fewer than ten words, or
    over a fifth of them in repeated five-word windows), ``posterior`` and
    ``kept``: not base_failed, and a posterior of ``least`` or more. A null
    text counts as empty and is not kept. Other columns, repeated rows and
    ties are left alone: each row is judged by its text only. An empty table
    stays empty. An existing column ``quality_`` is replaced.

    The text is measured twice, once to fit and once to judge, which costs
    less than writing the corpus out in between.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    alone = docs.select(_features(utf8(text)).alias("_f")).select(_votes().alias("votes"))
    counted = {r["votes"]: r["n"] for r in alone.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    odds = spark.createDataFrame(sorted(fit(counted).items()), "_votes string, _posterior double")
    words = F.col("_f.n_words")
    failed = (words < 10) | (100 * F.col("_f.n_repeat_words") > 20 * words)
    docs = docs.drop("quality_")
    judged = (
        set_aside(docs, text)
        .withColumn("_f", _features(utf8(text)))
        .withColumn("_votes", _votes())
        # At most 3 ** len(rules()) rows.
        .join(F.broadcast(odds), "_votes", "left")
        .withColumn("quality_", F.struct(
            *[F.col(f"_f.{f}").alias(f) for f in FEATURES],
            failed.alias("base_failed"),
            F.col("_posterior").alias("posterior"),
            (~failed & (F.coalesce("_posterior", F.lit(0.0)) >= least)).alias("kept")))
    )
    return judged.select(*put_back(docs, text), "quality_")
