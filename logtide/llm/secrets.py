"""Secrets in texts: known forms, and strings that a test battery finds random.

Known forms are assignments to names like password or token, access key ids,
and long lower-case hex strings. Beyond those, every long token that mixes
letters and digits is a candidate. Its encoding (hex, base 36, 62 or 64) gives
the alphabet, and three tests ask whether its characters could be independent
uniform draws from it: a chi-squared test of the symbol counts, a runs test of
the upper and lower half of the alphabet, and the serial correlation of
neighbours. Written words, paths and numbered names fail; keys pass. Where a
known form is only part of a token, as in an access key id joined to its secret
key, what is left of the token is tested by itself too.

Testing many tokens rejects some real keys by chance. Rejections are therefore
held to a false-discovery rate over the whole corpus, with the step-up rule
applied to each length class by itself: short tokens are many and weak in
evidence, and would otherwise set the bar for long ones.

Everything is made of SQL functions. Positions are code points from 0, with
exclusive ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import put_back, set_aside, text_or_empty

KINDS = ("assign", "access", "hex", "random")  # also their order among equal starts
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ACCESS = r"(AKIA[A-Z0-9]+)"
HEX = r"(?<![0-9a-f])([0-9a-f]{32,}+)"
TOKEN = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+)"
SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/"
SPAN = "array<struct<start:int,kind:int,end:int>>"
FALSE_DISCOVERIES = 0.05
FINEST = 300  # evidence is counted in steps of a tenth of a decimal digit, up to this


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind a value once for use at several places in a nested function."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, group: int = 1) -> Column:
    """array<struct<start, end, value>> of a pattern's matches; value is the given group."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["whole"])
        match = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.when(part["whole"].isNull(), done).otherwise(F.struct(
            end.alias("at"), F.concat(F.coalesce(done["found"], F.array().cast("array<struct<start:int,end:int,value:string>>")), match).alias("found")))

    return F.coalesce(F.aggregate(parts, begin, step, lambda done: done["found"]),
                      F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _spans(hint: Column, matches: Column, kind: str, least: int) -> Column:
    """Spans of the matches whose value is long enough; the hint spares most texts the search."""
    long = F.filter(matches, lambda m: F.length(m["value"]) >= least)
    spans = F.transform(long, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))
    return F.when(hint, spans).otherwise(F.array().cast(SPAN)).cast(SPAN)


def known_forms(text: Column) -> Column:
    """Spans of assignments, access keys and hex strings, by start and kind."""
    return F.array_sort(F.concat(
        _spans(text.rlike(ASSIGN_HINT), _matches(text, ASSIGN, 2), "assign", 8),
        _spans(F.contains(text, F.lit("AKIA")), _matches(text, ACCESS), "access", 16),
        _spans(text.rlike(HEX), _matches(text, HEX), "hex", 32)))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by its logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def evidence(token: Column) -> Column:
    """How clearly a token is not random, as -10 log10 of its p-value; null if it has no encoding."""
    plain = F.translate(token, "-_", "+/")
    size = (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
            .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
            .when(token.rlike("^[0-9A-Za-z]+$"), 62).otherwise(64)).cast("double")
    one_case = F.when(token.rlike("^[0-9A-Z]+$"), F.lower(plain)).otherwise(plain)
    codes = F.transform(F.split(one_case, ""), lambda c: (F.instr(F.lit(SYMBOLS), c) - 1).cast("double"))

    def battery(v: Column) -> Column:
        x, k = v["codes"], v["size"]
        n = F.size(x).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(F.array_distinct(x), lambda s: F.pow(F.size(F.filter(x, lambda y: y == s)), F.lit(2.0))))
        chi = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
        middle = (k - 1) / 2
        turns = total(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / (F.sqrt(n - 1) * (k * k - 1) / 12)
        p = 3 * F.least(_tail(chi), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial)))
        return F.least(F.floor(-10 * F.log10(F.least(p, F.lit(1.0)))), F.lit(FINEST)).cast("int")

    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    return F.when(mixed, _let(F.struct(codes.alias("codes"), size.alias("size")), battery))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with as many spaces in place of each span."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        start, end = F.greatest(done["at"], span["start"]), F.greatest(done["at"], span["end"])
        kept = F.substring(text, done["at"] + 1, start - done["at"])
        return F.struct(end.alias("at"), F.concat(done["out"], kept, F.repeat(F.lit(" "), end - start)).alias("out"))

    return F.aggregate(spans, begin, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def _covered(span: Column, others: Column) -> Column:
    """Whether spans sorted by start cover all of another one together."""
    reach = F.aggregate(others, span["start"], lambda at, o: F.when(o["start"] <= at, F.greatest(at, o["end"])).otherwise(at))
    return reach >= span["end"]


def _candidates(text: Column, known: Column) -> Column:
    """Tokens with an encoding, whole and without known forms: array<struct<start, kind, end, evidence, class>>."""
    whole = _matches(text, TOKEN)
    tokens = F.when(F.size(known) > 0, F.array_union(whole, _matches(_blanked(text, known), TOKEN))).otherwise(whole)
    tested = F.transform(tokens, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), m["end"].alias("end"),
        evidence(m["value"]).alias("evidence"),
        F.floor(F.log2(m["end"] - m["start"]) * 2).cast("int").alias("class")))
    return F.when(text.rlike(TOKEN), F.filter(tested, lambda t: t["evidence"].isNotNull()))


def cutoffs(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """Per length class, the least evidence at which tokens are rejected as not random.

    The step-up rule needs only counts per class and step of evidence, which
    are few whatever the corpus.
    """
    body = text_or_empty(text)
    tokens = docs.select(F.explode(_let(known_forms(body), lambda known: _candidates(body, known))).alias("t")).select("t.class", "t.evidence")
    counts: dict[int, dict[int, int]] = {}
    for r in tokens.groupBy("class", "evidence").agg(F.count("*").alias("n")).collect():
        counts.setdefault(r["class"], {})[r["evidence"]] = r["n"]
    found = {}
    for size, steps in counts.items():
        tested, rejected, found[size] = sum(steps.values()), 0, FINEST + 1
        for step in sorted(steps, reverse=True):
            rejected += steps[step]
            if math.pow(10, -step / 10) <= rate * rejected / tested:
                found[size] = step
    return found


def find_secrets(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add columns ``known_`` and ``secrets_``, arrays of struct<start, kind, end>.

    kind is the position in KINDS. secrets_ holds the known forms and the random tokens
    that reach beyond them, sorted by start and kind. A null or empty text has
    empty arrays. Rows are never dropped, repeated or reordered, and other
    columns stay; existing columns of these two names are replaced.
    """
    limits = cutoffs(docs, text, rate)
    limit = lambda c: reduce(lambda done, kv: done.when(c == kv[0], kv[1]), sorted(limits.items()), F.when(F.lit(False), 0))
    body = text_or_empty(text)
    random = lambda known: F.coalesce(F.filter(_candidates(body, known), lambda t: t["evidence"] < limit(t["class"])), F.array())

    def combine(v: Column) -> Column:
        inside = lambda t, o: (o["start"] <= t["start"]) & (o["end"] >= t["end"]) & (o["end"] - o["start"] > t["end"] - t["start"])
        free = F.filter(v["random"], lambda t: ~_covered(t, v["known"]) & ~F.exists(v["random"], lambda o: inside(t, o)))
        added = F.transform(free, lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
        return F.struct(v["known"].alias("known"), F.array_sort(F.concat(v["known"], added.cast(SPAN))).alias("all"))

    both = _let(known_forms(body), lambda known: _let(F.struct(known.alias("known"), random(known).alias("random")), combine))
    docs = docs.drop("known_", "secrets_")
    found = set_aside(docs, text).withColumn("_s", both)
    return found.select(*put_back(docs, text), F.col("_s.known").alias("known_"), F.col("_s.all").alias("secrets_"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, kept).otherwise(done["out"]).alias("out"))

    cleaned = F.aggregate(spans, begin, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)
