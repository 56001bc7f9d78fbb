"""Exact and approximate percentiles that scale with the data.

``F.percentile`` keeps every distinct value of a group in one task's memory.
With a handful of groups (three capture approaches) over a long history that
is a single task holding billions of values. The exact operator here instead

1. counts rows per (group, value) with partial aggregation,
2. ranks the distinct values with a chunked running sum (see ``ordered``),
3. picks the values at the two ranks around p(n-1) and interpolates.

The approximate operator keeps a log-bucketed histogram per group (relative
error bound, mergeable, order-independent) and walks it the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.ordered import running


def _pick(df: DataFrame, groups: list[str], probs: Sequence[float], names: Sequence[str],
          value: str, start: str, end: str, total: str) -> DataFrame:
    """Interpolate percentiles from rows covering ranks [start, end) per group."""
    aggs = [F.first(total).alias("__n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col(total) - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((F.col(start) <= lo) & (lo < F.col(end)), F.col(value))).alias(f"__lo_{name}"))
        aggs.append(F.max(F.when((F.col(start) <= hi) & (hi < F.col(end)), F.col(value))).alias(f"__hi_{name}"))
    picked = df.groupBy(*groups).agg(*aggs)
    cols = [F.col(g) for g in groups] + [F.col("__n").alias("n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return picked.select(*cols)


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Continuous percentiles (position p(n-1), linear interpolation) per group.

    NULL values are ignored. Returns ``groups``, ``n`` (non-NULL count) and
    one double column per name; groups without values do not appear.
    """
    groups = list(groups)
    if not groups:
        df = df.withColumn("__all", F.lit(0))
        out = exact_percentiles(df, ["__all"], value, probs, names)
        return out.drop("__all")
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).cast("double").alias("__value"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    return _ranked_pick(counted, groups, probs, names)


def weighted_percentiles(
    counts: DataFrame,
    groups: Sequence[str],
    value: str,
    weight: str,
    probs: Sequence[float],
    names: Sequence[str],
    stored_unique: bool = False,
) -> DataFrame:
    """Continuous percentiles from (value, count) rows, as if each value repeated.

    With ``stored_unique`` the caller promises ``counts`` already holds one
    row per (groups, value) and is materialised, so it is neither regrouped
    nor written again.
    """
    groups = list(groups)
    usable = counts.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    if stored_unique:
        counted = usable.select(*groups, F.col(value).cast("double").alias("__value"), F.col(weight).alias("__c"))
        return _ranked_pick(counted, groups, probs, names, stored=True)
    counted = usable.groupBy(*groups, F.col(value).cast("double").alias("__value")).agg(F.sum(weight).alias("__c"))
    return _ranked_pick(counted, groups, probs, names)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Multi-pass operators (a statistics pass, then windows and joins) would
    otherwise recompute their whole input for every pass.
    """
    from logtide.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _ranked_pick(counted: DataFrame, groups: list[str], probs: Sequence[float], names: Sequence[str],
                 stored: bool = False) -> DataFrame:
    if not stored:
        counted = materialize(counted)
    ranked = running(counted, groups, ["__value"], sums={"__cum": F.col("__c")})
    totals = ranked.groupBy(*groups).agg(F.sum("__c").alias("__total"))
    ranked = ranked.join(totals, on=groups, how="inner")
    ranked = ranked.withColumn("__start", F.col("__cum") - F.col("__c"))
    return _pick(ranked, groups, probs, names, "__value", "__start", "__cum", "__total")


# Relative accuracy of the approximate histogram: each bucket spans a factor
# (1 + 2 * ALPHA), so its midpoint is within ALPHA of any value it holds.
ALPHA = 0.004
# Values closer to zero than this fall into linear buckets of this width / 2.5.
LINEAR_LIMIT = 1.0
LINEAR_STEP = 0.005


def approx_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    alpha: float = ALPHA,
) -> DataFrame:
    """Approximate continuous percentiles with a relative error of ``alpha``.

    Values are mapped to logarithmic buckets (linear near zero), counted per
    group and bucket, and ranks are walked over the bucket histogram. The
    histogram has a few thousand rows per group at most, independent of the
    number of input rows, and the result does not depend on row order.
    """
    groups = list(groups)
    if not groups:
        df = df.withColumn("__all", F.lit(0))
        return approx_percentiles(df, ["__all"], value, probs, names, alpha).drop("__all")
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    v = F.col(value).cast("double")
    mag = F.abs(v)
    log_idx = F.ceil(F.log(mag) / F.lit(log_gamma)).cast("long")
    bucket = (
        F.when(mag < LINEAR_LIMIT, F.round(v / F.lit(LINEAR_STEP)).cast("long"))
        .otherwise(F.signum(v).cast("long") * (log_idx + F.lit(10_000_000)))
    )
    hist = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*groups, bucket.alias("__b"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    idx = F.abs(F.col("__b")) - F.lit(10_000_000)
    rep = F.when(
        F.abs(F.col("__b")) < 10_000_000, F.col("__b") * F.lit(LINEAR_STEP)
    ).otherwise(
        F.signum(F.col("__b")) * F.lit(2.0) * F.pow(F.lit(gamma), idx) / F.lit(gamma + 1)
    )
    hist = hist.withColumn("__value", rep)
    # The histogram is bounded per group, so a window per group is cheap.
    w = Window.partitionBy(*groups).orderBy("__value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*groups)
    hist = (
        hist.withColumn("__cum", F.sum("__c").over(w))
        .withColumn("__total", F.sum("__c").over(wall))
        .withColumn("__start", F.col("__cum") - F.col("__c"))
    )
    return _pick(hist, groups, probs, names, "__value", "__start", "__cum", "__total")
