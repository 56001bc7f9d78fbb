"""Order-dependent computations that stay parallel under skew.

A window partitioned by a key puts all rows of that key into one task. Change
logs have few streams and hot rows (one order id may carry a large share of
all changes), so a plain ``Window.partitionBy(key)`` would serialise the work.

Every scan here splits a key's order range into chunks. Rows are windowed per
(key, chunk), a per-chunk summary (one row per non-empty chunk) carries state
from earlier or later chunks, and a join on (key, chunk) combines both. The
summary is small compared with the data, so its own window is cheap, and the
join lets adaptive execution broadcast it when its measured size allows.

Callers pass a total order (for example ``seq, ordinal``); the first order
column must be numeric or a timestamp and decides the chunk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "__chunk"
DEFAULT_ROWS_PER_CHUNK = 4_000_000
MOST_SPARSE = 1000  # chunk numbers per chunk wanted, at most


def _order_number(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("double") if dtype in ("double", "float", "decimal") else F.col(col).cast("long")


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> float:
    """Width of an order-value chunk holding about ``rows_per_chunk`` rows.

    One aggregate over the order column; the result is a single row, so
    nothing large reaches the driver. The width follows the middle 98% of the
    values, so a few far outliers get chunks of their own and do not widen the
    others. Chunks are sparse numbers; their count stays within a fixed multiple
    of the number wanted.
    """
    num = _order_number(df, order_col)
    row = df.agg(F.min(num).alias("lo"), F.max(num).alias("hi"), F.count(num).alias("n"),
                 F.percentile_approx(num, [0.01, 0.99], 1000).alias("middle")).first()
    if row is None or row["n"] in (None, 0) or row["lo"] is None:
        return 1.0
    chunks = max(1, math.ceil(row["n"] / float(rows_per_chunk)))
    whole = (float(row["hi"]) - float(row["lo"]) + 1.0) / chunks
    middle = (float(row["middle"][1]) - float(row["middle"][0]) + 1.0) / chunks
    return max(1.0, middle, whole / MOST_SPARSE)


def with_chunk(df: DataFrame, order_col: str, width: float | None = None) -> DataFrame:
    """Add the chunk number of each row's order value."""
    if width is None:
        width = chunk_width(df, order_col)
    return df.withColumn(CHUNK, F.floor(_order_number(df, order_col) / F.lit(float(width))).cast("long"))


def _ordered_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _carried(rows: DataFrame, summary: DataFrame, part: Sequence[str]) -> DataFrame:
    """Join each row with its chunk's summary; a NULL key is a key like any other."""
    renamed = summary.select(*[F.col(c).alias(f"__on_{c}") if c in part else F.col(c) for c in summary.columns])
    same = [F.col(c).eqNullSafe(F.col(f"__on_{c}")) for c in part]
    return rows.join(renamed, same, "left").drop(*[f"__on_{c}" for c in part])


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    prev: str | None = "_prev",
    nxt: str | None = None,
    width: float | None = None,
) -> DataFrame:
    """Attach the previous and/or next row (in ``order``, per ``keys``).

    ``prev`` and ``nxt`` name struct columns holding ``cols`` of the
    neighbouring row, NULL at the ends. Ties in ``order`` must not occur.
    """
    keys = list(keys)
    order = list(order)
    chunked = with_chunk(df, order[0], width)
    part = keys + [CHUNK]
    w = Window.partitionBy(*part).orderBy(*order)
    row = F.struct(*[F.col(c) for c in cols])
    out = chunked
    if prev:
        out = out.withColumn("__in_prev", F.lag(row).over(w))
    if nxt:
        out = out.withColumn("__in_next", F.lead(row).over(w))

    summary = chunked.groupBy(*part).agg(
        F.min_by(row, _ordered_struct(order)).alias("__first"),
        F.max_by(row, _ordered_struct(order)).alias("__last"),
    )
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    carry_cols = list(part)
    if prev:
        summary = summary.withColumn("__carry_prev", F.lag("__last").over(ws))
        carry_cols.append("__carry_prev")
    if nxt:
        summary = summary.withColumn("__carry_next", F.lead("__first").over(ws))
        carry_cols.append("__carry_next")
    out = _carried(out, summary.select(*carry_cols), part)
    if prev:
        out = out.withColumn(prev, F.coalesce("__in_prev", "__carry_prev")).drop("__in_prev", "__carry_prev")
    if nxt:
        out = out.withColumn(nxt, F.coalesce("__in_next", "__carry_next")).drop("__in_next", "__carry_next")
    return out.drop(CHUNK)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
    width: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Cumulative aggregates per key in ``order``.

    ``sums`` and ``maxes`` map output names to expressions summed or maximised
    over all earlier rows (and the row itself when ``inclusive``). ``lasts``
    gives the latest non-NULL value (an as-of fill).
    """
    sums, maxes, lasts = sums or {}, maxes or {}, lasts or {}
    keys = list(keys)
    order = list(order)
    base = df
    for name, expr in {**sums, **maxes, **lasts}.items():
        base = base.withColumn(f"__v_{name}", expr)
    chunked = with_chunk(base, order[0], width)
    part = keys + [CHUNK]
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    out = chunked
    aggs = []
    for name in sums:
        out = out.withColumn(f"__in_{name}", F.sum(f"__v_{name}").over(w))
        aggs.append(F.sum(f"__v_{name}").alias(f"__s_{name}"))
    for name in maxes:
        out = out.withColumn(f"__in_{name}", F.max(f"__v_{name}").over(w))
        aggs.append(F.max(f"__v_{name}").alias(f"__s_{name}"))
    for name in lasts:
        out = out.withColumn(f"__in_{name}", F.last(f"__v_{name}", ignorenulls=True).over(w))
        present = F.when(F.col(f"__v_{name}").isNotNull(), _ordered_struct(order))
        aggs.append(F.max_by(f"__v_{name}", present).alias(f"__s_{name}"))
    summary = chunked.groupBy(*part).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.col(c) for c in part]
    for name in sums:
        carry.append(F.sum(f"__s_{name}").over(ws).alias(f"__c_{name}"))
    for name in maxes:
        carry.append(F.max(f"__s_{name}").over(ws).alias(f"__c_{name}"))
    for name in lasts:
        carry.append(F.last(f"__s_{name}", ignorenulls=True).over(ws).alias(f"__c_{name}"))
    out = _carried(out, summary.select(*carry), part)
    for name in sums:
        out = out.withColumn(
            name,
            F.when(
                F.col(f"__in_{name}").isNull() & F.col(f"__c_{name}").isNull(), F.lit(None)
            ).otherwise(F.coalesce(F.col(f"__in_{name}"), F.lit(0)) + F.coalesce(F.col(f"__c_{name}"), F.lit(0))),
        )
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"__in_{name}"), F.col(f"__c_{name}")))
    for name in lasts:
        out = out.withColumn(name, F.coalesce(F.col(f"__in_{name}"), F.col(f"__c_{name}")))
    drop = [c for c in out.columns if c.startswith("__v_") or c.startswith("__in_") or c.startswith("__c_")]
    return out.drop(CHUNK, *drop)
