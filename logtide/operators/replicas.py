"""Compare states of the orders table: over time, and as rebuilt from different logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES = ["customer_id", "amount", "currency", "status", "created_at", "updated_at", "channel"]


def _named(unlike: dict[str, Column]) -> Column:
    """Names of the columns whose condition holds, in order."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in unlike.items()]))


def net_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the table ``old`` into ``new``: one row per order that was added, removed or has other values.

    ``op`` is INSERT, DELETE or UPDATE, the values are the new ones (NULL for
    DELETE), and ``changed`` names the columns that an UPDATE changes.
    """
    row = F.struct(*VALUES)
    both = old.select("id", row.alias("old")).join(new.select("id", row.alias("new")), "id", "full_outer")
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    changed = _named({c: ~added & ~removed & ~F.col("old")[c].eqNullSafe(F.col("new")[c]) for c in VALUES})
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", F.when(added, "INSERT").when(removed, "DELETE").otherwise("UPDATE").alias("op"),
        *[F.col("new")[c].alias(c) for c in VALUES], changed.alias("changed"))


def apply_partial_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The orders table after all changes, in which a cell named in ``unchanged`` keeps the order's value from before.

    Each column has its own last change, found by a hash aggregation: a DELETE
    clears it, and other changes set it unless they leave it unchanged.
    """
    position = F.struct("seq", "ordinal")
    deleted = F.col("op") == "DELETE"
    sets = lambda c: deleted | ~F.coalesce(F.array_contains("unchanged", c), F.lit(False))
    last = changes.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("__id")).agg(
        F.max_by("op", position).alias("__op"),
        *[F.max_by(F.struct(F.when(~deleted, F.col(c)).alias("v")), F.when(sets(c), position)).alias(f"__{c}") for c in VALUES])
    if "channel" not in base.columns:
        base = base.withColumn("channel", F.lit(None).cast("string"))
    merged = base.join(last, F.col("id") == F.col("__id"), "full_outer").where(F.col("__op").isNull() | (F.col("__op") != "DELETE"))
    value = lambda c: F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.v")).otherwise(F.col(c)).alias(c)
    return merged.select(F.coalesce("id", "__id").alias("id"), *[value(c) for c in VALUES])


def differences(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders that some table lacks or that have different values: order_id, ``in_<name>`` per table, and ``differing``.

    ``differing`` names the columns whose values are not equal in all tables
    that hold the order.
    """
    tagged = [df.select("id", F.lit(name).alias("__table"), F.struct(*VALUES).alias("__row")) for name, df in tables.items()]
    held = reduce(DataFrame.unionByName, tagged).groupBy(F.col("id").alias("order_id")).agg(
        *[F.max(F.when(F.col("__table") == name, F.col("__row"))).alias(name) for name in tables])
    first = F.coalesce(*tables)
    unlike = lambda c: reduce(Column.__or__, [F.col(n).isNotNull() & ~F.col(n)[c].eqNullSafe(first[c]) for n in tables])
    out = held.select("order_id", *[F.col(n).isNotNull().alias(f"in_{n}") for n in tables], _named({c: unlike(c) for c in VALUES}).alias("differing"))
    everywhere = reduce(Column.__and__, [F.col(f"in_{n}") for n in tables])
    return out.where(~everywhere | (F.size("differing") > 0))
