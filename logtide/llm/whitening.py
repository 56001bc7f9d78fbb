"""Whitening of embedding vectors: uncorrelated components of equal variance.

The covariance of two dimensions follows from variances alone, since
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So the corpus is summed up as
squares only, one sum per dimension and one per pair of dimensions. Entries are
whole numbers, centred on the whole number nearest their mean before they are
squared, and what that leaves of the mean is put right at the end. Every sum is
exact, and the result depends neither on the size of the corpus nor on how it
is split into tasks.

Only sums per dimension or pair reach Spark's driver, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = pa.decimal128(38, 0)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def in_steps(vector: str, steps: int, offset: int = 0) -> Column:
    """The entries as whole numbers of 1/``steps``, rounded down, plus an offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset)


@dataclass(frozen=True)
class Whitening:
    """What the fit found: exact means, and one column of ``components`` per eigenvalue.

    The mean of a dimension is ``centre + rest / n``.
    """

    n: int
    centre: np.ndarray
    rest: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows."""
        centred = (x - self.centre) - np.array([r / self.n for r in self.rest])
        return centred.astype(float) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n x - sum of the dimension) squared, per row, exactly."""
        d = _roomy(x - self.centre, 1)
        off = np.array(self.rest, dtype=object if max(map(abs, self.rest), default=0) >= 1 << 20 else np.int64)
        constant = sum(r * r for r in self.rest)
        return [self.n * self.n * int(q) - 2 * self.n * int(p) + constant for q, p in zip((d * d).sum(axis=1), d @ off)]


def _roomy(d: np.ndarray, rows: int) -> np.ndarray:
    """The numbers, as Python's unbounded ones where sums of their squares may not fit in 64 bits."""
    most = int(np.abs(d).max(initial=0))
    return d if most < 1 << 23 and 4 * most * most * max(rows, d.shape[1]) < 1 << 63 else d.astype(object)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows; they must be equally long."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if len(set(sizes.tolist())) > 1:
        raise ValueError("the vectors have different lengths")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), sizes[0] if len(sizes) else 0)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> list:
    """The sums over all batches of what ``measure`` returns for each, in its order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0)))
                part = part.astype(object) if kind == EXACT else part
                if total is not None and len(total) != len(part):
                    raise ValueError("the vectors have different lengths")
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(v)) for v in total] if kind == EXACT else total
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(values, kind)], ["place", "part"])

    schema = f"place int, part {'decimal(38,0)' if kind == EXACT else 'double'}"
    summed = vectors.mapInArrow(run, schema).groupBy("place").agg(F.sum("part").alias("total"), F.count("*").alias("parts"))
    rows = sorted(summed.collect())
    if len({r["parts"] for r in rows}) > 1:
        raise ValueError("the vectors have different lengths")
    return [r["total"] if kind != EXACT else int(r["total"]) for r in rows]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of the squared centred entries: each dimension, then each sum of two dimensions."""
    def measure(x: np.ndarray) -> np.ndarray:
        d = _roomy(x - centre, len(x))
        pairs = [((d[:, i:i + 1] + d[:, i + 1:]) ** 2).sum(axis=0) for i in range(d.shape[1] - 1)]
        return np.concatenate([(d * d).sum(axis=0), *pairs])
    return measure


def covariance(n: int, squares: list[int], rest: list[int]) -> np.ndarray:
    """The covariance matrix (divisor n) from sums of squares of dimensions and pair sums.

    ``rest`` has the sum of each centred dimension. All differences are taken
    between whole numbers; only their results are rounded.
    """
    size, at = len(rest), len(rest)
    variance = [n * squares[i] - rest[i] ** 2 for i in range(size)]  # times n squared
    found = np.diag([v / n ** 2 for v in variance]) if size else np.zeros((0, 0))
    for i in range(size):
        for j in range(i + 1, size):
            both = n * squares[at] - (rest[i] + rest[j]) ** 2
            found[i, j] = found[j, i] = (both - variance[i] - variance[j]) / (2 * n ** 2)
            at += 1
    return found


def fit(vectors: DataFrame, vector: str, most: int | None = None) -> Whitening:
    """The whitening of a column of whole-number vectors.

    Components are numbered by falling eigenvalue, and at most ``most`` are
    kept. Directions in which the vectors do not vary have no scale and are
    left out, so an empty table gives no components. Vectors of different
    lengths raise an error.
    """
    entries = vectors.select(F.col(vector).cast("array<bigint>").alias("x"))
    # Python's numbers, as a plain sum of entries may not fit in 64 bits.
    sums = _totals(entries, lambda x: np.append(x.astype(object).sum(axis=0), len(x)), EXACT)
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n = sums.pop()
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    centre = np.array(centre, np.int64)
    found = covariance(n, _totals(entries, _squares(centre), EXACT) if sums else [], rest)
    values, components = np.linalg.eigh(found) if sums else (np.zeros(0), found)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > len(values) * np.finfo(float).eps * values.max()][:most]
    return Whitening(n, centre, rest, components[:, order], values[order], float(np.trace(found)))


def identity_error(vectors: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest deviating entry."""
    k = len(model.eigenvalues)

    def measure(x: np.ndarray) -> np.ndarray:
        w = model.apply(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])
    if not k:
        return 0.0
    sums = np.array(_totals(vectors.select(F.col(vector).cast("array<bigint>").alias("x")), measure, pa.float64())) / model.n
    mean, products = sums[:k], sums[k:].reshape(k, k)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, vector: str, key: str, model: Whitening) -> DataFrame:
    """(key, deviation, whitened) of each vector, whitened being its components in order.

    ``deviation`` is the squared distance from the mean times n squared, a
    whole number. A null key stays null, repeated rows are each returned, and
    other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                w = model.apply(x)
                ends = np.arange(len(w) + 1, dtype=np.int32) * w.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([Decimal(v) for v in model.deviations(x)], EXACT),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(w.ravel()))], ["key", "deviation", "whitened"])

    rows = vectors.select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<bigint>").alias("x"))
    return rows.mapInArrow(run, "key bigint, deviation decimal(38,0), whitened array<double>")
