"""Whiten embeddings: uncorrelated components of variance one, by decreasing importance.

Entries are taken in steps of 1/64, as whole numbers, so that sums over any
number of rows are exact and don't depend on how rows are dealt to tasks. Two
passes over the rows give the mean and the covariance, a square matrix as wide
as a vector. Its leading eigenvectors come from contour integration (FEAST):

* the signs of the pivots of the matrix less a shift count the eigenvalues
  above that shift (Sylvester's law of inertia); with them the spectrum is cut
  into intervals of a few eigenvalues each;
* a circle through the ends of an interval is summed over a few complex shifts,
  each a linear solve, which projects onto the eigenvectors of the interval;
* Rayleigh-Ritz extracts them, and the count tells whether any is missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import sum_arrays

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
INTERVAL = 8  # eigenvalues of an interval, unless more are equal
SHIFTS = 8
_NEGLIGIBLE = 1e-12  # of the largest eigenvalue


@dataclass
class Whitening:
    """Row count and sums of the whole-number entries, and their leading components as columns."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def complete(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _entries(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The batch's vectors in steps, without the offset."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(-1, dims)


def _tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squares beside it of a similar tridiagonal matrix, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[k + 1 :] -= np.outer(v, v @ a[k + 1 :]) * (2 / size)
            a[:, k + 1 :] -= np.outer(a[:, k + 1 :] @ v, v) * (2 / size)
    return np.diag(a).tolist(), (np.diag(a, 1) ** 2).tolist()


def count_above(tridiagonal: tuple[list[float], list[float]], shift: float) -> int:
    """How many eigenvalues lie above `shift`: the positive pivots of the matrix less the shift."""
    count, pivot = 0, 1.0
    for entry, square in zip(tridiagonal[0], [0.0, *tridiagonal[1]]):
        pivot = entry - shift - square / pivot or -1e-300
        count += pivot > 0
    return count


def _edge(tridiagonal: tuple[list[float], list[float]], above: int, low: float, high: float) -> tuple[float, float]:
    """Neighbouring places, of which only the lower has more than `above` eigenvalues above it."""
    while high - low > 1e-3 * abs(high) and high > low:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(tridiagonal, middle) > above else (low, middle)
    return low, high


def _intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Low end, high end and count of eigenvalues of intervals, from the top until `wanted` are in them.

    An interval ends where eigenvalues fall below half of its largest, so that
    large ones don't stretch it. Negligible eigenvalues belong to none.
    """
    tridiagonal = _tridiagonal(matrix)
    end, have, out = float(np.abs(matrix).sum(axis=1).max()) * 1.01, 0, []
    floor = None
    while have < wanted:
        start, high = _edge(tridiagonal, have, 0.0, end)
        floor = floor or _NEGLIGIBLE * high
        if start <= floor:
            break
        aim = max(min(have + INTERVAL, wanted, count_above(tridiagonal, high / 2)), have + 1)
        low, upper = floor, start
        # Equal eigenvalues can't be parted; then the interval takes all of them.
        for _ in range(60):
            middle = (low + upper) / 2
            above = count_above(tridiagonal, middle)
            low, upper = (low, middle) if above < aim else (middle, upper)
            if above == aim:
                break
        count = count_above(tridiagonal, low)
        out.append((low, high, count - have))
        end, have = low, count
    return out


def _interval_vectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """A basis of the eigenvectors whose eigenvalues lie between `low` and `high`."""
    d = len(matrix)
    turns = np.exp(1j * np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    resolvents = [np.linalg.inv((centre + radius * turn) * np.eye(d) - matrix) * (radius * turn / SHIFTS) for turn in turns]
    project = sum(resolvents).real
    basis = np.random.default_rng(0).normal(size=(d, min(d, 2 * count + 4)))
    scale = np.abs(matrix).max()
    for _ in range(200):
        basis, _ = np.linalg.qr(project @ basis)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        inside = (values > low) & (values < high)
        rest = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == count and rest <= 1e-14 * scale * d:
            return basis[:, inside]
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `wanted` largest eigenvalues of a symmetric matrix, falling, and their unit vectors.

    The matrix has no negative eigenvalues; those near zero are left out.
    """
    basis, _ = np.linalg.qr(np.hstack([_interval_vectors(matrix, *interval) for interval in _intervals(matrix, wanted)]))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ turned)[:, ::-1][:, :wanted]


def _usual_length(vectors: DataFrame) -> DataFrame:
    """The complete vectors of the commonest length; of equally common ones, the longest."""
    known = vectors.where(complete(F.col("embedding"))).select("vec_id", "embedding")
    usual = known.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return known.where(F.size("embedding") == (usual["dims"] if usual else 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Mean and leading components of complete vectors of one length; None if there are no rows.

    Directions in which the rows don't vary have no component, so there may be
    fewer than `components`.
    """

    def run_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                dims = len(batch.column("embedding")[0])
                yield pa.RecordBatch.from_arrays([pa.array([[batch.num_rows, *_entries(batch, dims).sum(axis=0).tolist()]])], ["sums"])

    found = sum_arrays(vectors.select("embedding").mapInArrow(run_sums, "sums array<long>"))
    if found is None:
        return None
    n, sums = int(found[0]), [int(s) for s in found[1:]]
    dims, centre = len(sums), np.array([round(s / n) for s in sums])

    def run_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = (_entries(batch, dims) - centre).astype(np.float64)
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    products = sum_arrays(vectors.select("embedding").mapInArrow(run_products, "products array<double>")).reshape(dims, dims)
    # Rows were centred on whole numbers, which keeps the products exact; this is the rest of the mean.
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre)])
    covariance = products / n - np.outer(rest, rest)
    trace = float(np.trace(covariance))
    if trace <= 0:
        return Whitening(n, [s + n * OFFSET for s in sums], np.empty(0), np.empty((dims, 0)), np.empty(0), 0.0)
    values, directions = leading_eigenvectors(covariance, min(components, dims))
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max())
    return Whitening(n, [s + n * OFFSET for s in sums], values, directions, values / trace, error)


def apply_whitening(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (one value per component) of complete vectors of the fitted length.

    `deviation` is the exact squared distance of n times the row from the sums.
    """
    dims, n = len(fitted.sums), fitted.n
    centre = np.array([round(s / n) for s in fitted.sums])
    rest = np.array([s - n * int(c) for s, c in zip(fitted.sums, centre)])
    scaled = fitted.vectors / np.sqrt(fitted.eigenvalues)
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _entries(batch, dims) + OFFSET - centre
            whitened = (centred - rest / n) @ scaled
            # Squares of up to 100 bits, from parts that fit whole-number arithmetic.
            high, low = np.divmod(n * centred - rest, 1 << 24)
            parts = [(a * b).sum(axis=1).tolist() for a, b in ((high, high), (high, low), (low, low))]
            deviation = [(a << 48) + (b << 25) + c for a, b, c in zip(*parts)]
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), values], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit on all of `vectors` (vec_id, embedding) and whiten them: one row per vector and component.

    Returns vec_id, component (from 1, by falling variance), n, deviation,
    whitened, explained (share of the total variance) and identity_error, the
    largest entry by which the covariance of the whitened rows differs from the
    identity. Null vectors, those with null or non-finite entries, empty ones and
    those of another length than the commonest take no part. Rows that repeat count
    each time. Rows that are all equal, or no rows, give an empty result.
    """
    known = _usual_length(vectors)
    fitted = fit_whitening(known, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if fitted is None or not len(fitted.eigenvalues):
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    rows = apply_whitening(known, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.array(*[F.lit(float(e)) for e in fitted.explained]), F.col("place"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
