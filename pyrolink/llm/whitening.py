"""Whitening of vectors by their leading components, found by contour integration.

Spark sums up the covariance of all vectors, a matrix as wide as one vector.
Its largest eigenvalues are first counted: the inertia of the shifted matrix
says how many lie above any point, which cuts the spectrum into intervals with
few eigenvalues each.  For an interval, a quadrature of shifted solves along a
circle around it projects a small block of vectors onto the eigenvectors inside
(the FEAST method), and a Rayleigh-Ritz step extracts them.  The interval is
done when its vectors are exact and as many as the inertia counted, so none is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink import session

#: Eigenvalues that one contour may enclose, unless they lie too close to be cut apart.
PER_INTERVAL = 8
_POINTS = 8  # of the quadrature on a half circle
_PRECISION = 1e-13  # of a residual, against the largest eigenvalue


def usable(vector: str) -> Column:
    """Whether a vector is not null and holds finite components only, small enough for whole numbers."""
    known = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < 1e12), F.lit(False))
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: known(x.cast("double")))


def quantized(vector: str, factor: int = 64, shift: int = 1_000_000) -> Column:
    """Components as the whole numbers ``floor(factor * x) + shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor) + F.lit(shift).cast("long"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(parts: DataFrame, dims: int) -> np.ndarray:
    """Sum of the tasks' matrices ``(i, row)``; each row is added up in a task of its own."""
    if not dims:
        return np.zeros((0, 0))
    each = parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    out = np.zeros((dims, dims))
    for row in each.collect():
        out[row.i, row.j] = row.x
    return out


def covariance(vectors: DataFrame, column: str, centre: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``n`` vectors with the mean ``centre + rest``, centred before multiplying.

    The mean comes in two parts so that whole numbers stay exact when the
    first one is taken off.
    """
    dims = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                x = (_matrix(batch.column(column)) - centre) - rest
                total += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(dims), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"]
        )

    return _summed(vectors.select(column).mapInArrow(run, "i int, row array<double>"), dims) / n


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a symmetric matrix after Householder reflections; eigenvalues stay."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length:
            v = x / length
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(reduced: tuple[np.ndarray, np.ndarray], point: float) -> int:
    """Number of eigenvalues above ``point``: the positive pivots of the shifted matrix."""
    diagonal, side = reduced
    tiny = np.finfo(float).tiny
    pivot, above = 1.0, 0
    for d, s in zip(diagonal, np.concatenate([[0.0], side])):
        pivot = d - point - s * s / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        above += pivot > 0
    return above


def _cut(reduced: tuple[np.ndarray, np.ndarray], low: float, high: float, gap: float) -> float:
    """A point well inside an interval with no eigenvalue beside it."""
    for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):
        point = low + share * (high - low)
        if count_above(reduced, point - gap) == count_above(reduced, point + gap):
            break
    return point


def intervals(reduced: tuple[np.ndarray, np.ndarray], top: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals ``(low, high, count)`` that hold the ``wanted`` largest eigenvalues and few others."""
    gap = top * 1e-10
    low, high = -gap, top
    while high - low > 100 * gap and count_above(reduced, low) > wanted + PER_INTERVAL:
        middle = _cut(reduced, low, high, gap)
        low, high = (middle, high) if count_above(reduced, middle) >= wanted else (low, middle)
    todo, out = [(low, top)], []
    while todo:
        low, high = todo.pop()
        count = count_above(reduced, low) - count_above(reduced, high)
        if count > PER_INTERVAL and high - low > 100 * gap:
            middle = _cut(reduced, low, high, gap)
            todo += [(low, middle), (middle, high)]
        elif count:
            out.append((low, high, count))
    return out


def _ritz(a: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate eigenvalues and eigenvectors within the space of a block's columns."""
    basis, _ = np.linalg.qr(block)
    values, inner = np.linalg.eigh(basis.T @ a @ basis)
    return values, basis @ inner


def contour(a: np.ndarray, low: float, high: float, count: int, top: float) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    dims = len(a)
    middle, radius = (low + high) / 2, max((high - low) / 2, top * 1e-10)
    nodes, weights = np.polynomial.legendre.leggauss(_POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))  # upper half; the lower one adds the complex conjugate
    shifted = (middle + radius * turns)[:, None, None] * np.eye(dims) - a
    block = np.random.default_rng(dims).standard_normal((dims, min(dims, 2 * count + 4)))
    for _ in range(60):
        solved = np.linalg.solve(shifted, np.broadcast_to(block.astype(complex), (_POINTS, *block.shape)))
        block = np.einsum("p,pij->ij", weights * turns * radius / 2, solved).real
        values, vectors = _ritz(a, block)
        errors = np.abs(a @ vectors - vectors * values).max(axis=0)
        errors += np.maximum(np.abs(values - middle) - radius, 0)
        inside = np.argsort(errors)[:count]
        if errors[inside[-1]] <= _PRECISION * top:
            return vectors[:, inside]
        block = vectors
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high} did not settle")


def components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit eigenvectors, in falling order.

    Directions without any spread, up to rounding, are no components.
    """
    trace = float(np.trace(a)) if len(a) else 0.0
    if trace <= 0:
        return np.zeros(0), np.zeros((len(a), 0))
    reduced = tridiagonal(a)
    top = float(np.abs(a).sum(axis=1).max()) * (1 + 1e-9)
    some = count_above(reduced, trace * len(a) * 1e-15)
    found = [contour(a, low, high, count, top) for low, high, count in intervals(reduced, top, min(wanted, some))]
    values, vectors = _ritz(a, np.hstack(found))
    order = np.argsort(-values)[: min(wanted, some)]
    return values[order], vectors[:, order]


def whiten(vectors: DataFrame, key: str, column: str, k: int = 16) -> DataFrame:
    """Every vector of whole numbers in ``column``, projected on the ``k`` leading components.

    Returns for each row and component, numbered from 1: ``key``, ``component``,
    ``n`` different vectors, the exact ``deviation`` of the row (sum of
    ``(n * x - S)^2``, with the sums ``S`` of the different vectors),
    ``whitened``, the share ``explained`` of all variance, and
    ``identity_error``, how far the covariance of all whitened vectors is from
    the identity.

    Mean and covariance count each different vector once, so repeated rows
    change nothing; they get equal results, whatever their keys.  There are
    fewer than ``k`` components where vectors are shorter or lie in a smaller
    space; equal vectors have none, and give no rows.  Vectors must be free of
    nulls (see :func:`usable`) and equally long, else this raises an error.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("x"))
    fit = session.stored(rows.select("x").distinct(), "different-vectors")
    lengths = fit.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, dims = lengths[0], lengths[1] or 0
    if n and lengths[2] != dims:
        raise ValueError(f"vectors of {dims} to {lengths[2]} components cannot be whitened together")
    place = F.posexplode("x").alias("i", "x")
    sums = {r.i: r.s for r in fit.select(place).groupBy("i").agg(F.sum("x").alias("s")).collect()}
    sums = [sums[i] for i in range(dims)]
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])

    a = covariance(fit, "x", centre, rest, n) if dims else np.zeros((0, 0))
    values, axes = components(a, k)
    scaled = axes / np.sqrt(values)
    explained = values / np.trace(a) if len(values) else values

    def projected(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scaled

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = projected(_matrix(batch.column("x")))
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64()))], ["w"])

    error = 0.0
    if len(values):
        none = np.zeros(len(values))
        spread = covariance(fit.mapInArrow(whitened, "w array<double>"), "w", none, none, n)
        error = float(np.abs(spread - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import Decimal

        width = len(values)
        for batch in batches:
            if not batch.num_rows or not width:
                continue
            x = _matrix(batch.column("x"))
            # Each term is exact; their squares may need more than 64 bits.
            terms = (x - centre) * n - np.array([s % n for s in sums], np.int64)
            if float(np.abs(terms).max()) ** 2 * dims < 2**62:
                squares = (terms * terms).sum(axis=1).tolist()
            else:
                squares = [sum(t * t for t in row) for row in terms.tolist()]
            each = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                    pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array(projected(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ],
                ["key", "component", "deviation", "whitened", "explained"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    out = rows.mapInArrow(
        run, f"key {kind}, component int, deviation decimal(38,0), whitened double, explained double"
    )
    return out.select(
        F.col("key").alias(key),
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
