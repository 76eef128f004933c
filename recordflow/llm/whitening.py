"""Whitening of vectors: centred, projected on the leading principal components, scaled to variance 1.

Means and covariance are summed up on the executors. The components of the
covariance matrix (one row and column per dimension, so its size does not grow
with the table) come from contour integration: an integral of
``(z - V)^-1`` around an interval of eigenvalues projects random vectors onto
the eigenvectors inside, Rayleigh-Ritz separates these, and pivot signs of
``V - bound`` count the eigenvalues that have to be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.rows import cut
from recordflow.llm.vectors import matrix, usable

COMPONENTS = 16

NODES = 8  # points of the integral on the upper half of a contour; the lower half mirrors them
INSIDE = 8  # eigenvalues that one contour should enclose at most
ROUNDS = 40
EXACT = 1e-13  # residuals and eigenvalues below this share of the largest are rounding

OUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def count_above(symmetric: np.ndarray, bound: float) -> int:
    """Number of eigenvalues above ``bound``: by the law of inertia, the number of positive pivots of the shifted matrix."""
    size = len(symmetric)
    # A rotation keeps the eigenvalues and makes it unlikely that a pivot vanishes.
    turn = np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]
    left = turn.T @ (symmetric - bound * np.eye(size)) @ turn
    least, positive = np.finfo(float).tiny + 1e-300, 0
    for k in range(size):
        pivot = left[k, k] or least
        positive += pivot > 0
        below = left[k + 1 :, k]
        left[k + 1 :, k + 1 :] -= np.outer(below, below / pivot)
    return positive


def _ritz(symmetric: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best eigenvalues (falling) and unit eigenvectors within the span of some columns."""
    basis = np.linalg.qr(span)[0]
    values, inner = np.linalg.eigh(basis.T @ symmetric @ basis)
    return values[::-1], (basis @ inner)[:, ::-1]


def enclosed(symmetric: np.ndarray, low: float, high: float, expected: int) -> np.ndarray:
    """The ``expected`` eigenvectors with eigenvalues between ``low`` and ``high``, as columns."""
    size = len(symmetric)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    steps = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + points))
    shifted = [(low + high) / 2 * np.eye(size) + step * np.eye(size) - symmetric for step in steps]
    span = np.random.default_rng(13).standard_normal((size, min(size, 2 * expected + 4)))
    scale = np.abs(symmetric).max()
    for _ in range(ROUNDS):
        around = zip(shifted, weights * steps / 2, strict=True)
        span = sum((weight * np.linalg.solve(side, span)).real for side, weight in around)
        values, span = _ritz(symmetric, span)
        # Eigenvalues inside pass the integral almost unchanged, those outside nearly vanish.
        near = np.argsort(np.abs(values - (low + high) / 2), kind="stable")[:expected]
        vectors = span[:, near]
        if np.abs(symmetric @ vectors - vectors * values[near]).max() <= EXACT * scale:
            break
    return vectors


def _gap_at(symmetric: np.ndarray, bound: float, lowest: float, highest: float) -> float:
    """Move ``bound`` to the middle between its two neighbouring eigenvalues, so that a contour runs clear of both."""
    above = count_above(symmetric, bound)

    def edge(same: float, other: float) -> float:
        for _ in range(12):
            middle = (same + other) / 2
            same, other = (middle, other) if count_above(symmetric, middle) == above else (same, middle)
        return same

    return (edge(bound, lowest) + edge(bound, highest)) / 2


def leading_components(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues (at most ``count``, falling) of a covariance matrix and their unit eigenvectors.

    Eigenvalues that are zero but for rounding are left out, so a matrix of
    lower rank gives fewer components.
    """
    trace = np.trace(symmetric)
    if not trace > 0:
        return np.empty(0), np.empty((len(symmetric), 0))
    zero = trace * EXACT * len(symmetric)
    count = min(count, count_above(symmetric, zero))
    high, found, parts = trace * 1.001, 0, []
    while count_above(symmetric, high * 0.9) == 0:  # a contour much wider than its eigenvalues separates them badly
        high *= 0.9
    while found < count:
        # Look for a bound that leaves a few eigenvalues between it and the last one.
        low, above = zero, high
        inside = count_above(symmetric, low) - found
        while inside > INSIDE and above - low > high * 1e-6:
            middle = (low + above) / 2
            if (n := count_above(symmetric, middle) - found) > 0:
                low, inside = middle, n
            else:
                above = middle
        low = _gap_at(symmetric, low, zero, high)
        parts.append(enclosed(symmetric, low, high, inside))
        high, found = low, found + inside
    values, vectors = _ritz(symmetric, np.hstack(parts))
    if count_above(symmetric, values[-1] * (1 - 1e-9) - zero) > len(values):
        raise ArithmeticError("the contours missed eigenvalues")
    return values[:count], vectors[:, :count]


def _sums(parts: DataFrame, column: str) -> np.ndarray:
    """Entry-wise sum of equally long arrays, one per task; only the result reaches the driver."""
    entries = parts.select(F.posexplode(column).alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([row.total for row in entries.orderBy("at").collect()])


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors of whole numbers (fixed-point values, so that sums are exact in any order).

    The components are fitted on the different vectors, each taken once, so
    copies have no weight. Returns one row per input row and component:
    ``id_col``, component (from 1, by falling variance), n (different
    vectors), deviation (squared distance from the mean, times n squared; null
    if a long can't hold it), whitened, explained (share of the total
    variance) and identity_error (greatest error of the whitened covariance).

    Rows with a null vector, with null or non-finite entries or with another
    length than most get no result; null and repeated ids are kept as they
    are. If all vectors are equal, or there are none, there is no component
    and the result is empty.
    """
    points = usable(rows, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x"))
    fit = cut(points.select("x").distinct())
    kind = rows.schema[id_col].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([[n, *total.tolist()]], pa.list_(pa.int64()))], ["total"])

    n, *total = _sums(fit.mapInArrow(add_up, "total array<long>"), "total").tolist() or [0]
    if not n:
        return points.where("false").select(F.col("id").alias(id_col), *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in OUT.split(", ")])
    total = np.array(total, np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = None
        for batch in batches:
            if batch.num_rows:
                centred = (matrix(batch.column(0)) * n - total) / n
                product = centred.T @ centred if product is None else product + centred.T @ centred
        if product is not None:
            yield pa.RecordBatch.from_arrays([pa.array([product.ravel()], pa.list_(pa.float64()))], ["product"])

    covariance = _sums(fit.mapInArrow(multiply, "product array<double>"), "product").reshape(len(total), -1) / n
    values, vectors = leading_components(covariance, components)
    weights = vectors / np.sqrt(values)
    error = float(np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max(initial=0.0))
    explained = values / np.trace(covariance) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            apart = matrix(batch.column("x")) * n - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            squares = pa.array(np.where(fits, (apart**2).sum(axis=1), 0), mask=~fits)
            size = batch.num_rows
            each = np.repeat(np.arange(size), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, n)),
                    squares.take(pa.array(each)),
                    pa.array((apart / n @ weights).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * k, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return points.mapInArrow(project, f"id {kind}, {OUT}").withColumnRenamed("id", id_col)
