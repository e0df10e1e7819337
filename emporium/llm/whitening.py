"""Whiten embeddings: uncorrelated components of variance one, largest first.

The centred vectors are the rows of a tall matrix A.  Shifted CholeskyQR
factors it: tasks add up Gram matrices of their rows, the Cholesky factor of
the sum orthogonalises the rows by a triangular solve, and further passes do
the same to what the pass before left, until the rows are orthonormal.  The
factors multiply to R with A = QR.  The singular values and right vectors of
the small R are those of A, so the covariance, which would square A's rounding
errors, is never decomposed itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Gram passes: a shifted one that always succeeds, and two that remove the shift's traces.
PASSES = 3
#: The first shift, as a share of the squared norm of all rows.
SHIFT = 1e-11
#: Components that deviate less than this share of the largest have no variance but rounding errors.
NO_DEVIATION = 1e-9
#: Vector entries that a task holds as numbers at once.
ENTRIES = 1 << 20
#: Entries that are larger count as not finite: their sums would not be exact.
LARGEST = 2.0**30


@dataclass(frozen=True)
class FixedPoint:
    """Turns entries into whole numbers, whose sums are exact in any order: ``floor(scale * c) + offset``."""

    scale: int = 1024
    offset: int = 100_000


@dataclass(frozen=True)
class Whitening:
    """Centre, components and variances of ``rows`` vectors.

    ``sums`` are exact per dimension; ``basis`` has a unit vector per
    component as columns, ``variances`` belong to them, ``explained`` are
    their shares of the total variance.
    """

    fixed: FixedPoint
    rows: int
    sums: tuple[int, ...]
    basis: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def center(self, entries: np.ndarray) -> np.ndarray:
        """Whole-number vectors minus the mean, without losing digits to its size."""
        whole = np.array([total // self.rows for total in self.sums], np.int64)
        rest = np.array([total % self.rows / self.rows for total in self.sums])
        return (entries - whole) - rest

    def deviations(self, entries: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of ``(rows * x - sum)**2``; None if it exceeds 64 bits."""
        whole = np.array([total // self.rows for total in self.sums], np.int64)
        rest = np.array([total % self.rows for total in self.sums], np.int64)
        largest = int(np.abs(entries - whole).max(initial=0)) + 1
        kind = np.int64 if (largest * self.rows) ** 2 * entries.shape[1] < 1 << 63 else object
        apart = (entries - whole).astype(kind) * self.rows - rest.astype(kind)
        return [total if total < 1 << 63 else None for total in (apart * apart).sum(1).tolist()]

    def whiten(self, entries: np.ndarray) -> np.ndarray:
        return self.center(entries) @ self.basis / np.sqrt(self.variances)


def _vectors(batch: pa.RecordBatch, length: int, fixed: FixedPoint) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number entries of the usable vectors, some rows at a time."""
    step = max(1, ENTRIES // max(1, length))
    for start in range(0, len(batch), step):
        column = batch["embedding"].slice(start, step)
        fits = column.value_lengths().fill_null(-1).to_numpy() == length
        values = column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(fits.sum(), length)
        finite = (np.abs(values) <= LARGEST).all(1)
        yield start + np.flatnonzero(fits)[finite], np.floor(fixed.scale * values[finite]).astype(np.int64) + fixed.offset


def _total(embeddings: DataFrame, length: int, fixed: FixedPoint, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``measure`` over all usable vectors.

    Each task sends one sum, whose size does not depend on the number of rows.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, entries in _vectors(batch, length, fixed):
                found = measure(entries).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sent = embeddings.select("embedding").mapInArrow(gather, f"place long, value {kind}")
    exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return [row["value"] for row in sent.groupBy("place").agg(F.sum(exact).alias("value")).orderBy("place").collect()]


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the triangular matrix ``upper``, column after column."""
    solved = np.empty_like(rows)
    for j in range(upper.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ upper[:j, j]) / upper[j, j]
    return solved


def cholesky_factor(gram: np.ndarray, shift: float = 0.0) -> np.ndarray:
    """Upper triangular factor of ``gram`` plus the smallest shift, of those tried, that makes it definite."""
    size = np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * size * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 1e-16)


def fit_whitening(embeddings: DataFrame, components: int = 8, fixed: FixedPoint = FixedPoint()) -> Whitening | None:
    """Learn the whitening of all usable vectors of ``embedding``.

    Usable are vectors of the most common length (the longest of equally
    common ones) that have no NULL, infinite or NaN entry, nor one beyond
    ``LARGEST``.  Repeated rows count each time.  Components without variance
    are left out, so there may be fewer than asked for.  Returns None if no
    vector is usable.
    """
    lengths = embeddings.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None
    length = common["length"]
    counted = _total(embeddings, length, fixed, lambda entries: np.r_[len(entries), entries.sum(0)], "long")
    rows, sums = int(counted[0]) if counted else 0, tuple(int(total) for total in counted[1:])
    if not rows:
        return None
    center = Whitening(fixed, rows, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0)).center
    factor = None
    for number in range(PASSES):

        def gram(entries: np.ndarray, factor: np.ndarray | None = factor) -> np.ndarray:
            left = center(entries) if factor is None else solve_rows(center(entries), factor)
            return left.T @ left

        total = np.array(_total(embeddings, length, fixed, gram, "double")).reshape(length, length)
        if not total.any():
            break
        upper = cholesky_factor((total + total.T) / 2, SHIFT if number == 0 else 0.0)
        factor = upper if factor is None else upper @ factor
    if factor is None:
        return Whitening(fixed, rows, sums, np.zeros((length, 0)), np.zeros(0), np.zeros(0))
    _, deviations, basis = np.linalg.svd(factor)
    variances = deviations**2 / rows
    kept = min(components, int((deviations > NO_DEVIATION * deviations[0]).sum()))
    return Whitening(fixed, rows, sums, basis[:kept].T, variances[:kept], variances[:kept] / variances.sum())


def identity_error(embeddings: DataFrame, fitted: Whitening) -> float:
    """Largest entry, in size, of the whitened vectors' covariance minus the identity.

    The vectors are centred before they are projected, so their products need no further centring.
    """
    kept = len(fitted.variances)

    def products(entries: np.ndarray) -> np.ndarray:
        white = fitted.whiten(entries)
        return white.T @ white

    total = np.array(_total(embeddings, len(fitted.sums), fitted.fixed, products, "double")).reshape(kept, kept)
    return float(np.abs(total / fitted.rows - np.eye(kept)).max())


def whiten(embeddings: DataFrame, components: int = 8, fixed: FixedPoint = FixedPoint()) -> DataFrame:
    """Whitened components of each vector, one row per vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors fitted), ``deviation`` (exact squared distance from the mean
    times n squared; NULL beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``.  Vectors that
    ``fit_whitening`` doesn't use have no rows; a repeated row is returned each
    time; a NULL ``vec_id`` is kept; other columns are ignored.  Without
    usable vectors, or if all are equal, the result is empty.
    """
    schema = (
        f"vec_id {dict(embeddings.dtypes)['vec_id']}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    fitted = fit_whitening(embeddings, components, fixed)
    if fitted is None or not len(fitted.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    error, kept = identity_error(embeddings, fitted), len(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, entries in _vectors(batch, len(fitted.sums), fitted.fixed):
                deviations = pa.array(fitted.deviations(entries), pa.int64())
                each = pa.array(np.repeat(np.arange(len(rows)), kept))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch["vec_id"].take(pa.array(rows)).take(each),
                        "component": pa.array(np.tile(np.arange(1, kept + 1), len(rows)), pa.int32()),
                        "n": np.full(len(each), fitted.rows),
                        "deviation": deviations.take(each),
                        "whitened": fitted.whiten(entries).ravel(),
                        "explained": np.tile(fitted.explained, len(rows)),
                        "identity_error": np.full(len(each), error),
                    }
                )

    return embeddings.select("vec_id", "embedding").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{source}/embeddings.parquet"), components=8)
