"""Whiten embeddings along their leading principal components.

The covariance is summed where the vectors lie.  Its leading eigenvectors come from
contour integration (the FEAST method): a circle in the complex plane around an
interval of eigenvalues, with one linear solve of the shifted covariance at each
quadrature point, projects a few start vectors onto the eigenvectors inside, and a
Rayleigh-Ritz step separates these.  The signs of the pivots of a shifted matrix (its
inertia) count the eigenvalues above a shift; by them intervals are chosen and results
checked, so no component is missed.

Only sums, of a size fixed by the number of dimensions, reach the planning machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.session import ship_by_value

ship_by_value(__name__)

#: Entries are read as whole numbers: ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Points of the half circle, and eigenvalues looked for at a time.
POINTS, SLICE = 8, 16
#: Largest error of an eigenvector's product with a matrix of trace 1.
PRECISE = 1e-12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            rest = a[k + 1:, k:]
            rest -= 2 * np.outer(v, v @ rest)
            rest = a[k:, k + 1:]
            rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues over ``shift``: the positive pivots of the shifted tridiagonal matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0.0, beside)):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def eigenpairs_between(a: np.ndarray, low: float, high: float, count: int,
                       sweeps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``a`` from ``low`` to ``high``, falling, and their vectors.

    The eigenvalues of ``a`` are at most 1 in size.
    """
    size = len(a)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(1j * np.pi * (nodes + 1) / 2)
    middle, radius = (low + high) / 2, (high - low) / 2
    solved = [np.linalg.inv((middle + radius * t) * np.eye(size) - a) for t in turn]
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    best = None
    for _ in range(sweeps):
        basis = sum((w * radius / 2) * (t * (s @ basis)).real
                    for w, t, s in zip(weights, turn, solved))
        basis, _ = np.linalg.qr(basis)
        values, mix = np.linalg.eigh(basis.T @ a @ basis)
        basis = basis @ mix
        inside = np.argsort(-np.where((values >= low) & (values <= high), values, -np.inf))[:count]
        error = np.abs(a @ basis[:, inside] - basis[:, inside] * values[inside]).max()
        if best is None or error < best[0]:
            best = (error, values[inside], basis[:, inside])
        elif best[0] < PRECISE:
            break
    if best[1].min() < low or best[1].max() > high or best[0] > PRECISE:
        raise ArithmeticError(f"{count} eigenvalues lie from {low} to {high}, not all were found")
    return best[1], best[2]


def eigenvalue(rows: tuple, place: int) -> float:
    """The eigenvalue in a ``place`` (from 1, the largest) of a matrix with trace 1, by counts."""
    low, top = -1.1, 1.1
    for _ in range(60):
        middle = (low + top) / 2
        low, top = (middle, top) if count_above(*rows, middle) >= place else (low, middle)
    return low


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer are returned if the others are zero, to double precision.
    """
    trace = float(np.trace(covariance))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    a = covariance / trace  # eigenvalues lie between 0 and 1
    rows = tridiagonal(a)
    floor = 1e-12
    k = min(k, count_above(*rows, floor))
    values, vectors, found, high = [], [], 0, 1.1 * eigenvalue(rows, 1)
    while found < k:
        # Intervals end between eigenvalues; those equal to double precision stay together.
        least = eigenvalue(rows, min(k, found + SLICE))
        inside = count_above(*rows, least - floor / 2) - found
        below = eigenvalue(rows, found + inside + 1) if found + inside < len(a) else least - 0.1
        low = (least + below) / 2
        e, v = eigenpairs_between(a, low, high, inside)
        values.append(e)
        vectors.append(v)
        found, high = found + inside, low
    e, v = np.concatenate(values)[:k], np.hstack(vectors)[:, :k]
    return e * trace, v


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A batch of vectors as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(flat * SCALE) + SHIFT).reshape(len(vectors), -1)


def _summed(rows: DataFrame, size: int, measure) -> np.ndarray:
    """The sum over all vectors of ``measure(matrix)``, an array of ``size`` numbers."""
    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(_matrix(b.column(0))) for b in batches if len(b)), np.zeros(size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "v"])

    sums = (rows.select("vector").mapInArrow(partly, "at long, v double")
            .groupBy("at").agg(F.sum("v").alias("v")).toPandas())
    return sums.sort_values("at")["v"].to_numpy() if len(sums) else np.zeros(size)


def whiten(table: DataFrame, components: int = 8, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the leading components, each scaled to variance 1.

    Returns a row for each vector and component: the id, ``component`` (from 1),
    ``n`` (vectors used), ``deviation`` (squared distance from the mean, times
    ``n`` squared; null where it exceeds a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance
    of the results is from the identity, at most).

    Null vectors and those with null or non-finite entries are left out.  Repeated
    rows count as often as they occur, null ids stay.  Components without variance
    aren't returned: none for an empty table or equal vectors.  Vectors of different
    lengths are an error.
    """
    rows = (table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
                   & (F.size("vector") > 0)))
    id_type = rows.schema["id"].dataType.simpleString()
    facts = rows.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("short"),
                     F.max(F.size("vector")).alias("long")).first()
    n, d = facts["n"], facts["long"] or 0
    if n and facts["short"] != d:
        raise ValueError(f"vectors have from {facts['short']} to {d} entries")

    sums = [int(s) for s in _exact_sums(rows, d)] if n else []
    mean = np.array([s / n for s in sums])
    covariance = _summed(rows, d * d, lambda x: ((x - mean).T @ (x - mean)).ravel()).reshape(d, d)
    covariance /= max(n, 1)
    values, axes = leading_components(covariance, components)
    scaled = axes / np.sqrt(values)
    k = len(values)
    explained = values / np.trace(covariance) if k else values

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return np.append((w.T @ w).ravel(), w.sum(axis=0))

    result = _summed(rows, k * k + k, moments) / max(n, 1)
    spread = result[:k * k].reshape(k, k) - np.outer(result[k * k:], result[k * k:])
    error = float(np.abs(spread - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not len(batch):
                continue
            x = _matrix(batch.column(1))
            whitened = (x - mean) @ scaled
            times = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(times), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), times)),
                 pa.array(np.full(times * k, n)),
                 pa.array([v for v in _deviations(x, sums, n) for _ in range(k)], pa.int64()),
                 pa.array(whitened.ravel()), pa.array(np.tile(explained, times)),
                 pa.array(np.full(times * k, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = (f"id {id_type}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def _exact_sums(rows: DataFrame, d: int) -> list:
    """The exact sum of each dimension's whole numbers."""
    whole = F.transform("vector", lambda c: (F.floor(c * SCALE) + SHIFT).cast("decimal(20,0)"))
    sums = (rows.select(F.posexplode(whole).alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("sum")).collect())
    return [s["sum"] for s in sorted(sums, key=lambda s: s["at"])]


def _deviations(x: np.ndarray, sums: list[int], n: int) -> list[int | None]:
    """``sum((n * x - sums) ** 2)`` of each row, exactly; None where it exceeds a long."""
    most = float(np.abs(x).max()) * n + max(map(abs, sums))
    if most < 2.0 ** 62:
        off = x.astype(np.int64) * n - np.array(sums, dtype=np.int64)
        if float(np.abs(off).max()) ** 2 * x.shape[1] < 2.0 ** 62:
            return (off * off).sum(axis=1).tolist()
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    return [v if v < 1 << 63 else None for v in exact]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid embeddings, whitened along their first eight components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
