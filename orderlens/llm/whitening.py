"""Embeddings turned onto their principal components and scaled to unit variance.

Vectors are first put on a grid: an entry c becomes the whole number floor(64 c) + 1,000,000, so that sums
over any number of rows are exact. Spark adds up sums and then centred products per task and
merges them; only matrices with one row per dimension reach the driver. There the covariance is brought to
tridiagonal form by Householder reflections, its leading eigenvalues are found by bisection on
Sturm counts, and their vectors by inverse iteration, in which vectors of close eigenvalues are kept at
right angles. The components are broadcast and every vector is projected where it lies.

Defined results: rows whose vector is NULL, empty, or holds NULL, NaN, infinite or over-large entries (from 2^40 on)
are left out, and so are vectors whose length differs from the most frequent one (the greatest of equally
frequent ones); repeated rows count each; directions without variance give no component, so equal vectors, a
single one, or none at all give rows without components; a squared deviation beyond 64 bits is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from orderlens.llm.tables import stored

COMPONENTS = 32
STEPS, SHIFT = 64, 1_000_000
GREATEST = 2.0**40
ROWS = 1 << 22  # matrix entries worked on at once


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal matrix that turns them back into the symmetric ``matrix``."""
    a, n = np.array(matrix, np.float64), len(matrix)
    turn = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.abs(v).max()
        if not np.abs(v[1:]).any():
            continue
        v /= size
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        part = a[k + 1 :, k + 1 :]
        w = part @ v
        w -= (v @ w) * v
        part -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), turn


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each of ``x``: the negative pivots of the shifted matrix."""
    least = np.finfo(float).tiny * max(1.0, (off**2).max(initial=0))
    below, pivot = np.zeros(len(x), np.int64), np.ones(len(x))
    for d, e in zip(diagonal, np.append(0, off)):
        pivot = d - x - e * e / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` greatest eigenvalues in falling order, by bisection."""
    reach = np.abs(np.append(0, off)) + np.abs(np.append(off, 0))
    low, high = np.full(many, (diagonal - reach).min()), np.full(many, (diagonal + reach).max())
    high = high + np.finfo(float).eps * np.abs(high)
    wanted = len(diagonal) - 1 - np.arange(many)  # eigenvalues below each one
    while True:
        middle = (low + high) / 2
        if not ((middle > low) & (middle < high)).any():
            return middle
        left = eigenvalues_below(diagonal, off, middle) > wanted
        low, high = np.where(left, low, middle), np.where(left, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves (matrix - shift) x = right for each shift and its column of ``right``, exchanging rows where that is safer."""
    n, least = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    off = np.append(off, 0)
    x = right.copy()
    first, second, third = np.zeros((3, n, len(shifts)))
    here, after = diagonal[0] - shifts, np.full(len(shifts), off[0])  # the row that is being reduced
    for k in range(n - 1):
        below, swap = diagonal[k + 1] - shifts, np.abs(here) < abs(off[k])
        first[k], second[k] = np.where(swap, off[k], here), np.where(swap, below, after)
        third[k] = np.where(swap, off[k + 1], 0)
        first[k] = np.where(np.abs(first[k]) < least, least, first[k])
        factor = np.where(swap, here, off[k]) / first[k]
        here, after = np.where(swap, after, below) - factor * second[k], np.where(swap, 0, off[k + 1]) - factor * third[k]
        x[k], x[k + 1] = np.where(swap, x[k + 1], x[k]), np.where(swap, x[k], x[k + 1])
        x[k + 1] -= factor * x[k]
    first[-1] = np.where(np.abs(here) < least, least, here)
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= second[k] * x[k + 1]
        if k + 2 < n:
            x[k] -= third[k] * x[k + 2]
        x[k] /= first[k]
    return x


def tridiagonal_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one column for each of ``values`` (in falling order), by inverse iteration.

    Eigenvalues closer than a thousandth of the matrix's size to the one before are a cluster.
    After each step its vectors are made orthogonal to each other; equal values are moved apart a little first.
    """
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    shifts = values.copy()
    for k in range(1, len(shifts)):
        shifts[k] = min(shifts[k], shifts[k - 1] - 10 * np.finfo(float).eps * size)
    x = np.random.default_rng(0).uniform(0.5, 1, (len(diagonal), len(values)))
    breaks = np.flatnonzero(values[:-1] - values[1:] > 1e-3 * size) + 1
    clusters = np.split(np.arange(len(values)), breaks)
    for _ in range(6):
        x = solve_shifted(diagonal, off, shifts, x / np.abs(x).max(axis=0))
        for cluster in clusters:
            for k in cluster:
                x[:, k] /= np.linalg.norm(x[:, k])
                earlier = x[:, cluster[0] : k]
                for _ in range(2):
                    x[:, k] -= earlier @ (earlier.T @ x[:, k])
                x[:, k] /= np.linalg.norm(x[:, k])
    return x


def principal_components(covariance: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of ``covariance`` and their unit vectors as columns; none for directions without variance."""
    size = np.abs(covariance).max(initial=0)
    if not size:
        return np.zeros(0), np.zeros((len(covariance), 0))
    diagonal, off, turn = tridiagonal(covariance / size)
    values = leading_eigenvalues(diagonal, off, min(many, len(diagonal)))
    values = values[values > len(diagonal) * 4 * np.finfo(float).eps * values[0]]
    return values * size, turn @ tridiagonal_vectors(diagonal, off, values)


@dataclass
class Whitening:
    """What is needed to whiten a vector: the exact sums of the fitted ones, and the components."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def base(self) -> np.ndarray:
        """The whole number below each dimension's mean."""
        return np.array([s // self.rows for s in self.sums], np.int64)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """``grid`` less the mean, to double precision."""
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return (grid - self.base).astype(np.float64) - rest

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """For each row the sum over dimensions of (rows * entry - sum) squared."""
        rest = [s % self.rows for s in self.sums]
        exact = (grid - self.base) * self.rows - np.array(rest, np.int64)
        fits = (exact.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((np.where(fits[:, None], exact, 0) ** 2).sum(axis=1), mask=~fits)


def grid_vectors(vectors: pa.Array, dimensions: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of each length, or only those with ``dimensions`` entries, on the grid, with their rows' numbers."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]) if dimensions is None else [dimensions]:
        rows = np.flatnonzero(lengths == length)
        for part in np.split(rows, np.arange(0, len(rows), max(1, ROWS // length))[1:]):
            entries = vectors.take(pa.array(part)).flatten()
            entries = pc.fill_null(entries, np.nan).to_numpy().reshape(-1, length)
            good = (np.abs(entries) < GREATEST).all(axis=1)
            if good.any():
                yield np.floor(STEPS * entries[good]).astype(np.int64) + SHIFT, part[good]


def _summed(vectors: DataFrame, dimensions: int, project) -> np.ndarray:
    """The sum over all vectors of the products of the entries of ``project(grid)``, as a matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for grid, _ in grid_vectors(batch.column(0), dimensions):
                x = project(grid)
                x = np.column_stack([x, np.ones(len(x))])  # the last row has the plain sums
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            row, place = np.tril_indices(len(total))
            yield pa.record_batch([pa.array(row), pa.array(place), pa.array(total[row, place])], ["row", "place", "value"])

    made = vectors.mapInArrow(run, "row long, place long, value double")
    entries = made.groupBy("row", "place").agg(F.sum("value")).collect()  # one row for each entry of the matrix
    rows = np.array(entries, np.float64).reshape(-1, 3)
    size = int(rows[:, 0].max(initial=-1)) + 1
    out = np.zeros((size, size))
    out[rows[:, 0].astype(int), rows[:, 1].astype(int)] = out[rows[:, 1].astype(int), rows[:, 0].astype(int)] = rows[:, 2]
    return out


def _covariance(products: np.ndarray, rows: int) -> np.ndarray:
    """From sums of products of entries that are centred up to rounding; what their means still are is taken off."""
    means = products[-1, :-1] / rows
    return products[:-1, :-1] / rows - np.outer(means, means)


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors of ``table``; None if there are none."""
    vectors = table.select(F.col(f"`{vector}`").cast("array<double>").alias("_vector"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for grid, _ in grid_vectors(batch.column(0)):
                found[grid.shape[1]] = found.get(grid.shape[1], 0) + np.append(grid.sum(axis=0), len(grid))
        for length, total in found.items():
            yield pa.record_batch([pa.array(np.full(length + 1, length)), pa.array(np.arange(length + 1)), pa.array(total)], ["length", "place", "value"])

    made = vectors.mapInArrow(sums, "length long, place long, value long")
    merged = stored(made.groupBy("length", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("sum")), "whitening-sums")
    most = merged.where("place = length").orderBy(F.desc("sum"), F.desc("length")).first()
    if most is None:
        return None
    length = most["length"]
    found = {r["place"]: int(r["sum"]) for r in merged.where(F.col("length") == length).collect()}  # one row for each dimension
    fit = Whitening(found[length], [found[k] for k in range(length)], np.zeros(0), np.zeros((length, 0)), 0.0)
    covariance = _covariance(_summed(vectors, length, fit.centred), fit.rows)
    fit.total = float(np.trace(covariance))
    fit.values, fit.vectors = principal_components(covariance, components)
    if len(fit.values):
        whitened = _covariance(_summed(vectors, length, fit.whiten), fit.rows)
        fit.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return fit


def whiten(table: DataFrame, fit: Whitening | None, vector: str, keep: list[str]) -> DataFrame:
    """``keep``, ``deviation`` and the array ``whitened`` of every usable vector."""
    keep = [c for c in keep if c.lower() not in ("deviation", "whitened")]
    rows = table.select(F.col(f"`{vector}`").cast("array<double>").alias("_vector"), *[F.col(f"`{c}`") for c in keep])
    schema = StructType([*rows.schema.fields[1:], StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])
    shared = table.sparkSession.sparkContext.broadcast(fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        for batch in batches if fit else ():
            for grid, at in grid_vectors(batch.column(0), len(fit.sums)):
                made = fit.whiten(grid)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]), pa.array(made.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns[1:], fit.deviations(grid), lists], names=schema.names)

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row for each vector under ``root`` and each of its leading components."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    fit = fit_whitening(table)
    explained = [] if fit is None else [float(v / fit.total) for v in fit.values]
    rows = whiten(table, fit, "embedding", ["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(fit.rows if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("_place")].alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
