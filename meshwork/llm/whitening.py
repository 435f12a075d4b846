"""Whitening of embeddings from exact integer covariances found by polarisation.

Every entry becomes an integer, so that sums over any number of vectors and in any order are
exact. For each pair of dimensions Spark adds up the squares of the centred sum of both; since

    variance(a + b) = variance(a) + variance(b) + 2 * covariance(a, b)

the differences of those variances are all the covariances. No products of different dimensions
and no floating-point sums take part before the matrix goes to the eigensolver.

The driver holds one number per pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry ``c`` becomes ``floor(SCALE * c) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Entries of this size or more do not fit the integer sums and count as non-finite.
LARGEST = 2.0 ** 19
#: Sums below this fit a 64-bit integer; larger ones are made in parts or of Python's integers.
INTEGER = 1 << 62
#: Numbers that one step of a task holds at a time.
STEP_NUMBERS = 1 << 20
#: Share of the total variance below which a direction has none but rounding errors.
NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """Exact sums of the fitted vectors and the directions of their largest variance."""

    n: int
    sums: list[int]
    trace: float
    eigenvalues: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance of each direction (0 if there is none)."""
        return self.eigenvalues / self.trace if self.trace else self.eigenvalues * 0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of integer vectors; 0 along directions without variance."""
        floors, rests = _floors(self.sums, self.n)
        centred = (x - floors) - rests.astype(np.float64) / self.n
        has_variance = self.explained > NO_VARIANCE
        scale = np.where(has_variance, 1 / np.sqrt(np.where(has_variance, self.eigenvalues, 1)), 0)
        return centred @ self.directions * scale


def _floors(sums: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole part of each dimension's mean, and what its sum has beyond ``n`` times that."""
    return np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64)


def _integers(column: pa.Array, dimension: int) -> Iterator[np.ndarray]:
    """The vectors of a list column as integer matrices of a bounded number of rows."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
    step = max(1, STEP_NUMBERS // dimension)
    for a in range(0, len(values), step):
        yield np.floor(values[a:a + step] * SCALE).astype(np.int64) + SHIFT


def _totals(vectors: DataFrame, dimension: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all vectors of the numbers that ``add`` gives for a matrix of them, in one row or several."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _integers(batch.column(0), dimension):
                for total in np.atleast_2d(add(x)):
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    summed = (vectors.select("embedding").mapInArrow(partial, f"place long, total {kind}").groupBy("place")
              .agg(F.sum(F.col("total").cast("decimal(38,0)") if kind == "long" else F.col("total")).alias("total")))
    return [row["total"] for row in sorted(summed.collect())]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has entries, all of them finite, as ``vec_id, embedding array<double>``."""
    entries = F.col("embedding").cast("array<double>")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("embedding"))
            .filter((F.size("embedding") > 0)
                    & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))))


def fit_whitening(usable: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of all ``usable`` vectors, which have one dimension; None if there are none."""
    first = usable.select(F.size("embedding").alias("d")).first()
    if first is None:
        return None
    d = first["d"]
    *sums, n = map(int, _totals(usable, d, lambda x: np.append(x.sum(axis=0), len(x)), "long"))
    floors, rests = _floors(sums, n)

    def squared_pair_sums(x: np.ndarray) -> np.ndarray:
        y = x - floors
        step = max(1, INTEGER // (2 * int(np.abs(y).max()) + 1) ** 2)
        parts = [y[a:a + step] for a in range(0, len(y), step)]
        return np.array([np.concatenate([((part[:, i:] + part[:, i:i + 1]) ** 2).sum(axis=0) for i in range(d)])
                         for part in parts])

    squares = iter(map(int, _totals(usable, d, squared_pair_sums, "long")))
    rest = [int(r) for r in rests]
    # n squared times the variance of the sum of dimensions i and j; that of i with itself is 4 * variance(i)
    pair = {(i, j): n * next(squares) - (rest[i] + rest[j]) ** 2 for i in range(d) for j in range(i, d)}
    covariance = np.empty((d, d))
    for (i, j), variance in pair.items():
        covariance[i, j] = covariance[j, i] = (4 * variance - pair[i, i] - pair[j, j]) / (8 * n * n)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, sums, float(np.trace(covariance)), np.maximum(values[order], 0), directions[:, order])


def identity_error(usable: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened values' covariance minus the identity.

    Directions without variance are left out.
    """
    k = len(model.eigenvalues)

    def products(x: np.ndarray) -> np.ndarray:
        w = model.project(x)
        return (w.T @ w).ravel()

    covariance = np.array(_totals(usable, len(model.sums), products, "double")).reshape(k, k) / model.n
    error = covariance - np.diag((model.explained > NO_VARIANCE).astype(float))
    return float(np.abs(error).max())


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened values of ``vectors (vec_id, embedding)`` along their main directions.

    Returns a row per vector and direction, numbered from 1 by falling variance: ``vec_id,
    component, n, deviation, whitened, explained, identity_error``. ``n`` is the number of
    vectors, ``deviation`` the exact sum over dimensions of ``(n * x - sum of x) ** 2`` (null beyond
    a 64-bit integer), ``explained`` the direction's share of all variance and ``identity_error``
    how far the whitened values are from unit variance and no covariance, over all vectors.

    Vectors that are null, empty, or hold a null, non-finite or huge entry (``LARGEST``) are left out;
    so are those that do not have the most frequent dimension (the larger one of equally frequent).
    Along a direction without variance, as when all vectors are equal, the whitened value is 0.
    Rows that repeat an id, or have none, are vectors like others. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    common = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    out = "vec_id long, deviation long, whitened array<double>"
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if common is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    usable = usable.filter(F.size("embedding") == common["d"])
    model = fit_whitening(usable, components)
    error = identity_error(usable, model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors, rests = _floors(model.sums, model.n)
        rest_squares = sum(int(r) ** 2 for r in rests)
        for batch in batches:
            done = 0
            for x in _integers(batch.column(1), len(model.sums)):
                y = x - floors
                if int(np.abs(y).max()) * max(int(np.abs(y).max()), model.n) * y.shape[1] >= INTEGER:
                    y = y.astype(object)
                # (n * y - rest) ** 2, summed over dimensions in integers of any size
                exact = ((y * y).sum(axis=1).astype(object) * model.n ** 2
                         - (y @ rests).astype(object) * (2 * model.n) + rest_squares)
                values = model.project(x)
                ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(x)),
                     pa.array([e if e < 1 << 63 else None for e in exact], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                    ["vec_id", "deviation", "whitened"])
                done += len(x)

    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (usable.mapInArrow(whiten, out)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
            .select(*columns))


def table_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened values of every usable vector of the ``embeddings`` table."""
    return whitened_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
