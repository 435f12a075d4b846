"""Approximate nearest neighbours by inner product with an LSH forest.

Every tree gives a vector a string of hash symbols, each the axis (with its sign) that the vector
lies nearest to after a random projection. A tree is the sorted array of these strings, so rows
that share a prefix are neighbours in it. A query goes down each tree as far as its string
matches and then comes up, one symbol at a time in all trees at once, until the rows that share
its prefixes are enough (Bawa, Condie, Ganesan 2005). Those rows are ranked by their exact inner
product.

Each Arrow batch of vectors has a forest of its own, which bounds memory and needs no shuffle of
vectors; queries travel in blocks of bounded size, one pass over the vectors each. A query's best
rows of all batches are merged at the end. Batches too small for a prefix to hold enough rows are
searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES, SYMBOLS, AXES = 56, 3, 64
#: A query must meet this share of a batch, counted over all trees, and for each neighbour wanted so
#: many different rows besides its own. A row that all trees hold, such as a copy, is one of them.
ENOUGH, ENOUGH_EACH = 0.25, 40
NEIGHBOURS = 20
QUERY_STEP = 20
#: Numbers in one block of query vectors.
BLOCK_NUMBERS = 2_000_000


@lru_cache(maxsize=4)
def _projections(dimension: int) -> np.ndarray:
    return np.random.default_rng(dimension).normal(size=(TREES * SYMBOLS, dimension, AXES)).astype(np.float32)


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """The hash string of every vector in every tree, as one integer each: ``(trees, rows)``."""
    out = np.zeros((TREES, len(vectors)), np.int64)
    short = vectors.astype(np.float32)
    for k, projection in enumerate(_projections(vectors.shape[1])):
        turned = short @ projection
        axis = np.abs(turned).argmax(axis=1)
        symbol = 2 * axis + (turned[np.arange(len(turned)), axis] > 0)
        out[k // SYMBOLS] = out[k // SYMBOLS] * (2 * AXES) + symbol
    return out


class Forest:
    """Sorted hash strings of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # one more component gives all vectors the same length, so that angles order inner products
        squares = np.square(vectors).sum(axis=1)
        strings = hash_strings(np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]))
        self.order = strings.argsort(axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, query_ids: np.ndarray, strings: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Rows that share enough of a query's prefixes, for every column of query ``strings``.

        Rows with the query's own id are left out.
        """
        ranges = []
        for length in range(SYMBOLS, 0, -1):
            unit = (2 * AXES) ** (SYMBOLS - length)
            first = strings // unit * unit
            ranges.append([(np.searchsorted(tree, f), np.searchsorted(tree, f + unit)) for tree, f in zip(self.strings, first)])
        ranges = np.array(ranges)
        met = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1)
        for query, own in enumerate(query_ids):
            others = self.ids != own
            # the rows met are at least as many as the different ones, and quicker to count
            for level in np.flatnonzero(met[:, query] >= max(ENOUGH * len(self.ids), ENOUGH_EACH * k)):
                found = np.zeros(len(self.ids), bool)
                for order, (low, high) in zip(self.order, ranges[level, :, :, query]):
                    found[order[low:high]] = True
                found &= others
                if np.count_nonzero(found) >= ENOUGH_EACH * k:
                    yield np.flatnonzero(found)
                    break
            else:
                yield np.flatnonzero(others)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, strings: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """The best ``k`` candidates of every query: ``query_id, vec_id, score``."""
        for own, query, rows in zip(query_ids, queries, self.candidates(query_ids, strings, k)):
            # a row's sum does not depend on its place, so equal vectors have equal scores
            scores = (self.vectors[rows] * query).sum(axis=1)
            if len(rows) > k:
                best = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
                rows, scores = rows[best], scores[best]
            for j in np.lexsort((self.ids[rows], -scores))[:k]:
                yield int(own), int(self.ids[rows[j]]), float(scores[j])


def _by_dimension(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors as matrices, by their dimension."""
    rows: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, vector in zip(ids.to_pylist(), vectors):
        if i is None or not vector.is_valid or vector.values.null_count:
            continue
        values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(values).all() and values.any():
            rows.setdefault(len(values), []).append((i, values))
    return {n: (np.array([i for i, _ in r]), np.array([v for _, v in r])) for n, r in rows.items()}


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors (vec_id, embedding)`` found nearest to each of ``queries``.

    Returns ``query_id, rank, vec_id, score`` with ranks from 1, the largest inner product first
    and the smaller id first among equals. Rows with a query's own id are not its neighbours.
    Vectors that are null, zero, or hold a null or non-finite component take no part, nor do rows
    without an id; vectors are compared with those of their dimension. A query id that repeats
    counts once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).dropDuplicates(["vec_id"])
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for block in _query_blocks(asked):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked = {n: (ids, matrix, hash_strings(np.column_stack([matrix, np.zeros(len(ids))])))
                     for n, (ids, matrix) in shared.value.items()}
            for batch in batches:
                out = []
                for dimension, (ids, matrix) in _by_dimension(batch.column(0), batch.column(1)).items():
                    if dimension in asked:
                        out += Forest(ids, matrix).nearest(*asked[dimension], k)
                yield pa.RecordBatch.from_pylist([dict(zip(("query_id", "vec_id", "score"), r)) for r in out], schema=pa.schema(
                    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

        found = found.unionByName(rows.mapInArrow(search, "query_id long, vec_id long, score double"))
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        if row["vec_id"] is None or not row["embedding"]:
            continue
        block.append((row["vec_id"], row["embedding"]))
        size += len(row["embedding"])
        if size >= BLOCK_NUMBERS:
            yield _by_dimension(*map(pa.array, zip(*block)))
            block, size = [], 0
    if block:
        yield _by_dimension(*map(pa.array, zip(*block)))


def table_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector of the ``embeddings`` table among all of them."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
