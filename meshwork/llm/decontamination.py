"""Benchmark items that leaked into documents, by size-partitioned MinHash containment search.

An item counts as leaked into a document that holds at least 75% of the item's distinct
five-word shingles. MinHash compares sets by Jaccard similarity, which is tiny between a short
item and a long document, so the search follows the idea of LSH Ensemble (Zhu et al. 2016):
items are partitioned by size, and each partition sees the documents as overlapping windows of
a size that fits its items. Within such a window a leaked item has a similarity of at least
0.17, and the window's 64 MinHash values all miss it with a probability of 6 in a million.
Every hit is then checked against the document's full shingle set.

Items go to the executors in blocks of bounded size; each block is one pass over the documents,
whose texts never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.word_hashes import coefficients, distinct, shingle_hashes, word_hashes

CONTAINMENT_PERCENT = 75
HASHES = 64
#: Shingles of the items that one pass over the documents searches for (8 bytes each).
BLOCK_SHINGLES = 2_000_000
_SEEDS = (coefficients(21, HASHES) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SALTS = (coefficients(22, HASHES) >> np.uint64(32)).astype(np.uint32)
_FLAG_SHIFT = np.uint32(12)
#: Shingles whose hashes are held in memory at once.
_STEP = 1 << 14


def _window_minima(shingles: np.ndarray, block: int) -> Iterator[tuple[int, np.ndarray]]:
    """MinHash values of windows of four blocks that start at every block, a few at a time.

    Yields the first window's position and one row of ``HASHES`` values per window.
    """
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    step = max(_STEP // block, 4) * block
    for a in range(0, max(1, len(short)), step):
        part = short[a:a + step + 3 * block]
        blocks = -(-len(part) // block)
        hashes = np.full((blocks * block, HASHES), 0xFFFFFFFF, np.uint32)
        np.multiply(part[:, None], _SEEDS, out=hashes[:len(part)])
        least = np.pad(hashes.reshape(blocks, block, HASHES).min(axis=1), ((0, 3), (0, 0)), constant_values=0xFFFFFFFF)
        pairs = np.minimum(least[:-1], least[1:])
        yield a, np.minimum(pairs[:-2], pairs[2:])


class ItemIndex:
    """MinHash index of a block of items, partitioned by size."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [i for i, _ in items]
        self.sets = [s for _, s in items]
        sizes: dict[int, list[int]] = {}
        for k, s in enumerate(self.sets):
            sizes.setdefault(1 << (len(s) - 1).bit_length(), []).append(k)
        self.partitions = []
        for size, members in sorted(sizes.items()):
            minima = np.array([((self.sets[k] >> np.uint64(32)).astype(np.uint32)[:, None] * _SEEDS).min(axis=0)
                               for k in members])
            flags = np.zeros(1 << (32 - int(_FLAG_SHIFT)), bool)
            flags[(minima ^ _SALTS) >> _FLAG_SHIFT] = True
            keys = (minima.astype(np.uint64) | (np.arange(HASHES, dtype=np.uint64) << np.uint64(32))).ravel()
            order = np.argsort(keys, kind="stable")
            self.partitions.append((max(1, size // 2), flags, keys[order], np.repeat(members, HASHES)[order]))

    def hits(self, shingles: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of row and item that share a window's MinHash value.

        ``shingles`` are those of all rows in order and ``ends`` where each row ends.
        """
        found = set()
        for block, flags, keys, items in self.partitions:
            for at, minima in _window_minima(shingles, block):
                window, which = np.nonzero(flags[(minima ^ _SALTS) >> _FLAG_SHIFT])
                key = minima[window, which].astype(np.uint64) | (which.astype(np.uint64) << np.uint64(32))
                low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
                for k in np.flatnonzero(high > low):
                    start = at + int(window[k]) * block
                    rows = range(int(np.searchsorted(ends, start, side="right")),
                                 min(len(ends), int(np.searchsorted(ends, start + 4 * block)) + 1))
                    found.update((row, int(item)) for row in rows for item in items[low[k]:high[k]])
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with their distinct shingles, in blocks of at most ``BLOCK_SHINGLES`` or one item."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [distinct(s).tobytes() for s in shingle_hashes(*word_hashes(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["item_id", "shingles"])

    texts = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    block, size = [], 0
    for row in texts.mapInArrow(shingled, "item_id long, shingles binary").toLocalIterator():
        shingles = np.frombuffer(bytes(row["shingles"]), np.uint64)
        if not len(shingles):
            continue
        if block and size + len(shingles) > BLOCK_SHINGLES:
            yield block
            block, size = [], 0
        block.append((row["item_id"], shingles))
        size += len(shingles)
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark (item_id, text)`` found in ``docs (doc_id, text)``.

    Returns one row per document and leaked item: ``doc_id, item_id, item_shingles, shared``
    (the item's distinct shingles and how many of them the document holds). Documents without a
    leak do not appear. A text of one to four words is one shingle, so such an item is found only
    in a document that consists of it. Null and wordless texts match nothing; rows without an id
    are reported with a null id, and repeated rows once each. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, item_shingles long, shared long"
    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        shared_block = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], items=shared_block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items.value)
            for batch in batches:
                rows = list(shingle_hashes(*word_hashes(batch.column(1))))
                ends = np.cumsum([len(r) for r in rows])
                hits = index.hits(np.concatenate(rows), ends) if rows else ()
                out = []
                for row, item in sorted(hits):
                    wanted = index.sets[item]
                    shared = int(np.isin(wanted, rows[row]).sum())
                    if 100 * shared >= CONTAINMENT_PERCENT * len(wanted):
                        out.append((batch.column(0)[row].as_py(), index.ids[item], len(wanted), shared))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out
                                                 else [pa.array([], pa.int64())] * 4,
                                                 ["doc_id", "item_id", "item_shingles", "shared"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def corpus_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table that leaked into rows of the ``documents`` table."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
