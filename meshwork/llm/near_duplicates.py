"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

Two documents are linked when their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.75; a group is whatever links connect. The work goes from cheap tests
on many documents to exact ones on few:

1. Documents with equal shingle sets become one class, represented by its smallest id.
2. 128 MinHash values of each class make 32 band keys. Classes that share a key are candidates;
   a pair at the threshold shares none with a probability of 5 in a million.
3. Candidates get an odd sketch (Mitzenmacher, Pagh, Pham 2014): 1024 MinHash samples folded
   into a 2048-bit parity bitmap. The population count of two bitmaps' XOR estimates high
   similarities with a standard deviation of about 0.02, and only pairs that may reach the
   threshold go on.
4. The pairs left are confirmed on their full shingle sets.

Large groups of copies never turn into all their pairs. Each class is first compared with the
smallest id of each of its buckets, which connects most of a group; afterwards only classes of
one bucket that are still in different groups are compared, inside the join's condition, and
busy buckets are spread over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.word_hashes import coefficients, distinct, shingle_hashes, splitmix, word_hashes
from meshwork.operators.graph import connected_components
from meshwork.operators.iterate import Stager
from meshwork.operators.skew import lookup_join

SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SAMPLES, SKETCH_BITS = 1024, 2048
#: Estimated similarity below which a pair is not looked at again: the threshold less 4.5
#: standard deviations of the estimate.
SKETCH_FLOOR = 0.665
#: Most differing sketch bits of a pair at the floor.
MAX_BITS = int(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - SKETCH_FLOOR) / SKETCH_BITS)))
#: Members of one bucket that a task compares with the rest of the bucket.
MEMBERS_PER_TASK = 2000

_BAND_SEEDS = (coefficients(11, BANDS * BAND_ROWS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SAMPLE_SEEDS = (coefficients(12, SAMPLES) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def min_hashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The least hash of a shingle set under each of the multiplicative hashes ``seeds``."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    step = max(1, (1 << 18) // len(seeds))
    for a in range(0, len(short), step):
        np.minimum(out, (short[a:a + step] * seeds[:, None]).min(axis=1), out=out)
    return out


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of the MinHash samples of a set, as 64-bit words."""
    samples = min_hashes(shingles, _SAMPLE_SEEDS).astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    parity = np.bincount((splitmix(samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """A list column of 64-bit integers."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = coefficients(13, BAND_ROWS)
    for batch in batches:
        counts, sums, xors, bands = [], [], [], []
        for shingles in shingle_hashes(*word_hashes(batch.column(1))):
            shingles = distinct(shingles)
            counts.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            xors.append(int(np.bitwise_xor.reduce(shingles).view(np.int64)) if len(shingles) else 0)
            if len(shingles):
                rows = min_hashes(shingles, _BAND_SEEDS).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                with np.errstate(over="ignore"):
                    bands.append(splitmix((rows * order).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)))
            else:
                bands.append(np.zeros(0, np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()), pa.array(xors, pa.int64()),
             _lists(bands)], ["doc_id", "n_shingles", "set_sum", "set_xor", "bands"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [distinct(s) for s in shingle_hashes(*word_hashes(batch.column(1)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets), _lists([odd_sketch(s) for s in sets])],
                                         ["doc_id", "shingles", "sketch"])


def may_be_similar(left: str, right: str) -> Column:
    """Whether two sketch columns differ in few enough bits for a similar pair."""
    bits = [F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(SKETCH_BITS // 64)]
    while len(bits) > 1:
        bits = [sum(bits[i + 1:i + 4], bits[i]) for i in range(0, len(bits), 4)]
    return bits[0] <= MAX_BITS


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (joined.select("a", "b", (F.size("sa") + F.size("sb")).alias("both"), shared.alias("shared"))
            .filter(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * SIMILARITY_PERCENT).select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate group of every document ``(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the shingle set, the smallest
    id among the documents that links lead to, and whether the document is that one. A text of
    one to four words counts as one shingle; null, empty and wordless texts have none and stand
    alone, as do rows without an id (their ``component_id`` is null and they are kept). Rows that
    repeat an id get the same group. Other columns of ``docs`` are ignored.
    """
    spark: SparkSession = docs.sparkSession
    stager = Stager(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stager.stage(texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"), "signatures", pinned=True)
    same_set = ["n_shingles", "set_sum", "set_xor"]
    linked = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    classes = stager.stage(linked.groupBy(*same_set).agg(F.min("doc_id").alias("class_id")), "classes", pinned=True)

    # buckets of two or more classes, and each class's link to the smallest id there
    banded = (signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
              .select("doc_id", "bands"))
    keyed = banded.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (keyed.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("members"))
               .filter("members > 1"))
    members = stager.stage(keyed.join(buckets, "bucket"), "members", pinned=True)
    first = members.filter("doc_id != least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    ids = members.select("doc_id").distinct()
    sets = stager.stage(texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                        .mapInArrow(_sketch, "doc_id long, shingles array<long>, sketch array<long>"), "sets", pinned=True)
    sketches = sets.select("doc_id", "sketch")
    likely = (first.join(sketches.toDF("a", "ka"), "a").join(sketches.toDF("b", "kb"), "b")
              .filter(may_be_similar("ka", "kb")).select("a", "b"))
    links = stager.stage(_confirmed(likely, sets), "links", pinned=True)
    groups = _grouped(links, ids, stager, "first-groups")

    # what the first links left apart: classes of one bucket in different groups
    placed = members.drop("least").join(groups, "doc_id")
    apart = (placed.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
             .filter("_low != _high").select("bucket"))
    cells = F.ceil(F.col("members") / MEMBERS_PER_TASK).cast("int")
    open_rows = stager.stage(placed.join(apart, "bucket").join(sketches, "doc_id").join(banded, "doc_id")
                             .withColumn("cells", cells), "open", pinned=True)
    left = open_rows.select("bucket", F.pmod(F.xxhash64("doc_id"), "cells").cast("int").alias("cell"),
                            *[F.col(c).alias(f"a_{c}") for c in ("doc_id", "component", "sketch", "bands")])
    right = open_rows.select("bucket", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"),
                             *[F.col(c).alias(f"b_{c}") for c in ("doc_id", "component", "sketch", "bands")])
    first_shared = F.array_intersect("a_bands", "b_bands")[0]
    rest = (left.join(right, (left["bucket"] == right["bucket"]) & (left["cell"] == right["cell"])
                      & (F.col("a_doc_id") < F.col("b_doc_id")) & (F.col("a_component") != F.col("b_component"))
                      & may_be_similar("a_sketch", "b_sketch") & (first_shared == left["bucket"]))
            .select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")))
    more = stager.stage(_confirmed(rest, sets), "more-links", pinned=True)
    if not more.isEmpty():
        groups = _grouped(links.unionByName(more), ids, stager, "groups")

    named = classes.join(groups.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select(
        F.xxhash64(*same_set).alias("_set"), F.coalesce("component", "class_id").alias("component_id"))
    keyed_docs = signed.select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.xxhash64(*same_set)).alias("_set"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (lookup_join(keyed_docs, named, "_set")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _grouped(links: DataFrame, ids: DataFrame, stager: Stager, name: str) -> DataFrame:
    """Smallest id connected to each id: ``(doc_id, component)``."""
    found = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")),
                                 ids.select(F.col("doc_id").alias("id")))
    return stager.stage(found.select(F.col("id").alias("doc_id"), "component"), name, pinned=True)


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
