"""Mixing document sources to target weights with a low-discrepancy schedule.

The mix is a sequence of equal slots of ``BLOCK_WORDS`` words. Slot ``i`` takes the point
``frac(i * golden ratio)``, which falls into one source's part of the cumulative target weights;
such points fill every part evenly, so each stretch of the mix has nearly the target shares. A
source's ``r``-th slot takes the ``r``-th block of its words, read in a shuffled document order
that starts over when a source is used more than once. A source's last block is cut where its
target is met.

Everything is a DataFrame expression. Positions in a source are running totals in two steps
(per chunk of the shuffled order, then within it), so a source of any size spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.operators.iterate import Stager

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 10_000
GOLDEN = 0.6180339887498949
#: Cells of the unit interval by which slots find their source.
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds the total of ``value`` over the earlier rows of a group, by ``chunk`` and then ``order``."""
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(group, chunk).agg(F.sum("_value").alias("_sum"))
              .select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0))).join(chunks, [group, chunk])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_value", "_within", "_before"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size, target``.

    ``sizes`` is ``(source, source_size)``. Sources by code point, null last, have the ``weights``
    in turn and share ``total_share`` of all words. No target exceeds ``most_repeats`` times its
    source; what a source cannot give goes to the others by weight.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_ratio = everything.orderBy("_ratio", "source_no")
    weighed = (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("_weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)])
               .withColumn("_most", F.col("source_size") * float(most_repeats))
               .withColumn("_ratio", F.col("_most") / F.col("_weight")))
    # words per unit of weight if exactly the sources before this one were exhausted
    level = ((F.sum("source_size").over(everything) * total_share
              - F.coalesce(F.sum("_most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    levelled = weighed.withColumn("_level", level).withColumn(
        "_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(everything)["_level"])
    target = F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most")))
    return levelled.select("source", "source_no", "source_size", target.alias("target"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix's slots: ``source_no, rank, position``, every rank a source needs exactly once."""
    everything = Window.partitionBy(F.lit(0))
    needed = (targets.select("source_no", F.ceil(F.round("target") / block_words).alias("slots")).filter("slots > 0")
              .withColumn("_high", F.sum("slots").over(everything.orderBy("source_no")))
              .withColumn("_all", F.sum("slots").over(everything))
              .withColumn("low", (F.col("_high") - F.col("slots")) / F.col("_all"))
              .withColumn("high", F.col("_high") / F.col("_all")))
    total = needed.agg(F.sum("slots")).first()[0] or 0
    parts = needed.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    point = (F.col("position") + 0.5) * GOLDEN
    points = (needed.sparkSession.range(total).withColumnRenamed("id", "position")
              .withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(parts, "cell").filter("point >= low AND point < high")
             .withColumn("stretch", F.floor(F.col("position") / 1_000_000)))
    ranked = running_total(drawn, "source_no", "stretch", ["position"], F.lit(1), "rank").filter("rank < slots")
    # a source that the points left short of its last slots gets them at the end
    had = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("had"))
    short = (needed.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0))).filter("had < slots")
             .select("source_no", F.explode(F.sequence(F.col("had"), F.col("slots") - 1)).alias("rank")))
    return ranked.select("source_no", "rank", "position").unionByName(
        short.select("source_no", "rank", (F.lit(total) + F.col("rank")).alias("position")))


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How much of each document ``(doc_id, text, source)`` the mix takes.

    Returns ``doc_id, size, source_size, target, taken, position``: the document's words, those
    of its source, the source's target, the words the mix takes from the document with repeats
    (at most twice its size), and the first slot that holds the document (null if none). A null
    text has no words; rows without an id or source take part like others, and each of several
    equal rows counts. Reruns give the same mix. Other columns are ignored.
    """
    stager = Stager(docs.sparkSession, "mixing")
    counted = stager.stage(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes", pinned=True)
    targets = stager.stage(source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size"))),
                           "targets", pinned=True)
    known = targets.withColumnRenamed("source", "_source")
    shuffled = (counted.join(known, F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("_chunk", F.shiftright("_order", 52)))
    placed = stager.stage(running_total(shuffled, "source_no", "_chunk", ["_order", "doc_id", "size"], F.col("size"), "start")
                          .drop("_order", "_chunk", "_source", "source"), "placed", pinned=True)

    goal = F.round("target").cast("long")
    passes = (placed.filter("size > 0 AND target > 0").withColumn("goal", goal)
              .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("goal") - 1) / F.col("source_size")))))
              .withColumn("low", F.col("start") + F.col("pass") * F.col("source_size"))
              .withColumn("high", F.least(F.col("low") + F.col("size"), "goal")).filter("low < high"))
    pieces = passes.withColumn("rank", F.explode(F.sequence(
        F.floor(F.col("low") / block_words), F.floor((F.col("high") - 1) / block_words))))
    words = F.least("high", (F.col("rank") + 1) * block_words) - F.greatest("low", F.col("rank") * block_words)
    taken = (pieces.select("source_no", "start", "rank", words.alias("words"))
             .join(slot_schedule(targets, block_words), ["source_no", "rank"])
             .groupBy("source_no", "start").agg(F.sum("words").alias("taken"), F.min("position").alias("position")))
    has_words = F.col("size") > 0
    return (placed.join(taken, ["source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(has_words, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
                    F.when(has_words, F.col("position")).alias("position")))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each row of the ``documents`` table the mix of its sources takes."""
    return mixed_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
