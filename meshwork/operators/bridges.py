"""Links whose loss would split a connected component, with the size of the part cut off.

A search from one vertex of each component gives a tree. A tree link holds its component together
exactly if no other link leads out of the subtree below it. Every link outside the tree gets a stamp
of 128 pseudo-random bits, and a subtree's stamps are combined by exclusive or: a link with both ends
in the subtree cancels itself out, one that leads out of it stays. So a zero marks a critical link; by
chance it arises once in 2^128 cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.operators import graph as g
from meshwork.operators.iterate import Stager
from meshwork.operators.paths import hops_from
from meshwork.session import work_path

_STAMPS = ("stamp_1", "stamp_2")


def _combined() -> list[Column]:
    return [*[F.bit_xor(s).alias(s) for s in _STAMPS], F.sum("size").alias("size")]


def critical_links(links: DataFrame) -> DataFrame:
    """Links on no cycle: ``(a, b, cut_off)`` with ``a < b`` and the vertices on the smaller side.

    ``links`` is ``(a, b)``; direction, repeats and links of a vertex with itself do not matter.
    Subtrees are summed one distance from the start at a time, farthest first. A round reads the
    vertices at one distance only, so all rounds together read each vertex once, but there are as many
    rounds as the longest distance.
    """
    spark = links.sparkSession
    stager = Stager(spark, "critical-links")
    edges = stager.stage(links.filter("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(),
                         "links", pinned=True)
    components = stager.stage(g.connected_components(edges, g.arc_vertices(edges)), "components", pinned=True)
    hops = hops_from(edges, components.select(F.col("component").alias("id")).distinct())

    placed = edges.join(hops.toDF("src", "x"), "src").join(hops.toDF("dst", "y"), "dst")
    lower, upper = F.when(F.col("x") > F.col("y"), F.col("src")).otherwise(F.col("dst")), F.least("x", "y")
    placed = stager.stage(placed.select("src", "dst", F.when(F.col("x") != F.col("y"), lower).alias("id"), upper.alias("upper")),
                          "placed", pinned=True)
    above = F.when(F.col("id") == F.col("src"), F.col("dst")).otherwise(F.col("src"))
    tree = stager.stage(placed.filter("id IS NOT NULL").groupBy("id").agg(F.min(above).alias("parent")), "tree", pinned=True)
    others = edges.join(tree.select(F.least("id", "parent").alias("src"), F.greatest("id", "parent").alias("dst")), ["src", "dst"], "left_anti")
    stamped = others.select(F.explode(F.array("src", "dst")).alias("id"), F.xxhash64("src", "dst").alias("stamp_1"),
                            F.xxhash64(F.lit("second"), "dst", "src").alias("stamp_2"), F.lit(0).cast("long").alias("size"))
    own = (hops.select("id", *[F.lit(0).cast("long").alias(s) for s in _STAMPS], F.lit(1).cast("long").alias("size"))
           .unionByName(stamped).groupBy("id").agg(*_combined()))
    by_distance, summed = work_path(spark, "vertices-by-distance"), work_path(spark, "subtrees")
    own.join(hops, "id").join(tree, "id", "left").repartition("hops", F.pmod("id", F.lit(64))).write.partitionBy("hops").parquet(by_distance)

    schema = "id long, stamp_1 long, stamp_2 long, size long, parent long"
    below = spark.createDataFrame([], schema)
    for distance in range(hops.agg(F.coalesce(F.max("hops"), F.lit(0))).first()[0], 0, -1):
        here = spark.read.schema(schema).parquet(f"{by_distance}/hops={distance}")
        carried = below.select(F.col("parent").alias("id"), *_STAMPS, "size", F.lit(None).cast("long").alias("parent"))
        (here.unionByName(carried).groupBy("id").agg(*_combined(), F.max("parent").alias("parent"))
         .write.parquet(f"{summed}/hops={distance}"))
        below = spark.read.schema(schema).parquet(f"{summed}/hops={distance}")
    subtrees = below if below.isEmpty() else spark.read.schema(schema).parquet(summed)
    totals = components.groupBy("component").agg(F.count(F.lit(1)).alias("total"))
    return (subtrees.filter("stamp_1 = 0 AND stamp_2 = 0").join(components, "id").join(totals, "component")
            .select(F.least("id", "parent").alias("a"), F.greatest("id", "parent").alias("b"),
                    F.least("size", F.col("total") - F.col("size")).alias("cut_off")))
