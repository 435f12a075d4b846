"""Distances in an undirected graph, and circles of vertices that reach each other along arcs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators import graph as g
from meshwork.operators.iterate import Stager
from meshwork.session import checkpoint_root, work_path

#: Folders that the arcs are dealt to by their first vertex.
ARC_FOLDERS = 64


def hops_from(arcs: DataFrame, start: DataFrame, folders: int = ARC_FOLDERS) -> DataFrame:
    """Least number of links between ``start (id)`` and each vertex connected to it: ``(id, hops)``.

    ``arcs (src, dst)`` link their ends both ways. The search moves only its frontier. Arcs are stored
    once, in folders by their first vertex, and a round reads the folders of its frontier's vertices. A
    neighbour of a vertex at distance h is at distance h - 1, h or h + 1, so new vertices only have to
    be told from the last two rounds', not from all that were ever reached.
    """
    spark = arcs.sparkSession
    checkpoint_root(spark)
    both = arcs.select("src", "dst").unionByName(arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    folder = F.pmod(F.xxhash64("src"), F.lit(folders)).cast("int")
    stored, reached = work_path(spark, "arcs-by-source"), work_path(spark, "hops")
    (both.filter("src != dst").distinct().withColumn("folder", folder).repartition("folder", F.pmod(F.xxhash64("dst"), F.lit(4)))
     .sortWithinPartitions("folder", "src").write.partitionBy("folder").parquet(stored))
    by_source = spark.read.schema("src long, dst long, folder int").parquet(stored)

    before = spark.createDataFrame([], "id long")
    frontier, hops = start.select(F.col("id").cast("long").alias("id")).distinct(), 0
    while True:
        frontier.write.parquet(f"{reached}/hops={hops}")
        frontier = spark.read.schema("id long").parquet(f"{reached}/hops={hops}")
        here = [row[0] for row in frontier.select(F.pmod(F.xxhash64("id"), F.lit(folders)).cast("int")).distinct().collect()]
        if not here:
            return spark.read.schema("id long, hops int").parquet(reached)
        found = (by_source.filter(F.col("folder").isin(here)).join(frontier.withColumnRenamed("id", "src"), "src", "left_semi")
                 .select(F.col("dst").alias("id")).distinct())
        before, frontier = frontier, found.join(frontier, "id", "left_anti").join(before, "id", "left_anti")
        hops += 1


def _within_circles(arcs: DataFrame) -> DataFrame:
    """Arcs whose source has an arc to it and whose target has one from it; no circle needs others."""
    return (arcs.join(arcs.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(arcs.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))


def _merged(arcs: DataFrame, names: DataFrame) -> DataFrame:
    """Arcs between merged vertices, once each; ``names (id, component)`` may leave vertices out."""
    found = arcs
    for end in ("src", "dst"):
        found = (found.join(names.select(F.col("id").alias(end), F.col("component").alias("to")), end, "left")
                 .withColumn(end, F.coalesce("to", end)).drop("to"))
    return found.filter("src != dst").select("src", "dst").distinct()


def strong_components(arcs: DataFrame, vertices: DataFrame, steps: list | None = None) -> DataFrame:
    """Smallest id of the circle of vertices that reach each other along arcs: ``(id, component)``.

    ``arcs`` is ``(src, dst)``; ``vertices (id)`` includes every end. Two vertices with arcs both ways
    are in one circle, so all that such pairs connect is merged into one vertex at once, however long
    the chain. Merging and leaving out arcs that lead into or out of a dead end go on until neither
    changes anything. Then each vertex gets the smallest id that reaches it; those that reach this id
    in turn, without leaving the vertices that have it, are its circle. Circles are merged, arcs between
    vertices with different ids are dropped, and the work starts again with what is left. Each such
    search settles at least one circle in every group of connected circles. ``steps``, if given,
    receives the kind of each step and the arcs before it.
    """
    spark = arcs.sparkSession
    checkpoint_root(spark)
    stager = Stager(spark, "strong-components", keep=4)
    names = vertices.select("id", F.col("id").alias("component"))
    merges: list[DataFrame] = []
    left, seen = stager.stage_observed(arcs.filter("src != dst").select("src", "dst").distinct(), "arcs-0", n=F.count(F.lit(1)))
    number = 0

    def keep(kept: DataFrame, step: str) -> None:
        nonlocal left, seen, number
        if steps is not None:
            steps.append((step, seen["n"]))
        number += 1
        left, seen = stager.stage_observed(kept, f"arcs-{number}", n=F.count(F.lit(1)))

    def merge(circles: DataFrame, step: str, kept: DataFrame | None = None) -> None:
        merges.append(stager.stage(circles.filter("id != component"), f"merged-{number}", pinned=True))
        keep(_merged(left if kept is None else kept, merges[-1]), step)

    while seen["n"]:
        back = left.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        mutual = stager.stage(left.filter("src < dst").join(back, ["src", "dst"], "left_semi"), f"mutual-{number}")
        if not mutual.isEmpty():
            merge(g.connected_components(mutual, g.arc_vertices(mutual)), "merge")
            continue
        before = seen["n"]
        keep(_within_circles(left), "trim")
        if seen["n"] < before:
            continue
        forward = stager.stage(g.propagate_labels(left, g.arc_vertices(left), None), f"forward-{number}")
        inside = left
        for end, label in (("src", "x"), ("dst", "y")):
            inside = inside.join(forward.toDF(end, label), end)
        inside = stager.stage(inside.filter("x = y").select("src", "dst"), f"inside-{number}")
        reverse = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        backward = g.propagate_labels(reverse, g.arc_vertices(inside), None)
        circles = backward.join(forward, ["id", "component"])
        merge(circles, "search", inside)
    for merged in merges:
        names = (names.join(merged.select(F.col("id").alias("component"), F.col("component").alias("to")), "component", "left")
                 .select("id", F.coalesce("to", "component").alias("component")))
    return names
