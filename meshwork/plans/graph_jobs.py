"""Runnable jobs over adjacency lines (``graph_lines``) and the part graph of ``lineitem``.

``graph_lines (dataset, file, line_no, line)`` holds raw ``id,n1,n2,...`` lines; a repeated
``(dataset, file, line_no)`` is a re-sent copy of one line. The ``social`` dataset is the main
graph, ``upload`` a small user upload. Each ``*(spark, tables_dir)`` function returns its result
as a DataFrame; whole-job entry points take explicit input, staging and output paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import graph as g
from meshwork.operators.iterate import Stager
from meshwork.plans.load_jobs import append_new
from meshwork.plans.stages import completed_attempt, run_stage, written_once
from meshwork.session import path_exists, work_path
from meshwork.sources import sinks
from meshwork.sources.lines import (ADJACENCY_LINE_KEY, distinct_lines, split_adjacency_lines,
                                    stored_adjacency, valid_adjacency)
from meshwork.sources.tables import read_table
from meshwork.sources.versions import latest_version, next_version_path

SOCIAL = "social"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines")


def social_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the social graph as ``(dataset, file, line_no, id, neighbors)``; bad lines skipped."""
    return valid_adjacency(_lines(spark, tables_dir), SOCIAL)


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    adj = social_adjacency(spark, tables_dir).select("id", "neighbors")
    return adj, g.adjacency_to_edges(adj), g.adjacency_vertices(adj)


def listed_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directed arc per listed neighbor of the social graph (repeats and self-references kept)."""
    adj, arcs, _ = _graph(spark, tables_dir)
    return arcs


def five_round_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after five rounds of propagation along listed arcs: the smallest id within five arcs."""
    _, arcs, vertices = _graph(spark, tables_dir)
    return g.propagate_labels(arcs, vertices, 5)


def converged_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True connected components of the social graph, every listed pair linked both ways."""
    _, arcs, vertices = _graph(spark, tables_dir)
    return g.connected_components(arcs, vertices)


def labelled_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id owning a line, with all ids its lines list (ascending) and its five-round label."""
    adj, arcs, vertices = _graph(spark, tables_dir)
    return g.label_graph(adj, g.propagate_labels(arcs, vertices, 5))


def round_limit_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose five-round label differs from their true component label."""
    _, arcs, vertices = _graph(spark, tables_dir)
    five = g.propagate_labels(arcs, vertices, 5).withColumnRenamed("component", "five_round")
    conv = g.connected_components(arcs, vertices).withColumnRenamed("component", "converged")
    return five.join(conv, "id").filter(F.col("five_round") != F.col("converged")).select("id", "five_round", "converged")


def rounds_to_settle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round of directed propagation run to its fixed point: how many labels changed."""
    _, arcs, vertices = _graph(spark, tables_dir)
    history: list = []
    g.propagate_labels(arcs, vertices, None, history=history)
    return spark.createDataFrame([(int(r), int(c)) for r, c in history], "round int, changed bigint")


def symmetric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct undirected edges ``(u < v)`` of the social graph."""
    _, arcs, _ = _graph(spark, tables_dir)
    return g.undirected_edges(arcs)


def one_way_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listed arcs (src != dst) whose reverse no line lists."""
    _, arcs, _ = _graph(spark, tables_dir)
    fwd = arcs.filter(F.col("src") != F.col("dst")).distinct()
    rev = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
    return fwd.join(rev, ["src", "dst"], "left_anti")


def first_round_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after one round: the least of a vertex's own id and the ids that list it."""
    _, arcs, vertices = _graph(spark, tables_dir)
    labels = g.init_labels(vertices)
    return g.min_label(labels, g.neighbor_messages(arcs, labels))


def second_round_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What vertices send after one round: their label, once for every neighbor they list."""
    _, arcs, _ = _graph(spark, tables_dir)
    return g.neighbor_messages(arcs, first_round_labels(spark, tables_dir))


def neighbors_without_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed as neighbors that own no valid line, with the number of distinct ids listing them."""
    adj, arcs, _ = _graph(spark, tables_dir)
    owners = adj.select("id").distinct()
    listed = arcs.select(F.col("dst").alias("id"), F.col("src")).distinct()
    # counted first, so that a much listed id is one row in the join
    return listed.groupBy("id").agg(F.count(F.lit(1)).alias("listed_by")).join(owners, "id", "left_anti")


def repeated_vertex_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset, id) pairs that own two or more distinct valid lines, with the entries they list."""
    good = valid_adjacency(_lines(spark, tables_dir), None)
    return (good.groupBy("dataset", "id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.size("neighbors")).cast("bigint").alias("listed"))
            .filter(F.col("lines") >= 2))


def adjacency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: lines, valid lines, vertices, listed arcs, self-references, isolated vertices."""
    lines = distinct_lines(_lines(spark, tables_dir), ADJACENCY_LINE_KEY)
    good, _ = split_adjacency_lines(lines)
    counts = lines.groupBy("dataset").agg(F.count(F.lit(1)).alias("lines"))
    per_line = good.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.sum(F.size("neighbors")).cast("bigint").alias("arcs"),
        F.sum(F.size(F.filter("neighbors", lambda x: x == F.col("id")))).cast("bigint").alias("self_refs"))
    owned = good.groupBy("dataset", "id").agg(F.max(F.size("neighbors")).alias("_most"))
    listed = good.select("dataset", F.explode("neighbors").alias("id")).distinct()
    vertices = (owned.select("dataset", "id").unionByName(listed).distinct()
                .groupBy("dataset").agg(F.count(F.lit(1)).alias("vertices")))
    isolated = (owned.filter(F.col("_most") == 0).join(listed, ["dataset", "id"], "left_anti")
                .groupBy("dataset").agg(F.count(F.lit(1)).alias("isolated")))
    return (counts.join(per_line, "dataset", "left").join(vertices, "dataset", "left").join(isolated, "dataset", "left")
            .select("dataset", "lines",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("valid_lines", "vertices", "arcs", "self_refs", "isolated")]))


# ---------------------------------------------------------------- loading lines


def adjacency_line_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of every graph line table row."""
    return split_adjacency_lines(_lines(spark, tables_dir))


def merge_adjacency(existing: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """Upsert valid lines into an adjacency table ``(dataset, id, neighbors)``.

    A row per (dataset, id) with the ascending, duplicate-free union of every neighbor listed
    on any of its lines, old or new; merging the same lines again changes nothing.
    """
    good, _ = split_adjacency_lines(new_lines)
    pairs = good.select("dataset", "id", F.explode_outer("neighbors").alias("n"))
    if existing is not None:
        pairs = pairs.unionByName(existing.select("dataset", "id", F.explode_outer("neighbors").alias("n")))
    pairs = pairs.distinct()
    return (pairs.groupBy("dataset", "id")
            .agg(F.array_sort(F.collect_list("n")).alias("neighbors")))


def merge_adjacency_into(spark: SparkSession, new_lines: DataFrame, table_path: str,
                         quarantine_path: str) -> DataFrame:
    """Merge lines into the adjacency table stored under ``table_path`` (versioned folders).

    Each load writes a new version next to the previous ones and appends its invalid lines to
    the quarantine; the current table is the highest version.
    """
    current = latest_version(spark, table_path)
    existing = spark.read.parquet(current) if current else None
    merged = merge_adjacency(existing, new_lines)
    target = next_version_path(spark, table_path)
    merged.write.mode("errorifexists").parquet(target)
    _, bad = split_adjacency_lines(new_lines)
    append_new(spark, bad, quarantine_path, ADJACENCY_LINE_KEY)
    return spark.read.parquet(target)


def merged_adjacency(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Adjacency table built by merging every graph line table row (all datasets)."""
    base = table_path or work_path(spark, "adjacency-table")
    return merge_adjacency_into(spark, _lines(spark, tables_dir), f"{base}/table", f"{base}/quarantine")


# ---------------------------------------------------------------- whole graph jobs


def component_report(spark: SparkSession, lines: DataFrame, out_path: str, rounds: int | None = None,
                     staging: str | None = None, max_rounds: int = 100) -> DataFrame:
    """File-to-file component sizes: validate, label, count, write sorted size lines.

    ``rounds=5`` propagates smallest ids along listed arcs for five rounds; ``None`` computes
    true components (every listed pair linked both ways) and fails if ``max_rounds`` is hit.
    Any invalid line fails the job before anything is written; an existing output folder is
    never overwritten. Returns the sizes read back from the written lines.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder exists: {out_path}")
    adj = stored_adjacency(lines)
    arcs, vertices = g.adjacency_to_edges(adj), g.adjacency_vertices(adj)
    if rounds is None:
        labels = g.connected_components(arcs, vertices, max_rounds, stage_dir=staging)
    else:
        labels = g.propagate_labels(arcs, vertices, rounds, stage_dir=staging)
    sinks.write_component_sizes(g.component_sizes(labels), out_path)
    return sinks.read_back_sizes(spark, out_path).select("component", "size")


def component_report_files(spark: SparkSession, path: str, out_path: str, rounds: int | None = None,
                           staging: str | None = None, max_rounds: int = 100) -> DataFrame:
    """File-to-file component sizes from a folder of ``id,n1,n2,...`` text files."""
    from meshwork.sources.lines import text_lines
    return component_report(spark, text_lines(spark, path), out_path, rounds, staging, max_rounds)


def _social_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir).filter(F.col("dataset") == SOCIAL)
    return distinct_lines(lines, ADJACENCY_LINE_KEY)


def five_round_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Component sizes after five propagation rounds, written as sorted size lines."""
    base = work_path(spark, "report-five-rounds")
    return component_report(spark, _social_lines(spark, tables_dir), out_path or f"{base}/out", 5,
                            staging=f"{base}/staging")


def converged_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Sizes of the true connected components, written as sorted size lines."""
    base = work_path(spark, "report-converged")
    return component_report(spark, _social_lines(spark, tables_dir), out_path or f"{base}/out", None,
                            staging=f"{base}/staging")


def resumable_five_round_report(spark: SparkSession, lines: DataFrame, staging: str, out_path: str,
                                rounds: int = 5) -> DataFrame:
    """Five-round component report that snapshots each round's labels with a completion marker.

    Started again with the same ``staging`` folder after a stop, it continues from the highest
    completed snapshot (incomplete ones are ignored) and writes the same sizes as an
    uninterrupted run, in a folder of its own under ``out_path``.
    """
    adj = stored_adjacency(lines)
    arcs, vertices = g.adjacency_to_edges(adj), g.adjacency_vertices(adj)
    start, labels = 0, None
    for r in range(rounds, -1, -1):
        done = completed_attempt(spark, staging, f"labels-r{r:03d}")
        if done:
            start, labels = r, spark.read.parquet(done)
            break
    if labels is None:
        labels = spark.read.parquet(run_stage(spark, g.initial_round_labels(vertices), staging, "labels-r000"))
    stager = Stager(spark, "arcs")
    arcs_t, of_hubs = g.propagation_arcs(arcs, stager)
    for r in range(start + 1, rounds + 1):
        nxt = g.propagation_round(arcs_t, of_hubs, labels)
        labels = spark.read.parquet(run_stage(spark, nxt, staging, f"labels-r{r:03d}"))
    sizes = g.component_sizes(labels.select("id", "component"))
    written = written_once(spark, lambda folder: sinks.write_component_sizes(sizes, folder), out_path, staging)
    return sinks.read_back_sizes(spark, written).select("component", "size")


def resumable_report(spark: SparkSession, tables_dir: str, staging: str | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Five-round report through the resumable job, on the social lines."""
    base = work_path(spark, "report-resumable")
    return resumable_five_round_report(spark, _social_lines(spark, tables_dir),
                                       staging or f"{base}/staging", out_path or f"{base}/out")


# ---------------------------------------------------------------- part graph of order lines


def part_memberships(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(memberships (group=order, member=part) of large order lines, vertices (id)).

    Two parts are linked when one order holds at least 41 of each; orders with a single such
    part link nothing and are left out. Vertices are every part plus every linked part key.
    """
    li = read_table(spark, tables_dir, "lineitem")
    big = (li.filter((F.col("l_quantity") >= 41) & F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull())
           .select(F.col("l_orderkey").alias("group"), F.col("l_partkey").cast("bigint").alias("member"))
           .distinct())
    linking = big.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("group")
    mem = big.join(linking, "group", "left_semi")
    parts = read_table(spark, tables_dir, "part").select(F.col("p_partkey").cast("bigint").alias("id"))
    vertices = parts.unionByName(mem.select(F.col("member").alias("id"))).distinct()
    return mem, vertices


def part_graph_five_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rounds of min-label propagation on the part graph."""
    mem, vertices = part_memberships(spark, tables_dir)
    return g.propagate_over_groups(mem, vertices, 5)


def part_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True connected components of the part graph."""
    mem, vertices = part_memberships(spark, tables_dir)
    return g.connected_components(g.star_edges(mem), vertices)
