"""Runnable jobs over the follow event log (``arcs``).

``arcs (event_id, src, dst, event_time, ingest_time)`` holds one row per delivered follow event;
a repeated ``event_id`` is a re-delivered copy. ``dst`` may be null (an unusable event).
The follow graph links ``src`` and ``dst`` of every row with a ``dst``; a few celebrity accounts
are the ``dst`` of a large share of all rows, which the grid join and partial aggregation
absorb. Each ``*(spark, tables_dir)`` function returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.operators import graph as g
from meshwork.operators import skew
from meshwork.operators.forest import joining_links
from meshwork.operators.influence import pagerank
from meshwork.operators.iterate import Stager
from meshwork.session import checkpoint_root, work_path
from meshwork.sources import sinks
from meshwork.sources.tables import read_table


def _arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arcs")


def follow_rows(arcs: DataFrame) -> DataFrame:
    """``(src, dst)`` of every event with a followed account (self-follows and repeats kept)."""
    return arcs.filter(F.col("dst").isNotNull()).select("src", "dst")


def follow_pairs(arcs: DataFrame) -> DataFrame:
    """Distinct follows ``(src, dst)`` between different users."""
    return follow_rows(arcs).filter(F.col("src") != F.col("dst")).distinct()


def follow_users(arcs: DataFrame) -> DataFrame:
    """Every id appearing as ``src`` or ``dst`` of an event with a followed account: ``(id)``."""
    return g.arc_vertices(follow_rows(arcs))


# ---------------------------------------------------------------- event log


def deduplicate_events(arcs: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies carry identical values, so any one of them is kept."""
    return arcs.dropDuplicates(["event_id"]).select("event_id", "src", "dst", "event_time", "ingest_time")


def write_deduplicated_events(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the deduplicated event log as a Parquet table; return it read back."""
    out_path = out_path or work_path(spark, "arcs-deduplicated")
    deduplicate_events(_arcs(spark, tables_dir)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- components


def user_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user labelled with the smallest user id of its connected component."""
    arcs = _arcs(spark, tables_dir)
    labels = g.connected_components(follow_rows(arcs), follow_users(arcs))
    return labels.select(F.col("id").alias("user_id"), "component")


def component_sizes(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Users per component, written as sorted ``component<TAB>,size`` lines; returns them read back."""
    out_path = out_path or work_path(spark, "follow-component-sizes")
    labels = user_components(spark, tables_dir).withColumnRenamed("user_id", "id")
    sinks.write_component_sizes(g.component_sizes(labels), out_path)
    return sinks.read_back_sizes(spark, out_path).select("component", "size")


def _sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.component_sizes(user_components(spark, tables_dir).withColumnRenamed("user_id", "id"))


def size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many components have each size."""
    return _sizes(spark, tables_dir).groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def top_components(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest components (ties by smallest label) with rank, label and size."""
    top = _sizes(spark, tables_dir).orderBy(F.col("size").desc(), F.col("component")).limit(k)
    w = Window.orderBy(F.col("size").desc(), F.col("component"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "component", "size")


def largest_component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the largest component (ties by smallest label)."""
    labels = user_components(spark, tables_dir)
    sizes = g.component_sizes(labels.withColumnRenamed("user_id", "id"))
    biggest = sizes.orderBy(F.col("size").desc(), F.col("component")).limit(1).select("component")
    return labels.join(F.broadcast(biggest), "component").select("user_id", "component")


def five_hop_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest user id within five undirected hops of each user."""
    arcs = follow_rows(_arcs(spark, tables_dir))
    both = arcs.unionByName(arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = g.propagate_labels(both, follow_users(_arcs(spark, tables_dir)), 5)
    return labels.select(F.col("id").alias("user_id"), "component")


CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def components_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Components of the graph of follows that happened before ``cutoff``, however late they arrived."""
    arcs = _arcs(spark, tables_dir).filter(F.col("event_time").isNotNull()
                                           & (F.col("event_time") < F.lit(cutoff)))
    labels = g.connected_components(follow_rows(arcs), follow_users(arcs))
    return labels.select(F.col("id").alias("user_id"), "component")


# ---------------------------------------------------------------- degrees and pairs


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followers and followed accounts per user (0 when none)."""
    arcs = _arcs(spark, tables_dir)
    pairs = follow_pairs(arcs)
    followers = pairs.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    following = pairs.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("following"))
    users = follow_users(arcs).withColumnRenamed("id", "user_id")
    return (users.join(followers, "user_id", "left").join(following, "user_id", "left")
            .select("user_id", F.coalesce("followers", F.lit(0)).alias("followers"),
                    F.coalesce("following", F.lit(0)).alias("following")))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of users who follow each other, smaller id first."""
    pairs = follow_pairs(_arcs(spark, tables_dir))
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (pairs.filter(F.col("src") < F.col("dst")).join(back, ["src", "dst"], "left_semi")
            .select(F.col("src").alias("user_a"), F.col("dst").alias("user_b")))


def follow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow graph as a 0/1 coordinate matrix ``(i = src, j = dst, v = 1.0)``, self-follows included."""
    rows = follow_rows(_arcs(spark, tables_dir)).distinct()
    return rows.select(F.col("src").alias("i"), F.col("dst").alias("j"), F.lit(1.0).alias("v"))


def most_followed(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with most distinct followers (ties by smaller id), ranked."""
    pairs = follow_pairs(_arcs(spark, tables_dir))
    counts = pairs.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    top = counts.orderBy(F.col("followers").desc(), F.col("user_id")).limit(k)
    w = Window.orderBy(F.col("followers").desc(), F.col("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "followers")


def approx_users(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct users (``rsd`` relative standard deviation)."""
    arcs = _arcs(spark, tables_dir)
    ids = arcs.select(F.col("src").alias("id")).unionByName(
        arcs.filter(F.col("dst").isNotNull()).select(F.col("dst").alias("id")))
    return ids.agg(F.approx_count_distinct("id", rsd=rsd).cast("double").alias("users"))


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_follower_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of distinct follower counts over all users (rank error 1/accuracy)."""
    per_user = degrees(spark, tables_dir)
    qs = per_user.agg(F.percentile_approx("followers", QUANTILES, accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("k", "followers")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("k") + 1).alias("q"),
        F.col("followers").cast("bigint").alias("followers"))


# ---------------------------------------------------------------- influence


def follow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence score of each user: PageRank of the follow graph with damping 0.85."""
    pairs = follow_pairs(_arcs(spark, tables_dir))
    users = g.arc_vertices(pairs)
    return pagerank(pairs, users).select(F.col("id").alias("user_id"), "rank")


# ---------------------------------------------------------------- growth over time


def utc_day(ts) -> "F.Column":
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_growth(arcs: DataFrame, window_days: int = 15) -> DataFrame:
    """Users, components and largest component size of the follow graph as of the end of each day.

    Days run from the first to the last UTC day with a usable event (non-null ``dst`` and
    ``event_time``), whatever the arrival time. The log is reduced once to the pairs that joined two
    components on the day they first appeared, at most one per user; they connect the same users
    on every day as all pairs do.

    Days are folded in windows of ``window_days``. At a window's start every user has the label
    of its component so far and every label its size. Inside the window, each day ``k`` gets its
    own layer of nodes ``(label, k)``: a pair that joined on day ``t`` links its endpoints' labels
    in every layer ``k >= t``. One components run over all layers then gives, per day, how many
    old components and new users merged (``nodes - components`` of the layer) and the size of
    every merged component (sum of the old sizes), which with the figures at the window's start
    give the day's users, components and largest size. The last layer relabels users for the
    next window. Work is about ``window_days / 2`` times the window's pairs plus one pass over
    the labels per window.
    """
    spark = arcs.sparkSession
    checkpoint_root(spark)
    stager = Stager(spark, "daily-growth", keep=4)
    usable = (arcs.filter(F.col("dst").isNotNull() & F.col("event_time").isNotNull())
              .select("src", "dst", utc_day(F.col("event_time")).alias("day")))
    pairs = usable.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), "day")
    firsts = stager.stage(joining_links(pairs.select(F.col("u").alias("a"), F.col("v").alias("b"), F.struct("day", "u", "v").alias("position")))
                          .select("position.*"), "joining-pairs", pinned=True)
    first_seen = (usable.select(F.col("src").alias("user_id"), "day")
                  .unionByName(usable.select(F.col("dst").alias("user_id"), "day"))
                  .groupBy("user_id").agg(F.min("day").alias("day")))
    first_seen = stager.stage(first_seen, "first-seen", pinned=True)
    newcomers = {r["day"]: r["n"] for r in first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "day date, users bigint, components bigint, largest bigint"
    span = usable.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = span["lo"], span["hi"]
    labels = spark.createDataFrame([], "user_id bigint, component bigint")
    sizes = spark.createDataFrame([], "component bigint, size bigint")
    users = comps = largest = 0
    out = []
    start = lo
    while start <= hi:
        end = min(hi, start + dt.timedelta(days=window_days - 1))
        win = firsts.filter((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
        lab = labels.select(F.col("user_id").alias("_id"), F.col("component").alias("_c"))
        by_u = skew.lookup_join(win, lab.withColumnRenamed("_id", "u"), "u").withColumn("a", F.coalesce("_c", "u")).drop("_c")
        mapped = (skew.lookup_join(by_u, lab.withColumnRenamed("_id", "v"), "v").withColumn("b", F.coalesce("_c", "v"))
                  .filter(F.col("a") != F.col("b"))
                  .select("a", "b", "day"))
        layered = mapped.withColumn("k", F.explode(F.sequence(F.col("day"), F.lit(end))))
        nodes = stager.stage(
            layered.select(F.col("a").alias("label"), "k").unionByName(layered.select(F.col("b").alias("label"), "k"))
            .distinct().withColumn("nid", F.monotonically_increasing_id()), f"nodes-{start}")
        na = nodes.select(F.struct(F.col("label").alias("x"), "k").alias("_ak"), F.col("nid").alias("src"))
        nb = nodes.select(F.struct(F.col("label").alias("x"), "k").alias("_bk"), F.col("nid").alias("dst"))
        keyed = layered.select(F.struct(F.col("a").alias("x"), "k").alias("_ak"),
                               F.struct(F.col("b").alias("x"), "k").alias("_bk"))
        links = skew.lookup_join(skew.lookup_join(keyed, na, "_ak", how="inner"), nb, "_bk", how="inner").select("src", "dst")
        comp = g.connected_components(links, nodes.select(F.col("nid").alias("id")))
        sized = (nodes.join(comp.withColumnRenamed("id", "nid"), "nid")
                 .join(sizes.withColumnRenamed("component", "label"), "label", "left")
                 .select("label", "k", "component", F.coalesce("size", F.lit(1)).alias("size")))
        per_layer = (sized.groupBy("k", "component").agg(F.sum("size").alias("merged"), F.count(F.lit(1)).alias("n"))
                     .groupBy("k").agg(F.sum("n").alias("nodes"), F.count(F.lit(1)).alias("ccs"), F.max("merged").alias("big")))
        layers = {r["k"]: r for r in per_layer.collect()}
        day = start
        joined = 0
        while day <= end:
            joined += newcomers.get(day, 0)
            layer = layers.get(day)
            merges = (layer["nodes"] - layer["ccs"]) if layer else 0
            big = max(largest, layer["big"] if layer else 0, 1 if users + joined else 0)
            out.append((day, users + joined, comps + joined - merges, big))
            day += dt.timedelta(days=1)
        users, comps, largest = out[-1][1], out[-1][2], out[-1][3]
        # relabel for the next window: every label in the last layer takes its component's least label
        last = sized.filter(F.col("k") == F.lit(end))
        remap = (skew.lookup_join(last, last.groupBy("component").agg(F.min("label").alias("_new")), "component",
                                  how="inner")
                 .select(F.col("label").alias("_old"), "_new"))
        arrivals = first_seen.filter((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))).select("user_id")
        every = labels.unionByName(arrivals.select("user_id", F.col("user_id").alias("component")))
        labels = stager.stage(skew.lookup_join(every, remap.withColumnRenamed("_old", "component"), "component")
                              .select("user_id", F.coalesce("_new", "component").alias("component")),
                              f"labels-{end}")
        sizes = stager.stage(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), f"sizes-{end}")
        start = end + dt.timedelta(days=1)
    return spark.createDataFrame(out, schema)


def daily_component_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: users, components and largest component of the follow graph so far."""
    return daily_growth(_arcs(spark, tables_dir))
