"""Graph operators on adjacency, arc and label tables.

Schemas
-------
* adjacency ``(id bigint, neighbors array<bigint>)`` — one row per line; an id may own several.
* arcs ``(src bigint, dst bigint)`` — one directed arc per listed neighbor.
* labels ``(id bigint, component bigint)`` — unique on ``id``.
* sizes ``(component bigint, size bigint)``.

Two label operators:

* ``propagate_labels`` — synchronous min-label propagation along arcs for a fixed number of
  rounds: after round r a vertex holds the smallest id with a directed path of at most r arcs
  to it. It does not give true components when a vertex is farther than r hops.
* ``connected_components`` — true components of the undirected graph, by alternating
  large-star / small-star contraction (Kiveris et al., "Connected Components in MapReduce and
  Beyond", SoCC 2014), which needs O(log^2 n) rounds instead of one per hop of the diameter.

Both loops write each round under ``spark.checkpoint.dir`` and only move per-vertex rows and arcs; a hub's arcs are spread over
several tasks by ``skew.grid_join``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators import skew
from meshwork.operators.iterate import Stager
from meshwork.session import checkpoint_root


class NotConvergedError(RuntimeError):
    """An iterative operator reached its round limit before its fixed point."""


# ---------------------------------------------------------------- projections and joins


def adjacency_to_edges(adj: DataFrame) -> DataFrame:
    """One arc ``(src, dst)`` per listed neighbor; repeats and self-references stay."""
    return adj.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def adjacency_vertices(adj: DataFrame) -> DataFrame:
    """Every id that owns a line or is listed on one, once: ``(id)``."""
    own = adj.select("id")
    listed = adj.select(F.explode("neighbors").alias("id"))
    return own.unionByName(listed).distinct()


def arc_vertices(arcs: DataFrame) -> DataFrame:
    """Every endpoint of an arc table, once: ``(id)``."""
    return arcs.select(F.col("src").alias("id")).unionByName(arcs.select(F.col("dst").alias("id"))).distinct()


def init_labels(vertices: DataFrame) -> DataFrame:
    """Each vertex in its own group: ``(id, component = id)``.

    Takes vertices ``(id)`` or an adjacency table ``(id, neighbors)``, whose vertices are the ids
    that own a line and the ids listed on one.
    """
    if "neighbors" in vertices.columns:
        vertices = adjacency_vertices(vertices)
    return vertices.select("id", F.col("id").alias("component"))


def neighbor_messages(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each vertex's label sent along its arcs: ``(id = dst, component)``."""
    return (skew.lookup_join(arcs.select("src", "dst"), labels.select(F.col("id").alias("src"), "component"),
                             "src", how="inner")
            .select(F.col("dst").alias("id"), "component"))


def min_label(labels: DataFrame, messages: DataFrame) -> DataFrame:
    """Least of a vertex's own label and every label it received."""
    return (labels.select("id", "component").unionByName(messages.select("id", "component"))
            .groupBy("id").agg(F.min("component").alias("component")))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Vertices per label."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def merged_neighbors(adj: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per id with every id its lines list, ascending: ``(id, neighbors)``.

    Repeats are kept as often as listed unless ``distinct``. With ``distinct`` the pairs are
    deduplicated by a distributed ``distinct`` before the lists are assembled.
    """
    if distinct:
        pairs = adj.select("id", F.explode_outer("neighbors").alias("n")).distinct()
        return pairs.groupBy("id").agg(F.array_sort(F.collect_list("n")).alias("neighbors"))
    return adj.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))


def label_graph(adj: DataFrame, labels: DataFrame) -> DataFrame:
    """Each id that owns a line with all the ids its lines list (ascending) and its label."""
    return merged_neighbors(adj).join(labels, "id").select("id", "neighbors", "component")


# ---------------------------------------------------------------- bounded propagation


def _one_sided_hot(counts: DataFrame, key: str, count_col: str, rows_per_task: int) -> DataFrame:
    return skew.hot_keys_one_sided(counts, key, count_col, rows_per_task)


def propagation_arcs(arcs: DataFrame, stager: Stager, rows_per_task: int = skew.ROWS_PER_TASK) -> tuple[DataFrame, DataFrame | None]:
    """Loop-invariant part of propagation: distinct non-loop arcs, and apart from them those of hub sources.

    Repeated arcs and self-loops cannot lower a minimum, so they are dropped once here. The arcs are
    stored by source, so that a round doesn't shuffle them. The second table is None without hubs.
    """
    clean = arcs.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    arcs_t, path = stager.stage_by(clean, "src", "arcs"), stager.last_path
    out_deg = arcs_t.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    hubs = skew.nonempty_or_none(stager.stage(_one_sided_hot(out_deg, "src", "n", rows_per_task).select("src"), "hubs", pinned=True))
    if hubs is None:
        return arcs_t, None
    of_hubs = stager.stage(arcs_t.join(F.broadcast(hubs), "src", "left_semi"), "hub-arcs", pinned=True)
    others = stager.stage_by(arcs_t.join(F.broadcast(hubs), "src", "left_anti"), "src", "other-arcs")
    stager.release(path)
    return others, of_hubs


def _least_heard(arcs_t: DataFrame, of_hubs: DataFrame | None, senders: DataFrame) -> DataFrame:
    """The least label that the senders ``(id, component)`` send to each vertex: ``(dst, _m)``."""
    senders = senders.select(F.col("id").alias("src"), "component")
    heard = arcs_t.join(senders, "src").select("dst", "component")
    if of_hubs is not None:  # fewer hubs than shuffle partitions, see ``skew``
        hubs = senders.join(F.broadcast(of_hubs.select("src").distinct()), "src", "left_semi")
        heard = heard.unionByName(of_hubs.join(F.broadcast(hubs), "src").select("dst", "component"))
    return heard.groupBy("dst").agg(F.min("component").alias("_m"))


def propagation_round(arcs_t: DataFrame, of_hubs: DataFrame | None, labels: DataFrame) -> DataFrame:
    """One synchronous round over ``(id, component, active)`` labels.

    Only active vertices (changed in the previous round) send; the result flags the vertices
    whose label fell in this round as the next senders.
    """
    msgs = _least_heard(arcs_t, of_hubs, labels.filter("active"))
    return (labels.join(msgs, labels["id"] == msgs["dst"], "left")
            .select("id",
                    F.least("component", F.coalesce("_m", "component")).alias("component"),
                    F.coalesce(F.col("_m") < F.col("component"), F.lit(False)).alias("active")))


def initial_round_labels(vertices: DataFrame) -> DataFrame:
    """Round-0 labels: every vertex holds its own id and sends in round 1."""
    return init_labels(vertices).withColumn("active", F.lit(True))


def propagate_labels(arcs: DataFrame, vertices: DataFrame, rounds: int | None = 5, *,
                     rows_per_task: int = skew.ROWS_PER_TASK, history: list | None = None,
                     stage_dir: str | None = None, rewrites: list | None = None) -> DataFrame:
    """Synchronous min-label propagation along directed arcs.

    Every vertex starts with its own id; in each round it takes the least of its label and the
    labels of vertices with an arc to it. ``rounds=0`` leaves every vertex its own id and
    ``rounds=None`` runs to the fixed point. Only vertices whose label changed in the previous
    round send, which gives the same labels as every vertex sending every round, and the loop
    stops early once nothing changes. ``history``, if given, receives ``(round, changed)`` for
    each round run, including the final round with no change when the fixed point is reached.
    Round tables go under ``stage_dir`` (default: the shared working folder).

    A round writes the labels that changed. All labels are written anew only once the changes since the
    last time make up a quarter of them, so that many rounds with few changes move little; ``rewrites``,
    if given, receives the rounds after which that happened.
    """
    if rounds == 0:
        return init_labels(vertices)
    spark = arcs.sparkSession
    checkpoint_root(spark)
    stager = Stager(spark, "propagate", keep=3, base=stage_dir)
    arcs_t, of_hubs = propagation_arcs(arcs, stager, rows_per_task)
    labels, m = stager.stage_observed(init_labels(vertices), "labels-0", pinned=True, n=F.count(F.lit(1)))
    total, labels_path = int(m["n"] or 0), stager.last_path
    senders, fallen, waiting = labels, [], 0

    def latest() -> DataFrame:
        """Labels with the changes since they were written; a label only ever falls."""
        if not fallen:
            return labels
        lower = spark.read.parquet(*fallen).groupBy("id").agg(F.min("component").alias("_lower"))
        return labels.join(lower, "id", "left").select("id", F.coalesce("_lower", "component").alias("component"))

    r = 0
    while rounds is None or r < rounds:
        r += 1
        # stored first, so that Spark knows their size when it joins them with all labels
        msgs = stager.stage(_least_heard(arcs_t, of_hubs, senders), f"heard-{r}").withColumnRenamed("dst", "id")
        lower = msgs.join(labels, "id").filter("_m < component").select("id", F.col("_m").alias("component"))
        if fallen:
            known = spark.read.parquet(*fallen).groupBy("id").agg(F.min("component").alias("_known"))
            lower = lower.join(known, "id", "left").filter("_known IS NULL OR component < _known").select("id", "component")
        senders, m = stager.stage_observed(lower, f"fallen-{r}", pinned=True, changed=F.count(F.lit(1)))
        changed = int(m["changed"] or 0)
        fallen.append(stager.last_path)
        waiting += changed
        if history is not None:
            history.append((r, changed))
        if changed == 0:
            break
        if 4 * waiting >= total and r != rounds:
            before, labels = labels_path, stager.stage(latest(), f"labels-{r}", pinned=True)
            labels_path = stager.last_path
            for path in (before, *fallen[:-1]):
                stager.release(path)
            fallen, waiting = [], 0
            if rewrites is not None:
                rewrites.append(r)
    labels = stager.stage(latest(), "labels", pinned=True)
    stager.keep_last()
    return labels.select("id", "component")


def propagate_over_groups(memberships: DataFrame, vertices: DataFrame, rounds: int = 5, *,
                          rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """Min-label propagation on the graph linking every two members of a group.

    ``memberships`` is ``(group, member)``. One round equals one round on the graph with an
    edge between every pair of members of a group, but no pair is ever built: a group first
    takes the least label of its (changed) members, then passes it back to all its members.
    Work per round is linear in the memberships, however large a group is.
    """
    spark = memberships.sparkSession
    checkpoint_root(spark)
    stager = Stager(spark, "group-propagate", keep=3)
    mem = stager.stage(memberships.select("group", "member").distinct(), "members", pinned=True)
    by_member = mem.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    by_group = mem.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    hot_member = stager.stage(_one_sided_hot(by_member, "member", "n", rows_per_task),
                              "member-hubs", pinned=True)
    hot_member = skew.nonempty_or_none(hot_member)
    hot_group = stager.stage(_one_sided_hot(by_group, "group", "n", rows_per_task),
                             "group-hubs", pinned=True)
    hot_group = skew.nonempty_or_none(hot_group)
    labels = stager.stage(initial_round_labels(vertices), "labels-0")
    for r in range(1, rounds + 1):
        senders = labels.filter("active").select(F.col("id").alias("member"), "component")
        group_min = (skew.grid_join(mem, senders, "member", hot_member, "inner",
                                    left_spread=["group"], right_spread=["component"])
                     .groupBy("group").agg(F.min("component").alias("component")))
        msgs = (skew.grid_join(mem, group_min, "group", hot_group, "inner",
                               left_spread=["member"], right_spread=["component"])
                .groupBy("member").agg(F.min("component").alias("_m")))
        nxt = (labels.join(msgs, labels["id"] == msgs["member"], "left")
               .select("id",
                       F.least("component", F.coalesce("_m", "component")).alias("component"),
                       F.coalesce(F.col("_m") < F.col("component"), F.lit(False)).alias("active")))
        labels, m = stager.stage_observed(nxt, f"labels-{r}", changed=F.count_if("active"))
        if not m["changed"]:
            break
    stager.keep_last()
    return labels.select("id", "component")


# ---------------------------------------------------------------- connected components


def undirected_edges(arcs: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(u, v)`` with ``u < v``; self-loops dropped."""
    return (arcs.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .distinct())


def _star_stats(edges: DataFrame) -> DataFrame:
    """Per vertex of an oriented edge set ``(a > b)``: least smaller neighbor and neighbor counts."""
    as_big = edges.select(F.col("a").alias("x"), F.col("b").alias("s"),
                          F.lit(1).alias("n_small"), F.lit(0).alias("n_large"))
    as_small = edges.select(F.col("b").alias("x"), F.lit(None).cast("bigint").alias("s"),
                            F.lit(0).alias("n_small"), F.lit(1).alias("n_large"))
    return (as_big.unionByName(as_small).groupBy("x")
            .agg(F.min("s").alias("m"), F.sum("n_small").alias("n_small"), F.sum("n_large").alias("n_large")))


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 100, *,
                         rows_per_task: int = skew.ROWS_PER_TASK, rounds_run: list | None = None,
                         edges_left: list | None = None, stage_dir: str | None = None) -> DataFrame:
    """Label every vertex with the smallest id of its connected component.

    ``edges`` is ``(src, dst)`` in any direction (repeats and self-loops allowed); ``vertices``
    is ``(id)`` and must include every endpoint (isolated vertices label themselves).

    Each round runs large-star (link every larger neighbor of a vertex to the least vertex of
    its neighborhood) then small-star (link a vertex and its smaller neighbors to the least of
    them). A vertex whose only neighbor is smaller is settled: its component is that neighbor's,
    whatever becomes of it. Once half of the edges lead to settled vertices, these are set aside with
    their neighbor and leave the loop, so that it carries at most twice the edges still at work. It
    ends when all vertices with edges are settled, and labels them then. Raises ``NotConvergedError`` if
    ``max_rounds`` is reached first. ``rounds_run`` and ``edges_left``, if given, receive the number
    of rounds and the edges at the start of each. Round tables go under ``stage_dir`` (default:
    the shared working folder).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    stager = Stager(spark, "components", keep=3, base=stage_dir)
    e = stager.stage(undirected_edges(edges).select(F.col("v").alias("a"), F.col("u").alias("b")), "e-0")
    settled: list[DataFrame] = []
    for r in range(1, max_rounds + 2):
        st = _star_stats(e).persist(StorageLevel.MEMORY_AND_DISK)
        is_settled = (F.col("n_small") == 1) & (F.col("n_large") == 0)
        check = st.agg(F.sum("n_small").alias("edges"), F.count_if(is_settled).alias("settled"),
                       F.max("n_large").alias("big_large"), F.max("n_small").alias("big_small")).first()
        if edges_left is not None and check["edges"]:
            edges_left.append(check["edges"])
        leaving = 2 * check["settled"] >= (check["edges"] or 0) > 0
        if leaving:
            settled.append(stager.stage(st.filter(is_settled).select(F.col("x").alias("id"), F.col("m").alias("component")),
                                        f"settled-{r}", pinned=True))
        if check["settled"] == (check["edges"] or 0):
            st.unpersist()
            if rounds_run is not None:
                rounds_run.append(r - 1)
            break
        if r > max_rounds:
            raise NotConvergedError(f"connected components did not converge within {max_rounds} rounds")
        if leaving:
            e = e.join(settled[-1].select(F.col("id").alias("a")), "a", "left_anti")
        # large-star: every edge (a, b) becomes (a, m(b)), m(b) the least neighbor of b or b itself
        hot_b = None
        if (check["big_large"] or 0) > rows_per_task:
            hot_b = _one_sided_hot(st.select(F.col("x").alias("b"), "n_large"), "b", "n_large",
                                   rows_per_task)
        mins = st.filter(F.col("m").isNotNull()).select(F.col("x").alias("b"), F.col("m"))
        # kept in memory for this round only; a lost block is recomputed from the last round table
        e = (skew.grid_join(e, mins, "b", hot_b, "left", left_spread=["a"], right_spread=["m"])
             .select("a", F.coalesce("m", "b").alias("b")).distinct()
             .persist(StorageLevel.MEMORY_AND_DISK))
        large = e
        # small-star: a vertex and its smaller neighbors all link to the least of them. Large-star
        # never adds smaller neighbors to a vertex, so the pre-round maximum bounds this step's.
        st2 = (e.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
               .persist(StorageLevel.MEMORY_AND_DISK))
        hot_a = None
        if (check["big_small"] or 0) > rows_per_task:
            hot_a = skew.nonempty_or_none(_one_sided_hot(st2, "a", "n", rows_per_task))
        spokes = (skew.grid_join(e, st2.select("a", "m"), "a", hot_a, "inner",
                                 left_spread=["b"], right_spread=["m"])
                  .filter(F.col("b") != F.col("m"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")))
        centres = st2.select("a", F.col("m").alias("b"))
        e = stager.stage(spokes.unionByName(centres).distinct(), f"e-{r}")
        st2.unpersist()
        large.unpersist()
        st.unpersist()
    labels = vertices.select("id", F.col("id").alias("component")).limit(0) if not settled else _followed(settled, stager, rows_per_task)
    stager.keep_last()
    return (vertices.select("id").join(labels.withColumnRenamed("component", "_c"), "id", "left")
            .select("id", F.coalesce("_c", "id").alias("component")))


def _followed(settled: list[DataFrame], stager: Stager, rows_per_task: int) -> DataFrame:
    """Settled vertices ``(id, component)`` with the last vertex that their neighbors' neighbors lead to.

    Each vertex was settled once, before its neighbor. A pass doubles how far all of them look ahead.
    """
    ahead = settled[0]
    for later in settled[1:]:
        ahead = ahead.unionByName(later)
    for step in range((len(settled) - 1).bit_length()):
        further = ahead.select(F.col("id").alias("component"), F.col("component").alias("_further"))
        ahead = stager.stage(skew.lookup_join(ahead, further, "component", rows_per_task=rows_per_task)
                             .select("id", F.coalesce("_further", "component").alias("component")), f"ahead-{step}", pinned=True)
    if len(settled) == 1:
        ahead = stager.stage(ahead, "ahead", pinned=True)
    return ahead


def star_edges(memberships: DataFrame) -> DataFrame:
    """Edges linking every member of a group to the group's least member: ``(src, dst)``.

    Same components as linking every pair of members, with one edge per member.
    """
    least = memberships.groupBy("group").agg(F.min("member").alias("_root"))
    return (skew.lookup_join(memberships, least, "group", how="inner")
            .filter(F.col("member") != F.col("_root"))
            .select(F.col("member").alias("src"), F.col("_root").alias("dst")))


def propagate_adjacency(adj: DataFrame, rounds: int | None = 5, **options) -> DataFrame:
    """``propagate_labels`` over an adjacency table ``(id, neighbors)``: arcs go to listed ids."""
    return propagate_labels(adjacency_to_edges(adj), adjacency_vertices(adj), rounds, **options)


def adjacency_components(adj: DataFrame, max_rounds: int = 100, **options) -> DataFrame:
    """``connected_components`` over an adjacency table, every listed pair linked both ways."""
    return connected_components(adjacency_to_edges(adj), adjacency_vertices(adj), max_rounds, **options)
