import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from helpers import exact_ranks
from meshwork.plans import follow_jobs as fj

ARC_SCHEMA = "event_id bigint, src bigint, dst bigint, event_time timestamp, ingest_time timestamp"


def _events(seed, n_users=40, n=160, days=9):
    """Invented follow events over a few days, with copies, null targets and self-follows."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1, 6)
    rows = []
    for e in range(n):
        src = rnd.randrange(n_users)
        dst = None if rnd.random() < 0.05 else (src if rnd.random() < 0.05 else rnd.randrange(n_users))
        when = t0 + dt.timedelta(hours=rnd.randrange(days * 24))
        rows.append((e, src, dst, when, when + dt.timedelta(seconds=5)))
    rows += rows[:5]
    return rows


def _replay(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    usable = [(s, d, t.date()) for _, s, d, t, _ in rows if d is not None]
    lo, hi = min(u[2] for u in usable), max(u[2] for u in usable)
    out, day = [], lo
    while day <= hi:
        for s, d, t in usable:
            if t == day:
                a, b = find(s), find(d)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        roots = Counter(find(x) for x in list(parent))
        out.append((day, len(parent), len(roots), max(roots.values())))
        day += dt.timedelta(days=1)
    return out


def test_daily_growth_matches_replay(spark):
    rows = _events(3)
    arcs = spark.createDataFrame(rows, ARC_SCHEMA)
    expected = _replay(rows)
    for window in (1, 4, 30):
        got = [tuple(r) for r in fj.daily_growth(arcs, window_days=window).orderBy("day").collect()]
        assert got == expected


def test_daily_growth_only_layers_pairs_that_joined_users(spark, monkeypatch):
    rows = _events(4, n_users=20, n=150, days=1)
    linked, components = [], fj.g.connected_components

    def counted(links, vertices):
        linked.append(links.count())
        return components(links, vertices)

    monkeypatch.setattr(fj.g, "connected_components", counted)
    got = [tuple(r) for r in fj.daily_growth(spark.createDataFrame(rows, ARC_SCHEMA), window_days=1).orderBy("day").collect()]
    assert got == _replay(rows) and sum(linked) < 20


def test_pagerank_matches_exact_solution(spark):
    rnd = random.Random(11)
    pairs = sorted({(rnd.randrange(30), rnd.randrange(30)) for _ in range(90)})
    pairs = [(a, b) for a, b in pairs if a != b]
    exact = exact_ranks(pairs)
    df = spark.createDataFrame(pairs, "src bigint, dst bigint")
    users = spark.createDataFrame([(v,) for v in exact], "id bigint")
    got = {r.id: r.rank for r in fj.pagerank(df, users, rows_per_task=2).collect()}
    assert max(abs(got[v] - exact[v]) / exact[v] for v in exact) < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_estimates_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    arcs = spark.read.parquet(f"{folder}/arcs.parquet")
    exact_users = (arcs.select(F.col("src").alias("x")).unionByName(arcs.filter("dst is not null").select(F.col("dst").alias("x")))
                   .distinct().count())
    est = fj.approx_users(spark, folder).first().users
    assert abs(est - exact_users) / exact_users < 0.02
    followers = sorted(r.followers for r in fj.degrees(spark, folder).collect())
    n = len(followers)
    for r in fj.approx_follower_quantiles(spark, folder).collect():
        lo = max(0, int((r.q - 0.001) * n) - 1)
        hi = min(n - 1, int((r.q + 0.001) * n) + 1)
        assert followers[lo] <= r.followers <= followers[hi]


def test_empty_inputs_give_empty_results(spark):
    from meshwork.operators import graph as g
    from meshwork.operators import matrix as mx
    edges = spark.createDataFrame([], "src bigint, dst bigint")
    verts = spark.createDataFrame([], "id bigint")
    cells = spark.createDataFrame([], "i bigint, j bigint, v double")
    assert g.connected_components(edges, verts).count() == 0
    assert g.propagate_labels(edges, verts, None).count() == 0
    assert mx.matmul_chain(cells, cells, cells).count() == 0
    assert fj.pagerank(edges, verts).count() == 0
    assert fj.daily_growth(spark.createDataFrame([], ARC_SCHEMA)).count() == 0
    lonely = spark.createDataFrame([(5,), (3,)], "id bigint")
    assert sorted(map(tuple, g.connected_components(edges, lonely).collect())) == [(3, 3), (5, 5)]
