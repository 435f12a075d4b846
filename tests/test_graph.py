import random
from collections import defaultdict
from pathlib import Path

import pytest

from helpers import adjacency, rows
from meshwork.operators import graph as g

SMALL_GRAPH = "0,8,9 1,2,3,4,5,6,7 2,1 3,1 4,1 5,1 6,1 7,1 8,0,9 9,0,8"


def _labels(spark, text, rounds=5, **kw):
    adj = adjacency(spark, text)
    arcs, verts = g.adjacency_to_edges(adj), g.adjacency_vertices(adj)
    if rounds is None:
        return dict(rows(g.connected_components(arcs, verts, **kw)))
    return dict(rows(g.propagate_labels(arcs, verts, rounds, **kw)))


def _sizes(labels):
    out = defaultdict(int)
    for c in labels.values():
        out[c] += 1
    return dict(out)


def test_small_graph_sizes(spark):
    assert _sizes(_labels(spark, SMALL_GRAPH, 5)) == {0: 3, 1: 7}
    assert _sizes(_labels(spark, SMALL_GRAPH, None)) == {0: 3, 1: 7}


def test_five_hop_limit(spark):
    path = " ".join(f"{k},{','.join(str(x) for x in (k - 1, k + 1) if 0 <= x <= 7)}" for k in range(8))
    assert _sizes(_labels(spark, path, 5)) == {0: 6, 1: 1, 2: 1}
    assert _sizes(_labels(spark, path, None)) == {0: 8}


def test_one_way_arc_self_loop_missing_line_isolated_and_repeated_lines(spark):
    assert _sizes(_labels(spark, "0 1,0", 5)) == {0: 1, 1: 1}
    assert _sizes(_labels(spark, "0 1,0", None)) == {0: 2}
    assert _sizes(_labels(spark, "0,0,1,1 1,0", 5)) == {0: 2}
    assert _sizes(_labels(spark, "0,1", 5)) == {0: 2}
    assert _sizes(_labels(spark, "1,2 2,1 0", 5)) == {0: 1, 1: 2}
    assert _sizes(_labels(spark, "0,1 0,2 1,0 2,0", 5)) == {0: 3}


def test_single_round_operators(spark):
    adj = adjacency(spark, SMALL_GRAPH)
    labels = g.init_labels(g.adjacency_vertices(adj))
    msgs = g.neighbor_messages(g.adjacency_to_edges(adj), labels)
    assert msgs.count() == 18
    after = dict(rows(g.min_label(labels, msgs)))
    assert after[9] == 0 and after[2] == 1 and after[1] == 1
    assert dict(rows(g.component_sizes(g.min_label(labels, msgs)))) == {0: 3, 1: 7}
    labelled = {r.id: (r.neighbors, r.component) for r in g.label_graph(adj, g.min_label(labels, msgs)).collect()}
    assert labelled[8] == ([0, 9], 0)


def _random_graph(seed, n=40, m=45):
    rnd = random.Random(seed)
    lines = defaultdict(list)
    for _ in range(m):
        a, b = rnd.randrange(n), rnd.randrange(n)
        lines[a].append(b)
    for v in range(0, n, 7):
        lines.setdefault(v, [])
    return lines


def _bfs_labels(lines, rounds):
    verts = set(lines) | {b for nb in lines.values() for b in nb}
    label = {v: v for v in verts}
    for _ in range(rounds):
        new = dict(label)
        for a, nb in lines.items():
            for b in nb:
                new[b] = min(new[b], label[a])
        label = new
    return label


def _union_find(lines):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, nb in lines.items():
        find(a)
        for b in nb:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_brute_force(spark, seed):
    lines = _random_graph(seed)
    text = " ".join(",".join(str(x) for x in [a] + nb) for a, nb in lines.items())
    assert _labels(spark, text, 5) == _bfs_labels(lines, 5)
    assert _labels(spark, text, None) == _union_find(lines)
    # splitting every busy vertex across tasks gives the same labels
    assert _labels(spark, text, 5, rows_per_task=1) == _bfs_labels(lines, 5)
    assert _labels(spark, text, None, rows_per_task=1) == _union_find(lines)


def test_long_path_converges(spark):
    n = 300
    text = " ".join(f"{k},{k + 1}" for k in range(n - 1))
    labels = _labels(spark, text, None)
    assert set(labels.values()) == {0} and len(labels) == n


def test_round_limit_raises(spark):
    text = " ".join(f"{k},{k + 1}" for k in range(200))
    with pytest.raises(g.NotConvergedError):
        _labels(spark, text, None, max_rounds=1)


def test_history_counts_changes_until_stable(spark):
    adj = adjacency(spark, "0,1 1,2 2,3")
    history = []
    g.propagate_labels(g.adjacency_to_edges(adj), g.adjacency_vertices(adj), None, history=history)
    assert history == [(1, 3), (2, 2), (3, 1), (4, 0)]


def test_group_propagation_equals_pairwise(spark):
    rnd = random.Random(5)
    mem = [(o, rnd.randrange(30)) for o in range(25) for _ in range(rnd.randrange(1, 4))]
    memberships = spark.createDataFrame(mem, "group bigint, member bigint").distinct()
    verts = spark.createDataFrame([(v,) for v in range(30)], "id bigint")
    pairs = defaultdict(list)
    by_group = defaultdict(set)
    for o, p in set(mem):
        by_group[o].add(p)
    for members in by_group.values():
        for a in members:
            pairs[a].extend(b for b in members if b != a)
    for v in range(30):
        pairs.setdefault(v, [])
    expected5 = _bfs_labels(pairs, 5)
    assert dict(rows(g.propagate_over_groups(memberships, verts, 5))) == expected5
    assert dict(rows(g.propagate_over_groups(memberships, verts, 5, rows_per_task=1))) == expected5
    cc = dict(rows(g.connected_components(g.star_edges(memberships), verts)))
    assert cc == _union_find(pairs)


def test_long_chains_settle_round_by_round(spark):
    lines = _random_graph(9, n=60, m=70)
    for k in range(60, 90):
        lines[k] = [k + 1]  # a chain, so some labels keep changing for many rounds
    text = " ".join(",".join(str(x) for x in [a] + nb) for a, nb in lines.items())
    adj = adjacency(spark, text)
    arcs, verts = g.adjacency_to_edges(adj), g.adjacency_vertices(adj)
    history = []
    got = dict(rows(g.propagate_labels(arcs, verts, None, history=history)))
    assert got == _bfs_labels(lines, len(history))
    assert dict(rows(g.propagate_labels(arcs, verts, 5))) == _bfs_labels(lines, 5)
    assert dict(rows(g.propagate_labels(arcs, verts, 0))) == {v: v for v in got}


def test_adjacency_entry_points(spark):
    adj = adjacency(spark, SMALL_GRAPH)
    assert rows(g.init_labels(adj)) == [(v, v) for v in range(10)]
    assert _sizes(dict(rows(g.propagate_adjacency(adj, 5)))) == {0: 3, 1: 7}
    assert _sizes(dict(rows(g.adjacency_components(adj)))) == {0: 3, 1: 7}


def test_loops_leave_one_table(spark, scratch):
    for name, rounds in (("propagated", 5), ("connected", None)):
        labels = _labels(spark, SMALL_GRAPH, rounds, stage_dir=f"{scratch}/{name}")
        assert labels == {v: 0 if v in (0, 8, 9) else 1 for v in range(10)}
        assert len(list(Path(scratch, name).glob("*/*"))) == 1


def test_component_rounds_carry_fewer_edges_as_vertices_settle(spark):
    # a made-up hub with many followers, a chain and a grid of crossing links
    pairs = [(0, v) for v in range(1, 300)] + [(v, v + 1) for v in range(1000, 1200)]
    pairs += [(2000 + v, 2000 + (v * 17 + 5) % 150) for v in range(150)] + [(5, 1100)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    left, rounds = [], []
    labels = g.connected_components(edges, g.arc_vertices(edges), edges_left=left, rounds_run=rounds)
    assert left == sorted(left, reverse=True) and left[-1] < left[0] / 2 and len(left) == rounds[0] + 1
    parent = {v: v for p in pairs for v in p}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    assert rows(labels) == sorted((v, root(v)) for v in parent)
