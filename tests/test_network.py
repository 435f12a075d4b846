"""Structure of made-up follow graphs with hubs, against brute-force versions."""

import datetime as dt
import itertools
import random
from collections import defaultdict, deque

import pytest

from helpers import rows
from meshwork.operators import bridges, paths

EVENTS = "event_id bigint, src bigint, dst bigint, event_time timestamp, ingest_time timestamp"
FIRST = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)


def made_up_follows(seed, users=60, follows=90):
    """Random follows with two hubs, a chain, self-follows and a separate pair."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(users), rng.choice([0, 1, rng.randrange(users), rng.randrange(users)])) for _ in range(follows)]
    pairs += [(1, 5), (0, 7), (3, 3), (900, 900), (901, 902)]
    pairs += [p for i in range(1000, 1012) for p in ((i, i + 1), (i + 1, i))][:-1]
    return pairs + pairs[:9]


def neighbours(pairs):
    out = defaultdict(set)
    for a, b in pairs:
        out[a], out[b]
        if a != b:
            out[a].add(b)
            out[b].add(a)
    return out


def reached(out, start):
    hops, queue = {start: 0}, deque([start])
    while queue:
        a = queue.popleft()
        for b in out[a]:
            if b not in hops:
                hops[b] = hops[a] + 1
                queue.append(b)
    return hops


@pytest.fixture(params=[1, 2])
def follows(request):
    return made_up_follows(request.param)


def arcs(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint").repartition(3)


def vertices(spark, pairs):
    return spark.createDataFrame([(v,) for v in sorted({v for p in pairs for v in p})], "id bigint")


def links(spark, pairs):
    return spark.createDataFrame(sorted({(min(p), max(p)) for p in pairs if p[0] != p[1]}), "a bigint, b bigint")


def components(pairs):
    out = neighbours(pairs)
    return {v: min(reached(out, v)) for v in out}


def events(pairs, seed=4):
    """The follows as events of random times, some of them equal, in random order, with copies."""
    rng = random.Random(seed)
    made = [(k, a, b, FIRST + dt.timedelta(days=rng.randrange(60)), FIRST) for k, (a, b) in enumerate(pairs)]
    made += made[:7] + [(5000, 1, None, FIRST, FIRST), (5001, 2, 3, None, FIRST)]
    rng.shuffle(made)
    return made


def test_strong_components_reach_each_other(spark, follows):
    follows = follows + [(2000 + i, 2000 + (i + 1) % 5) for i in range(5)] + [(2010 + i, 2010 + (i + 1) % 4) for i in range(4)] + [(2001, 2010), (2012, 1)]
    out = defaultdict(set)
    for a, b in follows:
        out[a].add(b)
        out[b]
    reach_of = {v: set(reached(out, v)) for v in out}
    expected = sorted((v, min(u for u in reach_of[v] if v in reach_of[u])) for v in out)
    steps = []
    assert rows(paths.strong_components(arcs(spark, follows), vertices(spark, follows), steps)) == expected
    assert {kind for kind, _ in steps} == {"merge", "trim", "search"}
    assert rows(paths.strong_components(arcs(spark, [(b, a) for a, b in follows]), vertices(spark, follows))) == expected


def test_hops_are_shortest_distances(spark, follows):
    for start in (0, 1000):
        got = paths.hops_from(arcs(spark, follows), spark.createDataFrame([(start,)], "id bigint"), folders=5)
        assert rows(got) == sorted(reached(neighbours(follows), start).items())


def test_critical_links_equal_removing_each_link(spark, follows):
    out = neighbours(follows)
    expected = set()
    for a, b in {(min(p), max(p)) for p in follows if p[0] != p[1]}:
        out[a].discard(b)
        out[b].discard(a)
        side = reached(out, a)
        if b not in side:
            expected.add((a, b, min(len(side), len(reached(out, b)))))
        out[a].add(b)
        out[b].add(a)
    links = arcs(spark, follows).toDF("a", "b")
    assert sorted(map(tuple, bridges.critical_links(links).collect())) == sorted(expected) and expected
    assert bridges.critical_links(links.limit(0)).count() == 0
