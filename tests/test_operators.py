"""Hot-key-safe operators checked against plain Python on skewed input built here."""

from __future__ import annotations

import random
from collections import defaultdict


from alarmscope.operators.graph import connected_components
from alarmscope.operators.running import running_count, with_previous


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [f"k{rnd.randrange(40)}" for _ in range(n - n // 3)] + [None, None]
    rnd.shuffle(keys)
    return [(k, rnd.randrange(500), i) for i, k in enumerate(keys)]


def test_running_count_matches_python_with_a_hot_key(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k STRING, t INT, id INT")
    got = {r.id: r.cnt for r in running_count(df, ["k"], ["t", "id"], num_partitions=7).collect()}
    seen = defaultdict(int)
    for k, t, i in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        seen[k] += 1
        assert got[i] == seen[k]
    assert len(got) == len(rows)


def test_running_count_gives_ties_consecutive_numbers(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 2)], "k STRING, t INT")
    got = sorted((r.k, r.cnt) for r in running_count(df, ["k"], ["t"], num_partitions=3).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]


def test_with_previous_matches_lag(spark):
    rows = _skewed_rows(2000, seed=3)
    df = spark.createDataFrame(rows, "k STRING, t INT, id INT")
    got = {r.id: r.prev for r in with_previous(df, ["k"], ["t", "id"], "t", "prev", num_partitions=5).collect()}
    last = {}
    for k, t, i in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        assert got[i] == last.get(k), (k, t, i)
        last[k] = t
    assert len(got) == len(rows)


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # A long chain (a path of links) plus random small groups and one hub link.
    edges = [(f"n{i:03d}", f"L{i}") for i in range(60)] + [(f"n{i + 1:03d}", f"L{i}") for i in range(60)]
    edges += [(f"m{rnd.randrange(80):03d}", f"R{rnd.randrange(30)}") for _ in range(150)]
    edges += [(f"h{i:03d}", "HUB") for i in range(40)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for v, link in edges:
        by_link[link].append(v)
        find(v)
    for vs in by_link.values():
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    df = spark.createDataFrame(edges, "node STRING, incident STRING")
    got = {r.node: r.group_id for r in connected_components(df, "node", "incident").collect()}
    assert got == want


def test_components_of_a_long_chain_in_random_order_settle_in_few_rounds(spark, monkeypatch):
    import random

    from alarmscope.operators import graph

    rounds = []
    small_star = graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda e: rounds.append(1) or small_star(e))
    nodes = list(range(10_000))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes[:-1], nodes[1:])) + [(20_000, 20_001), (5, 5)], "a long, b long")
    found = {r.vertex: r.component for r in graph.edge_components(edges, "a", "b").collect()}
    assert found == {n: 0 for n in nodes} | {20_000: 20_000, 20_001: 20_000}
    assert len(rounds) <= 20


def test_component_steps_broadcast_no_vertices(spark, capsys):
    from alarmscope.operators import graph

    edges = spark.range(1, 20).selectExpr("id AS high", "id - 1 AS low")
    for step in (graph._large_star, graph._small_star):
        step(edges).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
