"""Graph jobs against brute-force answers computed in the test on the same routes."""

from collections import defaultdict, deque

import numpy as np

from flightmart.plans import network
from flightmart.sources.tables import read_table


def _edges(spark, root):
    routes = read_table(spark, root, "routes").select("departure_city", "arrival_city").collect()
    return {(a, b) for a, b in routes if a is not None and b is not None and a != b}


def test_route_hops_equal_breadth_first_search(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    edges = _edges(spark, root)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    expected = {}
    for s in {a for a, _ in edges}:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in out[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        expected.update({(s, d): h for d, h in dist.items() if d != s})
    got = {(r.origin, r.destination): r.hops for r in network.route_hops(spark, root).collect()}
    assert got == expected


def test_components_equal_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    edges = _edges(spark, root)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.city: (r.group_id, r.group_size) for r in network.connected_city_groups(spark, root).collect()}
    assert got == expected


def test_hub_rank_equals_linear_solve(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    edges = sorted(_edges(spark, root))
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out_deg = np.zeros(n)
    for a, _ in edges:
        out_deg[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1 / out_deg[idx[a]]
    m[:, out_deg == 0] = 1 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {row.city: row.rank for row in network.city_hub_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9
