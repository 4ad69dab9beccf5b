import itertools
import math
import random
import re

from quarry.operators import graph as G


def test_components_of_runs(spark):
    edges = [(i, i + 1) for i in range(128) if (i + 1) % 16 != 0]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    assert sorted(set(got.values())) == list(range(0, 128, 16))
    assert all(got[n] == n - n % 16 for n in got)


def test_components_random_against_union_find(spark):
    rnd = random.Random(1)
    edges = [(rnd.randint(0, 80), rnd.randint(0, 80)) for _ in range(70)] + [(200, 200)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r.node: r.component for r in G.connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want




def test_matrix_square_small(spark):
    a = spark.createDataFrame([(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4)], "i bigint, j bigint, v bigint")
    got = {(r.i, r.k): r.v for r in G.matrix_square(a).collect()}
    assert got == {(0, 0): 7, (0, 1): 10, (1, 0): 15, (1, 1): 22}


def _brute_paths(edges):
    w = {}
    for s, d, x in edges:
        w[(s, d)] = min(x, w.get((s, d), math.inf))
    nodes = sorted({n for s, d, _ in edges for n in (s, d)})
    dist = {(a, b): (0 if a == b else w.get((a, b), math.inf)) for a in nodes for b in nodes}
    for a in nodes:
        if (a, a) in w and w[(a, a)] < 0:
            dist[(a, a)] = w[(a, a)]
    for k, i, j in itertools.product(nodes, nodes, nodes):
        if dist[(i, k)] + dist[(k, j)] < dist[(i, j)]:
            dist[(i, j)] = dist[(i, k)] + dist[(k, j)]
    neg = {n for n in nodes if dist[(n, n)] < 0}
    reach = {(a, b) for a in nodes for b in nodes if dist[(a, b)] < math.inf}
    out = {}
    for a, b in reach:
        unb = any((a, x) in reach and (x, b) in reach for x in neg)
        out[(a, b)] = (None if unb else dist[(a, b)], unb)
    return out


def test_shortest_paths_fixture(spark):
    edges = [(0, 1, 2), (0, 2, -2), (0, 3, 2), (1, 2, -3), (2, 0, 4), (3, 1, -2), (3, 2, 3)]
    got = G.shortest_paths(spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")).collect()
    d = {(r.src, r.dst): r.dist for r in got}
    rows = [[d[(i, j)] for j in range(4)] for i in range(4)]
    assert rows == [[0, 0, -3, 2], [1, 0, -3, 3], [4, 4, 0, 6], [-1, -2, -5, 0]]
    hops = {(r.src, r.dst): r.next_hop for r in got}
    assert hops[(0, 2)] == 3 and hops[(1, 1)] is None


def test_shortest_paths_negative_cycles_against_brute_force(spark):
    rnd = random.Random(11)
    for trial in range(2):
        edges = [(rnd.randint(0, 9), rnd.randint(0, 9), rnd.randint(-3, 9)) for _ in range(18)]
        edges += [(20, 21, 1), (21, 20, -5), (21, 22, 1), (23, 20, 2)]
        got = G.shortest_paths(spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")).collect()
        want = _brute_paths(edges)
        assert {(r.src, r.dst): (r.dist, r.unbounded) for r in got} == want, trial


def test_reach_counts(spark):
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 1), (1, 5)], "src bigint, dst bigint")
    hubs = spark.createDataFrame([(1,), (9,)], "source bigint")
    got = {(r.source, r.hops): r.reached for r in G.reach_counts(e, hubs, 3).collect()}
    assert got == {(1, 1): 2, (1, 2): 3, (1, 3): 4, (9, 1): 0, (9, 2): 0, (9, 3): 0}


def test_long_routes(spark):
    n = 300
    edges = spark.range(n).selectExpr("id as src", "id + 1 as dst", "1L as weight")
    got = G.shortest_paths(edges)
    assert got.where(f"src = 0 and dst = {n}").first().dist == n
    assert got.count() == (n + 1) * (n + 2) // 2


def test_routes_to_targets_agree_with_all_pairs(spark):
    rnd = random.Random(11)
    # Node groups apart, some with negative cycles; 90 leads into one but is not on it, and 91 is only reached from it.
    edges = [(a + 10 * g, b + 10 * g, rnd.randint(-1 if g < 3 else 0, 6)) for g in range(6) for a in range(7) for b in range(7)
             if rnd.random() < 0.3]
    edges += [(90, 0, 1), (3, 91, 1), (5, 5, -1), (60, 61, 0), (61, 60, 0), (60, 62, 3), (70, 71, 2), (70, 71, 5)]
    table = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    targets = [0, 1, 12, 31, 42, 62, 71, 91]
    every = {(r.src, r.dst): (r.dist, r.unbounded) for r in G.shortest_paths(table).collect() if r.dst in targets}
    got = G.routes_to(table, spark.createDataFrame([(t,) for t in targets], "target bigint")).collect()
    assert {(r.node, r.target): (r.dist, r.unbounded) for r in got} == every
    weight = {}
    for a, b, w in edges:
        weight[a, b] = min(w, weight.get((a, b), w))
    for r in got:
        assert r.unbounded == (r.route is None)
        if r.route:
            assert r.route[0] == r.node and r.route[-1] == r.target and len(set(r.route)) == len(r.route)
            assert sum(weight[x] for x in zip(r.route, r.route[1:])) == r.dist


def test_estimated_sizes_do_not_multiply_over_the_rounds(spark, capsys):
    chain = spark.range(40).selectExpr("id as src", "id + 1 as dst", "1L as weight")
    for result in (G.connected_components(chain), G.routes_to(chain, spark.createDataFrame([(9,)], "target long"))):
        result.explain("cost")
        sizes = re.findall(r"sizeInBytes=([^ ]+) (\w+)", capsys.readouterr().out)
        assert sizes and all("E+" not in number and unit in ("B", "KiB", "MiB", "GiB") for number, unit in sizes)
