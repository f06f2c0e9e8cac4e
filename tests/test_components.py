"""Connected components against a brute-force union-find on built graphs."""

from __future__ import annotations

import random

from fleetcert.operators.components import connected_components, star_edges


def union_find(edges):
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
    return {x: find(x) for x in list(parent)}


def components_of(spark, edges):
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_with_scrambled_ids(spark):
    rng = random.Random(7)
    ids = rng.sample(range(10**12, 10**12 + 10**6), 300)
    chain = list(zip(ids, ids[1:]))
    rng.shuffle(chain)
    got = components_of(spark, chain)
    assert set(got.values()) == {min(ids)}
    assert set(got) == set(ids)


def test_random_graph_matches_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 400))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    edges += [(5, 5), (7, 8), (8, 7), (7, 8)]
    expected = {n: c for n, c in union_find([e for e in edges if e[0] != e[1]]).items()}
    assert components_of(spark, edges) == expected


def test_star_edges_link_every_member_to_the_smallest(spark):
    rows = [(3, "x"), (1, "x"), (2, "x"), (9, "y"), (4, None), (None, "x")]
    df = spark.createDataFrame(rows, "node bigint, grp string")
    got = sorted(tuple(r) for r in star_edges(df, "node", "grp").collect())
    assert got == [(1, 2), (1, 3)]


def test_no_edges(spark):
    assert components_of(spark, []) == {}


def test_star_on_a_larger_centre_is_not_taken_as_settled(spark):
    # Node 30 is the hub: neither endpoint check alone reveals that 10 and 20 meet there.
    assert components_of(spark, [(10, 30), (20, 30)]) == {10: 10, 20: 10, 30: 10}


def test_many_random_forests_match_union_find(spark):
    rng = random.Random(23)
    edges = []
    for block in range(30):
        base = block * 1000
        size = rng.randint(2, 12)
        nodes = [base + rng.randint(0, 999) for _ in range(size)]
        edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(size)]
    expected = union_find([e for e in edges if e[0] != e[1]])
    assert components_of(spark, edges) == expected


def test_a_long_chain_converges(spark):
    edges = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(edges).select("component").distinct().collect() == [(0,)]
