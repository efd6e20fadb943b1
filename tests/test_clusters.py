"""Connected components against a union-find on a made-up graph, and tract adjacency."""

from __future__ import annotations

import random

from accessgap.operators.clusters import connected_components, shared_edges
from accessgap.plans import serving


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_equal_union_find(spark):
    # A made-up graph: a long path, a few random edges and isolated nodes.
    rnd = random.Random(5)
    nodes = [f"{i:04d}" for i in range(300)]
    pairs = [(nodes[i], nodes[i + 1]) for i in range(120)]
    pairs += [(rnd.choice(nodes[150:]), rnd.choice(nodes[150:])) for _ in range(60)]
    pairs = [(a, b) for a, b in pairs if a != b]
    nd = spark.createDataFrame([(n,) for n in nodes], "k string")
    ed = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "a string, b string")
    got = {r.k: r.component for r in connected_components(nd, "k", ed).collect()}
    assert got == _union_find(nodes, pairs)


def test_tracts_sharing_edges_are_neighbours(spark, small_dir):
    rows = serving.double_burden_clusters(spark, small_dir).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.cluster_id, set()).add(r.census_tract_id)
    for r in rows:
        assert r.cluster_tracts == len(sizes[r.cluster_id]) and r.cluster_id == min(sizes[r.cluster_id])
    tracts = spark.read.parquet(f"{small_dir}/tract_shapes.parquet").selectExpr("geoid10 as k", "geometry as geom")
    for pair in shared_edges(tracts, "k").collect():
        assert pair.a != pair.b
