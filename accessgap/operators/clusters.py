"""Connected components of areas that share a boundary segment.

Adjacency: two polygons share an edge of positive length. Neighbouring tracts
share boundaries vertex for vertex, so each edge is keyed by its two endpoints in
a fixed order and a group by that key pairs the (at most two) areas using it.

Components: min-label propagation with pointer jumping. Each round every node
takes the smallest label among itself and its neighbours, then jumps to the label
of its label; rounds stop when nothing changes, which takes a number of rounds
logarithmic in a component's diameter on path-like shapes. Each round's labels
are stored, so plans do not grow with the number of rounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from accessgap.functions import geometry as geo
from accessgap.session import write_counted


def shared_edges(areas: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """(a, b) pairs of distinct areas sharing a boundary edge of positive length, both directions."""
    e = areas.select(F.col(key).alias("_k"), F.explode(geo.edges(F.col(geom))).alias("_e"))
    p1 = F.struct(F.col("_e.ax").alias("x"), F.col("_e.ay").alias("y"))
    p2 = F.struct(F.col("_e.bx").alias("x"), F.col("_e.by").alias("y"))
    e = e.where(p1 != p2).select("_k", F.least(p1, p2).alias("_p"), F.greatest(p1, p2).alias("_q"))
    # Valid, non-overlapping areas put at most two users on an edge.
    users = e.groupBy("_p", "_q").agg(F.min("_k").alias("a"), F.max("_k").alias("b")).where(F.col("a") != F.col("b"))
    one_way = users.select("a", "b").distinct()
    return one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """(key, component) where component is the smallest key in the node's component."""
    labels, n_nodes = write_counted(nodes.select(F.col(key).alias("n"), F.col(key).alias("label")), "components")
    e, n_edges = write_counted(edges.select("a", "b"), "component-edges")
    unfinished = bool(n_nodes and n_edges)
    while unfinished:
        via = e.join(labels.withColumnRenamed("n", "b"), "b").select(F.col("a").alias("n"), "label")
        best = labels.unionByName(via).groupBy("n").agg(F.min("label").alias("label"))
        jump = (best.alias("x").join(best.alias("y"), F.col("x.label") == F.col("y.n"), "left")
                .select(F.col("x.n").alias("n"), F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label")))
                        .alias("label")))
        # One job per round: the new labels are stored and the changes counted as they are written.
        changed = Observation(f"components-{uuid.uuid4().hex[:12]}")
        marked = jump.join(labels.withColumnRenamed("label", "old"), "n", "left")
        marked = marked.observe(changed, F.count_if(F.col("old").isNull() | (F.col("label") != F.col("old"))).alias("n"))
        labels, _ = write_counted(marked.select("n", "label"), "components")
        unfinished = int(changed.get["n"]) > 0
    return labels.select(F.col("n").alias(key), F.col("label").alias("component"))
