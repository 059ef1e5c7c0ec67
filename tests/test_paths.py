"""Distances along networks against a plain search on made-up graphs."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from kaartlaag.operators.paths import shortest_distances


def plain(edges, sources):
    near, best, heap = defaultdict(list), dict.fromkeys(sources, 0.0), [(0.0, s) for s in sources]
    for a, b, w in edges:
        near[a].append((b, w))
        near[b].append((a, w))
    while heap:
        d, v = heapq.heappop(heap)
        for u, w in near[v] if d <= best[v] else []:
            if d + w < best.get(u, float("inf")):
                best[u] = d + w
                heapq.heappush(heap, (d + w, u))
    return best


def test_distances_agree_with_a_plain_search(spark):
    rng = random.Random(4)
    edges = [(i, i + 1, float(rng.randrange(0, 9))) for i in range(3000) if i != 2500]  # a chain in two pieces
    edges += [(4000 + rng.randrange(300), 4000 + rng.randrange(300), float(rng.randrange(1, 50))) for _ in range(500)]
    edges += [(10, 4000, 5.0), (1500, 4100, 1.0)]
    df = spark.createDataFrame([(*e, min(e[:2])) for e in edges], "src long, dst long, length double, at long")
    sources = [0, 4000, 4000, 9999]
    for block in (700, 10 ** 6):
        got = shortest_distances(df, spark.createDataFrame([(s,) for s in sources], "vertex long"), ["at"], block).collect()
        expected = plain(edges, set(sources) - {9999})
        assert {r.vertex: r.distance for r in got} == expected


def test_without_edges_or_sources(spark):
    edges = spark.createDataFrame([(1, 2, 1.0)], "src long, dst long, length double")
    none = edges.where("false")
    assert shortest_distances(edges, none.select(F.col("src").alias("vertex")), ["src"]).count() == 0
    assert shortest_distances(none, edges.select(F.col("src").alias("vertex")), ["src"]).count() == 0
