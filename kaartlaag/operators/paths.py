"""Shortest distances through a large network, from many sources at once.

Edges that lie together form blocks of bounded size.  A task follows all paths
inside a block; then blocks that share a vertex compare what they have found,
and only those that learn of a shorter way start again.  So the number of rounds
follows the blocks that a path crosses, not its edges.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch

BLOCK_EDGES = 100_000


def _spread(ends: np.ndarray, lengths: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Shortest distance of every vertex, given some; ``ends`` has the two vertices of each edge."""
    first = np.concatenate([ends[:, 0], ends[:, 1]])
    order = np.argsort(first, kind="stable")
    other = np.concatenate([ends[:, 1], ends[:, 0]])[order].tolist()
    length = np.concatenate([lengths, lengths])[order].tolist()
    begin = np.searchsorted(first[order], np.arange(len(known) + 1)).tolist()
    best = known.tolist()
    heap = [(d, v) for v, d in enumerate(best) if d < np.inf]
    heapq.heapify(heap)
    while heap:
        d, v = heapq.heappop(heap)
        if d > best[v]:
            continue
        for i in range(begin[v], begin[v + 1]):
            if d + length[i] < best[other[i]]:
                best[other[i]] = d + length[i]
                heapq.heappush(heap, (best[other[i]], other[i]))
    return np.array(best)


def _inside_block(edges: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    vertices, ends = np.unique(edges[["src", "dst"]].to_numpy(), return_inverse=True)
    start = np.full(len(vertices), np.inf)
    if len(known) and len(vertices):
        np.minimum.at(start, np.searchsorted(vertices, known["vertex"].to_numpy()), known["distance"].to_numpy())
        start = _spread(ends.reshape(-1, 2), edges["length"].to_numpy(), start)
    reached = np.flatnonzero(start < np.inf)
    return pd.DataFrame({"block": edges["block"].iloc[0] if len(edges) else 0, "vertex": vertices[reached], "distance": start[reached]})


def shortest_distances(edges: DataFrame, sources: DataFrame, near: Sequence[str], block_edges: int = BLOCK_EDGES) -> DataFrame:
    """The distance of every vertex that a path joins to a source: ``vertex, distance``.

    ``edges`` has ``src`` and ``dst`` (BIGINT), passable both ways, and
    ``length``, which isn't negative; ``sources`` has ``vertex``.  Edges with
    similar values in the columns ``near`` come into one block, so these should
    say where an edge lies.  Paths may have any number of edges.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "paths")
    blocks = edges.count() // block_edges + 1
    dealt = edges.repartitionByRange(blocks, *near).select("src", "dst", "length", F.spark_partition_id().alias("block"))
    dealt = scratch.table(dealt, "edges")
    members = scratch.table(dealt.select("block", F.explode(F.array("src", "dst")).alias("vertex")).distinct(), "members")
    shared = members.join(members.groupBy("vertex").count().where("count > 1").select("vertex"), "vertex")
    shared = scratch.table(shared.select("block", "vertex"), "shared")

    def followed(edges: DataFrame, known: DataFrame) -> DataFrame:
        return edges.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
            _inside_block, "block int, vertex long, distance double")

    start = members.join(sources.select("vertex").distinct(), "vertex").select("block", "vertex", F.lit(0.0).alias("distance"))
    found = scratch.table(followed(dealt, start), "found")
    for i in count():
        best = shared.join(found, ["block", "vertex"]).groupBy("vertex").agg(F.min("distance").alias("best"))
        learned = shared.join(best, "vertex").join(found, ["block", "vertex"], "left").where(
            F.col("distance").isNull() | (F.col("best") < F.col("distance")))
        learned = scratch.table(learned.select("block", "vertex", F.col("best").alias("distance")), f"learned{i}")
        again = learned.select("block").distinct()
        if not again.limit(1).count():
            break
        known = found.join(again, "block", "left_semi").unionByName(learned)
        found = scratch.table(found.join(again, "block", "left_anti").unionByName(
            followed(dealt.join(again, "block", "left_semi"), known)), f"found{i}")
    path = f"{scratch.root}-distances"
    found.groupBy("vertex").agg(F.min("distance").alias("distance")).write.parquet(path)
    scratch.close()
    return spark.read.parquet(path)
