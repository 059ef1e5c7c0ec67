"""Exact search for the largest inner products, with a KD-tree in every shard.

Vectors are dealt to shards at random; each shard splits its own at the median
of the widest component, down to small leaves, and keeps the tight box around
every node.  A block of queries walks a tree together, best node first: a box
bounds the scores inside it, and a query leaves a branch whose bound is below
the k-th score that it has found so far.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
SHARD_ROWS = 1 << 16
QUERY_BLOCK = 1 << 12
#: At least so many shards, for that many tasks on small tables.
LEAST_SHARDS = 8


@dataclass
class Node:
    low: np.ndarray
    high: np.ndarray
    rows: slice
    parts: tuple[Node, ...] = ()


class Tree:
    """A KD-tree over the rows of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors
        self.root = self._node(0, len(ids)) if len(ids) else None
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _node(self, begin: int, end: int) -> Node:
        own = self.vectors[self.order[begin:end]]
        node = Node(own.min(axis=0), own.max(axis=0), slice(begin, end))
        width = node.high - node.low
        if end - begin > LEAF and width.max(initial=0) > 0:
            middle = (end - begin) // 2
            self.order[begin:end] = self.order[begin:end][np.argpartition(own[:, width.argmax()], middle)]
            node.parts = self._node(begin, begin + middle), self._node(begin + middle, end)
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector id and score of each query's best k; of equal scores the smaller id; never its own id."""
        positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)
        least = np.iinfo(np.int64).min // 2 if queries.dtype.kind == "i" else -np.inf
        kth = np.full(len(ids), least, queries.dtype)
        heap, number = [], 0
        todo = [(self.root, np.arange(len(ids)))] if self.root and len(ids) else []
        while todo or heap:
            for node, some in todo:
                bound = positive[some] @ node.high + negative[some] @ node.low
                number += 1
                heapq.heappush(heap, (-bound.max(), number, node, some, bound))
            _, _, node, some, bound = heapq.heappop(heap)
            some = some[bound >= kth[some]]
            todo = [(part, some) for part in node.parts if len(some)]
            if not node.parts and len(some):
                found = self._merge(found, kth, node, ids, queries, some, k)
        return found

    def _merge(self, found, kth, node, ids, queries, some, k):
        own = self.ids[node.rows]
        scores = queries[some] @ self.vectors[node.rows].T
        hit = (scores >= kth[some, None]) & (own != ids[some, None])
        if len(own) > k + 1:  # one of them may be the query itself
            hit &= scores >= np.partition(scores, len(own) - k - 1, axis=1)[:, len(own) - k - 1, None]
        row, column = np.nonzero(hit)
        query = np.concatenate([found[0], some[row]])
        vector = np.concatenate([found[1], own[column]])
        score = np.concatenate([found[2], scores[row, column]])
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == k - 1
        kth[query[last]] = score[last]
        return query[rank < k], vector[rank < k], score[rank < k]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for those that repeat both id and vector."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    rows = np.unique(np.column_stack([ids, vectors]), axis=0)
    return rows[:, 0], rows[:, 1:]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every query the k vectors with the largest inner products: ``query_id, rank, vec_id, score``.

    Each component x counts as floor(scale * x), so scores are whole numbers
    and the search is exact; they must fit a long.  ``rank`` runs from 1; equal
    scores go by smaller id.  A query never finds a vector with its own id.
    Vectors that are null or empty, or hold a null or non-finite component,
    take no part, and only vectors of equal length are compared.

    Rows that repeat both id and vector count once, as queries and as results.
    Different vectors under one id count one each: as queries each has its own
    ``k`` results, ranked from 1, and as results each takes a rank.
    """

    def clean(df: DataFrame) -> DataFrame:
        x = F.col(vector_col).cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return (df.where(F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & fine)
                .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"),
                        F.size(x).alias("length")))

    shards = max(LEAST_SHARDS, vectors.count() // SHARD_ROWS + 1)
    blocks = queries.count() // QUERY_BLOCK + 1
    key = ["length", "shard", "block"]
    stored = (clean(vectors).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    asked = (clean(queries).distinct().withColumn("query", F.xxhash64("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = own["id"].to_numpy(), queries["id"].to_numpy()
        found = [np.zeros(0, np.int64)] * 4
        if len(ids) and len(query_ids):
            (ids, a), b = _distinct(ids, _matrix(own)), _matrix(queries)
            most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
            kind = np.float64 if most < 2 ** 53 else np.int64  # both exact; floats are faster
            row, vector, score = Tree(ids, a.astype(kind)).search(query_ids, b.astype(kind), k)
            found = [query_ids[row], queries["query"].to_numpy()[row], vector, score.astype(np.int64)]
        return pa.table(found, names=["query_id", "query", "vec_id", "score"])

    found = (stored.groupBy(*key).cogroup(asked.groupBy(*key))
             .applyInArrow(search, "query_id long, query long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
