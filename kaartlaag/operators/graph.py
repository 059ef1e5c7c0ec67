"""Connected components of a large graph with DataFrame joins.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) needs O(log^2 n) rounds,
however long the chains in the graph.  Each round is a few joins and
aggregates; the edge set is checkpointed into the shared checkpoint folder
after every round, so lineage stays short and a lost executor costs at most
one round.  Rounds are written as Parquet tables below the shared folder
(``spark.checkpoint.dir``) and read back; the final labels are returned as a
written table too, and the round tables are removed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (both.where(F.col("dst") > F.col("src")).join(m, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("src") != F.col("dst"))
    oriented = e.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    j = oriented.join(m, "u")
    spokes = j.where(F.col("v") != F.col("m")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    hub = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(hub).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` of the
    same type (any ordered type).  Returns ``id, component``; an isolated
    vertex is its own component.  Needs ``spark.checkpoint.dir``.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "components")
    e = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    e = scratch.table(e.where(F.col("src") != F.col("dst")).distinct(), "edges")
    for i in count():
        large = scratch.table(_large_star(e), f"large{i}")
        small = scratch.table(_small_star(large), f"small{i}")
        changed = small.exceptAll(e).limit(1).count() + e.exceptAll(small).limit(1).count()
        e = small
        if changed == 0:
            break
    label = e.groupBy("src").agg(F.min("dst").alias("m"))
    v = vertices.select("id").distinct()
    j = v.join(label, v["id"] == label["src"], "left")
    out = j.select("id", F.least(F.col("id"), F.coalesce(F.col("m"), F.col("id"))).alias("component"))
    path = f"{scratch.root}-labels"
    out.write.mode("overwrite").parquet(path)
    scratch.close()
    return spark.read.parquet(path)


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of vertices sharing each vertex's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")
