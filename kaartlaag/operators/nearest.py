"""Exact nearest neighbour on the sphere without comparing all pairs.

Points become unit vectors; the chord between two vectors grows with their
great-circle distance, so the nearest by chord is the nearest on the sphere.

Candidates fill cubic cells, each split into 64 smaller ones, and every
occupied cell knows its tight box and one of its candidates.  Queries walk
from coarse to fine: the nearest known candidate bounds a query's distance,
and only cells whose box lies within that bound are followed.  So a query
keeps a few cells at each level, near its candidates or far from all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch

EARTH_RADIUS_M = 6371008.8
#: Levels of cells below the one that holds the sphere; an edge is a quarter of the last, about 1.6 km in the end.
LEVELS = 7
#: Levels whose cells are broadcast: so large that under 100 thousand of them touch the sphere.
BROADCAST_LEVELS = 4
#: Chords are compared with this slack (6 mm), which is far above their rounding errors.
SLACK = 1e-9


def _unit(df: DataFrame, lon: str, lat: str, prefix: str) -> DataFrame:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.withColumns({f"{prefix}x": F.cos(la) * F.cos(lo), f"{prefix}y": F.cos(la) * F.sin(lo),
                           f"{prefix}z": F.sin(la)})


def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M):
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(level: int) -> list:
    """The cell of ``level`` that holds a point, from its place in the finest grid."""
    return [F.shiftright(f"__f{a}", 2 * (LEVELS - level)).alias(f"__{a}") for a in "xyz"]


def nearest(queries: DataFrame, qkey: str, candidates: DataFrame, ckey: str,
            lon: str = "lon", lat: str = "lat") -> DataFrame:
    """For each query row, the candidate at the smallest great-circle distance.

    Ties go to the smallest candidate key.  Returns ``qkey, ckey,
    distance_m``.  Both inputs carry ``lon`` and ``lat`` in degrees; rows
    with NULL coordinates are ignored.
    """
    scratch = Scratch(queries.sparkSession, "nearest")
    placed = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    # Of candidates in one spot the smallest key wins every tie.
    spots = (candidates.where(placed).groupBy(F.col(lon).alias("__clon"), F.col(lat).alias("__clat"))
             .agg(F.min(ckey).alias(ckey)))
    spots = _unit(spots, "__clon", "__clat", "__c").withColumns(
        {f"__f{a}": F.floor((F.col(f"__c{a}") + 2) * 4 ** (LEVELS - 1)).cast("long") for a in "xyz"})
    spots = scratch.table(spots, "spots")

    found = _unit(queries.where(placed).select(qkey, F.col(lon).alias("__qlon"), F.col(lat).alias("__qlat")),
                  "__qlon", "__qlat", "__q")
    kept = found.columns
    found = found.withColumns({f"__{a}": F.lit(0).cast("long") for a in "xyz"})
    for level in range(1, LEVELS + 1):
        cells = spots.groupBy(*_cells(level)).agg(
            *[f(f"__c{a}").alias(f"__{n}{a}") for n, f in (("low", F.min), ("high", F.max)) for a in "xyz"],
            F.min(F.struct("__cx", "__cy", "__cz")).alias("__one"))
        cells = cells.select("*", *[F.shiftright(f"__{a}", 2).alias(f"__up{a}") for a in "xyz"])
        cells = cells.withColumnsRenamed({f"__{a}": f"__in{a}" for a in "xyz"})
        inside = [F.col(f"__{a}") == F.col(f"__up{a}") for a in "xyz"]
        near = found.join(F.broadcast(cells) if level <= BROADCAST_LEVELS else cells, inside)
        box = sum(F.pow(F.greatest(F.col(f"__low{a}") - F.col(f"__q{a}"), F.col(f"__q{a}") - F.col(f"__high{a}"),
                                   F.lit(0.0)), 2) for a in "xyz")
        one = sum(F.pow(F.col("__one")[f"__c{a}"] - F.col(f"__q{a}"), 2) for a in "xyz")
        bound = F.min(F.sqrt(one)).over(Window.partitionBy(qkey))
        found = (near.withColumns({"__box": F.sqrt(box), "__bound": bound}).where(F.col("__box") <= F.col("__bound") + SLACK)
                 .select(*kept, *[F.col(f"__in{a}").alias(f"__{a}") for a in "xyz"]))
    met = found.join(spots, [F.col(f"__{a}") == F.col(f"__f{a}") for a in "xyz"])
    met = met.withColumn("__d", haversine_m(F.col("__qlon"), F.col("__qlat"), F.col("__clon"), F.col("__clat")))
    best = met.groupBy(qkey).agg(F.min(F.struct("__d", ckey)).alias("__b"))
    result = best.select(qkey, F.col("__b")[ckey].alias(ckey), F.col("__b")["__d"].alias("distance_m"))
    path = f"{scratch.root}-result"
    result.write.mode("overwrite").parquet(path)
    scratch.close()
    return queries.sparkSession.read.parquet(path)
